"""Read and write token ids as compressed binary shards in ``doc_id`` order.

A token folder contains ``*.tokens`` shards and a Parquet ``manifest`` that lists them in order.
Each task attempt uses unique file names and Spark commits only the manifest, so orphaned files
from a lost executor are never read. A shard has the following little-endian layout:

1. the token ids of its documents as one stream of ``pfor`` blocks, with the last block padded;
2. the block index: the byte offset of each block and the end offset of the last (8 bytes each);
3. the document index: each document's id (8 bytes), null flag (1) and token count (8);
4. the footer: the block and document counts (8 bytes each) and the magic bytes ``PFORTOK1``.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from forecourt.distributed.ordered import total_before
from forecourt.llm.arrays import (
    Batches,
    binary_column,
    lengths_to_offsets,
    iter_chunks,
    split_ranges_by_size,
    map_batches,
)
from forecourt.llm.documents import DOC_KEY, select_keyed_texts
from forecourt.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from forecourt.llm.storage import resolve_file_system
from forecourt.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from forecourt.sources.files import SharedPath
from forecourt.sources.scratch import materialize

_MAGIC_BYTES = b"PFORTOK1"
_FOOTER_FORMAT = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_TOKENS_PER_READ = 2**17


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**26,
    percentile: float = 95,
) -> DataFrame:
    """Write all documents to a new token folder and return its manifest.

    ``end_id`` is appended to each document, so a null or empty text has one token. Duplicate rows
    are preserved. Shards roll over at a document boundary shortly after ``shard_tokens`` tokens.
    ``percentile`` determines the bit-packing width of each block.
    """
    spark = docs.sparkSession
    if SharedPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token shards")
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)
    write_partition = partial(
        _write, SharedPath(spark, folder).uri(), encoder, shard_tokens, percentile
    )
    # Use the input partition id as a tiebreaker so that duplicate rows can be split across tasks.
    texts = select_keyed_texts(docs, spark_partition_id().alias("origin"))
    sorted_texts = texts.repartitionByRange(*DOC_KEY, "origin").sortWithinPartitions(
        *DOC_KEY
    )
    schema = "part int, number int, file string, n_documents long, n_tokens long"
    shards = materialize(
        map_batches(sorted_texts.select("doc_id", "text"), write_partition, schema),
        "shards",
    )
    manifest = total_before(shards, [], ["part", "number"], col("n_tokens"), "start")
    manifest.drop("part", "number").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``start`` is the global token offset."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    read_partition = partial(_read_shard_batches, SharedPath(spark, folder).uri())
    return map_batches(
        partitioned_manifest,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class ShardWriter:
    """Streams documents into one shard and holds only its two indexes in memory."""

    def __init__(self, sink: pa.NativeFile, percentile: float):
        self._sink, self._percentile = sink, percentile
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._block_starts, self._documents = [], []
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["is_null"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
        documents["n_tokens"] = np.diff(offsets)
        self._documents.append(documents)
        self.n_documents += len(documents)
        self.n_tokens += len(token_ids)
        self._write_whole_blocks(token_ids)

    def finish(self) -> None:
        self._write_whole_blocks(
            np.repeat(self._pending[-1:], -len(self._pending) % BLOCK_SIZE)
        )
        block_index = np.concatenate([*self._block_starts, [self._sink.tell()]]).astype(
            "<i8"
        )
        self._sink.write(
            block_index.tobytes() + np.concatenate(self._documents).tobytes()
        )
        self._sink.write(
            struct.pack(
                _FOOTER_FORMAT, len(block_index) - 1, self.n_documents, _MAGIC_BYTES
            )
        )

    def _write_whole_blocks(self, token_ids: np.ndarray) -> None:
        buffered = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            buffered, [len(buffered) // BLOCK_SIZE * BLOCK_SIZE]
        )
        data, offsets = encode_blocks(full_blocks, self._percentile)
        self._block_starts.append(self._sink.tell() + offsets[:-1])
        self._sink.write(data)


class ShardReader:
    """Provides random access to a shard's token ids, reading only the requested blocks."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        footer = source.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if not footer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token shard")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        indexes = source.read_at(index_size, footer_offset - index_size)
        self._block_bounds = np.frombuffer(indexes, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, offset=self._block_bounds.nbytes
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        first_block = start // BLOCK_SIZE
        offsets = self._block_bounds[first_block : -(-end // BLOCK_SIZE) + 1]
        data = self._source.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
        values = decode_blocks(data, offsets[:-1] - offsets[0])
        return values[
            start - first_block * BLOCK_SIZE : end - first_block * BLOCK_SIZE
        ].astype(TOKEN_ID_DTYPE, copy=False)


def _write(
    folder: str,
    encoder: DocumentEncoder,
    shard_tokens: int,
    percentile: float,
    batches: Batches,
) -> Iterator[list]:
    fs, root = resolve_file_system(folder)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    chunks = iter_chunks(batches)
    for shard_number, chunk in enumerate(chunks):
        file_name = f"{partition_id:06d}-{shard_number:04d}-{uuid.uuid4().hex}.tokens"
        with fs.open_output_stream(f"{root}/{file_name}") as sink:
            writer = ShardWriter(sink, percentile)
            while chunk is not None:
                writer.add(chunk["doc_id"], *encoder.encode(chunk["text"]))
                chunk = next(chunks, None) if writer.n_tokens < shard_tokens else None
            writer.finish()
        yield [
            [partition_id],
            [shard_number],
            [file_name],
            [writer.n_documents],
            [writer.n_tokens],
        ]


def _read_shard_batches(folder: str, batches: Batches) -> Iterator[list]:
    fs, root = resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{root}/{entry['file']}") as source:
            reader = ShardReader(source)
            offsets = lengths_to_offsets(reader.documents["n_tokens"])
            for start, end in split_ranges_by_size(
                reader.documents["n_tokens"], _TOKENS_PER_READ
            ):
                documents, batch_offsets = (
                    reader.documents[start:end],
                    offsets[start : end + 1],
                )
                yield [
                    pa.array(
                        documents["doc_id"].copy(), mask=documents["is_null"].copy()
                    ),
                    entry["start"] + batch_offsets[:-1],
                    np.diff(batch_offsets),
                    binary_column(
                        reader.ids(batch_offsets[0], batch_offsets[-1]),
                        batch_offsets - batch_offsets[0],
                    ),
                ]
