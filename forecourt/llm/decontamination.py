"""Detect and remove benchmark contamination in training documents.

Texts are tokenised into words: A to Z are lower-cased, and non-alphanumeric ASCII characters are
delimiters. An *n-gram* is ``window`` consecutive words of a benchmark item, or the entire item if
it is shorter. The n-grams are broadcast as a hash set and probed at every document position. Each
hash match is verified against the actual words. Documents are not shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forecourt.distributed.batches import limit_arrow_batch_size
from forecourt.distributed.columns import with_columns_no_pushdown
from forecourt.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    list_column,
    merge_spans,
    remove_spans,
    concat_ranges,
    window_hashes,
)
from forecourt.llm.documents import text_or_empty
from forecourt.llm.words import SPACES_AND_PUNCTUATION, Words
from forecourt.sources.scratch import materialize

DEFAULT_WINDOW = 10
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hit_words array<struct<start: long, end: long>>, cleaned string"
)
_ENTRY_BYTES = 32
_FILTER_SLOTS = 2**22


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = DEFAULT_WINDOW,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document: ``doc_id, n_words, n_hit, item_ids, hit_words, text``.

    A word is a hit if it is part of a matching n-gram. ``hit_words`` holds the merged spans of
    hits, ``text`` is the original with those spans removed, and ``item_ids`` lists the matching
    benchmark items, sorted as strings. Null text in either input is treated as empty. Items with
    a null id still match but are not listed, and duplicate ids are listed once.

    If the benchmark n-grams exceed ``broadcast_bytes``, they are hash-partitioned into shards of
    about that size. Each shard requires a separate pass over the documents.
    """
    scanned_df = _scan_documents(
        docs_df.select("doc_id", "text"), benchmark_df, window, broadcast_bytes
    )
    return scanned_df.select(
        "row.doc_id",
        *[f"found.{name}" for name in ("n_words", "n_hit", "item_ids", "hit_words")],
        coalesce("found.cleaned", "row.text", lit("")).alias("text"),
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    remove: str = "documents",
    window: int = DEFAULT_WINDOW,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated ``"documents"`` or only matching ``"spans"``, preserving all columns."""
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    scanned_df = _scan_documents(docs_df, benchmark_df, window, broadcast_bytes)
    if remove == "documents":
        return scanned_df.where(col("found.n_hit") == 0).select("row.*")
    cleaned_row = col("row").withField("text", coalesce("found.cleaned", "row.text"))
    return scanned_df.select(cleaned_row.alias("row")).select("row.*")


def _scan_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    limit_arrow_batch_size(docs_df.sparkSession)
    ngrams_df = materialize(_extract_benchmark_ngrams(benchmark_df, window), "windows")
    entry_bytes = octet_length(concat_ws("", "words", "item_id")) + _ENTRY_BYTES
    num_shards = max(
        math.ceil(
            (ngrams_df.agg(F.sum(entry_bytes)).first()[0] or 0) / broadcast_bytes
        ),
        1,
    )
    scanned_df = docs_df.select(struct("*").alias("row"))
    scanned_df = scanned_df.withColumn(
        "found", lit(None).cast(StructType.fromDDL(_CONTAMINATION_SCHEMA))
    )
    for shard in range(num_shards):
        shard_df = ngrams_df.where(
            pmod(xxhash64("words", "item_id"), lit(num_shards)) == shard
        )
        scanned_df = materialize(scanned_df, "scanned") if shard else scanned_df
        scanned_df = scanned_df.withColumn("found", _scan(shard_df))
    return scanned_df


def _extract_benchmark_ngrams(benchmark_df: DataFrame, window: int) -> DataFrame:
    uppercase = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lowercase_text = translate(text_or_empty(), uppercase, uppercase.lower())
    items_df = benchmark_df.select(
        col("item_id").cast("string").alias("item_id"), "text"
    )
    word_pattern = lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items_df = with_columns_no_pushdown(
        items_df, {"all_words": regexp_extract_all(lowercase_text, word_pattern, 0)}
    )
    starts = sequence(lit(0), greatest(size("all_words") - window, lit(0)))

    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *[get("all_words", start + offset) for offset in range(window)]
        )

    return (
        items_df.where(size("all_words") > 0)
        .select("item_id", explode(transform(starts, build_ngram)).alias("words"))
        .distinct()
    )


def _scan(ngrams_df: DataFrame) -> Column:
    """Return the ``found`` column updated with matches against ``ngrams_df``."""
    table = (
        ngrams_df.groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .toArrow()
    )
    broadcast_index = ngrams_df.sparkSession.sparkContext.broadcast(
        _build_ngram_index(table)
    )
    result_type = StructType.fromDDL(_CONTAMINATION_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def benchmark_hits(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        chunks = iter_chunks(
            [pa.record_batch([texts, previous_results], ["text", "found"])]
        )
        return pa.array(
            [
                row
                for chunk in chunks
                for row in _iter_contamination_results(chunk, broadcast_index.value)
            ],
            arrow_type,
        )

    return benchmark_hits(coalesce(col("row.text").cast("string"), lit("")), "found")


def _build_ngram_index(table: pa.Table) -> dict:
    """Build a hash-sorted n-gram index, with a bitmap that rejects most non-matching hashes."""
    words = Words(table["words"].combine_chunks(), SPACES_AND_PUNCTUATION)
    hashes = np.zeros(len(table), np.uint64)
    widths = np.unique(words.counts).tolist()
    for width in widths:
        width_mask = words.counts == width
        hashes[width_mask] = window_hashes(words.hashes, width)[
            words.bounds[:-1][width_mask]
        ]
    order = np.argsort(hashes)
    bitmap = np.zeros(_FILTER_SLOTS, bool)
    bitmap[hashes % _FILTER_SLOTS] = True
    columns = {
        name: table[name].take(order).combine_chunks() for name in table.column_names
    }
    return {"hashes": hashes[order], "possible": bitmap, "widths": widths, **columns}


def _find_ngram_matches(words: Words, ngram_index: dict, width: int) -> np.ndarray:
    """Return ``(text, start word, end word, n-gram)`` indices per verified match of this width."""
    hashes = window_hashes(words.hashes, width)
    starts = np.flatnonzero(
        ngram_index["possible"][hashes.view(np.int64) & (_FILTER_SLOTS - 1)]
    )
    low, high = (
        ngram_index["hashes"].searchsorted(hashes[starts], side)
        for side in ("left", "right")
    )
    starts, ngram_ids = np.repeat(starts, high - low), concat_ranges(low, high - low)

    widths = np.full(len(starts), width)
    candidate_words = words.spellings(concat_ranges(starts, widths)).cast(pa.string())
    candidate_ngrams = pc.binary_join(
        list_column(candidate_words, lengths_to_offsets(widths)), " "
    )
    is_match = pc.equal(
        candidate_ngrams, ngram_index["words"].take(ngram_ids)
    ).to_numpy(zero_copy_only=False)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    within_text = starts + width <= words.bounds[text_indices + 1]
    return np.column_stack([text_indices, starts, starts + width, ngram_ids])[
        is_match & within_text
    ]


def _iter_contamination_results(
    chunk: pa.RecordBatch, ngram_index: dict
) -> Iterator[dict]:
    words = Words(chunk["text"], SPACES_AND_PUNCTUATION)
    matches_by_width = [
        _find_ngram_matches(words, ngram_index, width)
        for width in ngram_index["widths"]
    ]
    matches = np.concatenate([np.empty((0, 4), np.int64), *matches_by_width])
    matches = matches[np.argsort(matches[:, 0])]
    offsets = np.searchsorted(matches[:, 0], np.arange(len(chunk) + 1)).tolist()
    n_words = words.counts.tolist()
    for text_index, result in enumerate(chunk["found"].to_pylist()):
        result = result or {
            "n_words": n_words[text_index],
            "n_hit": 0,
            "item_ids": [],
            "hit_words": [],
        }
        if offsets[text_index] == offsets[text_index + 1]:
            yield result
            continue
        _, starts, ends, ngram_ids = matches[
            offsets[text_index] : offsets[text_index + 1]
        ].T
        item_ids = (
            ngram_index["item_ids"]
            .take(np.unique(ngram_ids))
            .flatten()
            .unique()
            .to_pylist()
        )
        word_offset = words.bounds[text_index]
        byte_offset = words.text_starts[text_index]
        starts, ends = merge_spans(
            np.array(
                [
                    *starts - word_offset,
                    *(span["start"] for span in result["hit_words"]),
                ]
            ),
            np.array(
                [*ends - word_offset, *(span["end"] for span in result["hit_words"])]
            ),
        )
        cleaned = remove_spans(
            chunk["text"][text_index].as_buffer().to_pybytes(),
            words.starts[word_offset + starts] - byte_offset,
            words.ends[word_offset + ends - 1] - byte_offset,
        )
        yield {
            "n_words": n_words[text_index],
            "n_hit": int((ends - starts).sum()),
            "item_ids": sorted({*result["item_ids"], *item_ids}),
            "hit_words": [
                {"start": a, "end": b} for a, b in zip(starts, ends, strict=True)
            ],
            "cleaned": cleaned.decode(errors="replace"),
        }
