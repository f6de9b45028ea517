"""Sequence packing of tokenised documents using shortest-pack-first histogram packing.

The packing plan is computed from the histogram of piece lengths alone (Krell et al., 2021), so its
size depends on the sequence length rather than the corpus size. Each piece is then assigned to a
slot in the plan by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from forecourt.distributed.ordered import total_before
from forecourt.llm.arrays import (
    Batches,
    binary_column,
    lengths_to_offsets,
    iter_chunks,
    map_batches,
    concat_ranges,
)
from forecourt.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from forecourt.llm.tokens import TOKEN_ID_BYTES, DocumentEncoder
from forecourt.sources.scratch import materialize

# The layout of a sequence as (piece length, piece count) pairs, longest first.
PackingPattern = tuple[tuple[int, int], ...]

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "before",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    measures: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece to a training sequence.

    Returns one row per piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``eos_id`` is appended to each document, so a null or empty text has one token. Only documents
    longer than ``capacity`` are split, into full sequences and a remainder. Duplicate rows are all
    packed. Sequences are numbered from 0, and their pieces are contiguous from offset 0.

    ``measures`` adds columns that are computed from ``ids`` during the split, so a caller that
    selects only these avoids rereading and shuffling the tokens.
    """
    spark, measures = docs.sparkSession, measures or {}
    split_documents = partial(
        _tokenize_and_split, DocumentEncoder(spark, tokenizer_path, eos_id), capacity
    )
    schema = f"{DOC_KEY_SCHEMA}, start long, length long, doc_tokens long, ids binary"
    pieces = map_batches(select_keyed_texts(docs), split_documents, schema)
    pieces = pieces.withColumn("piece", monotonically_increasing_id())
    pieces = pieces.withColumns(
        {name: measure(col("ids")) for name, measure in measures.items()}
    )
    pieces = materialize(pieces, "pieces", compression="zstd")

    histogram = dict(pieces.groupBy("length").count().collect())
    slots = spark.createDataFrame(_slots(shortest_pack_first(histogram, capacity)))
    order_by = [*DOC_KEY, "start", "piece"]
    ranked = total_before(
        pieces.select("length", *order_by), ["length"], order_by, lit(1), "rank"
    )
    slot_rank = col("rank") - col("first_rank")
    join_condition = [
        col("length") == col("slot_length"),
        slot_rank >= 0,
        col("rank") < col("end_rank"),
    ]
    assignments = ranked.join(broadcast(slots), join_condition).select(
        "piece",
        (col("first_sequence") + expr("(rank - first_rank) div repeats")).alias(
            "sequence_id"
        ),
        (col("before") + slot_rank % col("repeats") * col("length")).alias("offset"),
    )
    return pieces.join(assignments, "piece").select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
        *measures,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into training sequences.

    Returns one row per sequence: ``sequence_id, n_tokens, doc_ids, offsets, ids``.
    ``ids`` is padded to ``capacity``, unless the sequence's length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = col("n_tokens")
    padded_length = when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            rpad(
                token_ids, (padded_length * TOKEN_ID_BYTES).cast("int"), padding
            ).alias("ids"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Compute a packing plan of ``(pattern, sequence count)`` pairs from a piece length histogram.

    Lengths are processed longest first, each going into the currently shortest packs. Each length
    splits at most one pattern and creates at most two, giving at most ``3 * capacity`` patterns.
    """
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and packs and packs[0][0] + length <= capacity:
            pack_length, pattern, count = heapq.heappop(packs)
            n_assigned = min(count, n_unassigned)
            heapq.heappush(
                packs,
                (pack_length + length, _extend_pattern(pattern, length), n_assigned),
            )
            if n_assigned < count:
                heapq.heappush(packs, (pack_length, pattern, count - n_assigned))
            n_unassigned -= n_assigned
        n_full_packs, remainder = divmod(n_unassigned, capacity // length)
        for repeats, count in ((capacity // length, n_full_packs), (remainder, 1)):
            if repeats and count:
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
    return sorted(((pattern, count) for _, pattern, count in packs), reverse=True)


def _extend_pattern(pattern: PackingPattern, length: int) -> PackingPattern:
    last_length, repeats = pattern[-1]
    return (
        (*pattern[:-1], (length, repeats + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _slots(plan: list[tuple[PackingPattern, int]]) -> pa.Table:
    """Build a lookup table of the piece rank range assigned to each length in each pattern."""
    rows, next_rank, sequence_id = [], {}, 0
    for pattern, count in plan:
        offset = 0
        for length, repeats in pattern:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * count
            rows.append(
                (length, first_rank, next_rank[length], repeats, sequence_id, offset)
            )
            offset += repeats * length
        sequence_id += count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)


def _tokenize_and_split(
    encoder: DocumentEncoder, capacity: int, batches: Batches
) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"])
        doc_tokens = np.diff(offsets)
        n_pieces = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        starts = concat_ranges(0, n_pieces) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        keys = [chunk[name].take(doc_indices) for name in DOC_KEY]
        yield [
            *keys,
            starts,
            lengths,
            doc_tokens[doc_indices],
            binary_column(ids, lengths_to_offsets(lengths)),
        ]
