"""Moving between Arrow batches and flat NumPy arrays inside tasks.

Rows of varying length are held as one flat array plus ``bounds``: row ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.distributed.batches import limit_arrow_batch_size

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays made from a chunk stay in the processor cache.
CHUNK_BYTES = 2**18
# Every row counts this much besides its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 512

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def map_batches(
    rows: DataFrame, work: Callable[[Batches], Iterable[Sequence]], columns: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain lists of columns, typed by ``columns``."""
    limit_arrow_batch_size(rows.sparkSession)
    schema = StructType.fromDDL(columns)
    layout = to_arrow_schema(schema)

    def typed(batches: Batches) -> Batches:
        for values in work(batches):
            yield pa.record_batch(list(values), schema=layout)

    return rows.mapInArrow(typed, schema)


def iter_chunks(
    batches: Batches, size: int = CHUNK_BYTES, column: str = "text"
) -> Batches:
    """Slices of whole rows with about ``size`` bytes in ``column``, which bounds working memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        for first, end in split_ranges_by_size(lengths + _ROW_BYTES, size):
            yield batch.slice(first, end - first)


def split_ranges_by_size(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows, each no larger than ``size`` plus its last row."""
    bins = lengths_to_offsets(lengths)[:-1] // size
    return pairwise([*np.flatnonzero(np.diff(bins, prepend=-1)).tolist(), len(lengths)])


def to_values_and_offsets(
    column: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_values``."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every row, concatenated."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as maximal spans in order; touching spans merge."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][apart]), np.append(
        ends[:-1][apart], ends[-1:]
    )


def remove_spans(text: bytes, starts: Sequence[int], ends: Sequence[int]) -> bytes:
    """What remains of ``text`` without the given ordered, disjoint spans."""
    return b"".join(
        text[a:b] for a, b in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A fixed bijection of the 64-bit integers in which each bit depends on all others."""
    values = values.astype(np.uint64) + _GOLDEN
    for shift, factor in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """An order-sensitive hash of every ``width`` consecutive well-mixed hashes."""
    factors = mix64(np.arange(64)) | 1
    for factor, step in zip(factors, _doubling_steps(width), strict=False):
        hashes = hashes[:-step] * factor + hashes[step:]
    return hashes


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step
