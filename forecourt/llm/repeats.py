"""Remove long repeated substrings using run-length indexes of bounded size.

The corpus is too large to index in one task, so it is partitioned by content. Each window of
``min_length`` bytes has an *anchor* (minimizer), the minimum hash of its fixed-length substrings,
and consecutive windows with the same anchor form a *segment*. Equal windows have equal anchors, so
only segments that share an anchor need to be indexed together. A segment with a unique anchor is
never shuffled, unless it may contain an internal repeat.

A passage that appears in many different contexts produces a skewed anchor with more segments than
one index can hold. Those segments are split recursively using longer anchors, which distinguish
the contexts, and finally using whole windows, where each anchor has a single distinct segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    least,
    lit,
    struct,
)

from forecourt.distributed.keyed import skew_join
from forecourt.distributed.sieve import bloom_prefilter
from forecourt.llm.arrays import (
    Batches,
    iter_chunks,
    to_values_and_offsets,
    map_batches,
    merge_spans,
    remove_spans,
    concat_ranges,
    mix64,
    window_hashes,
    sliding_window_min,
)
from forecourt.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    join_texts,
)
from forecourt.llm.runindex import RunLengthIndex
from forecourt.sources.scratch import materialize

_SEGMENT_KEY = ("anchor", "digest")
# Approximate per-anchor byte limit for an index. Anchors that exceed it are re-segmented.
_ANCHOR_BYTES = 2**19
_BLOCK_BYTES = 2**18
_SLAB_BYTES = 2**15
_RESEGMENT_FACTOR = 20
_BYTE_HASHES = mix64(np.arange(256))


def remove_repeated_substrings(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove repeats and return ``doc_id, n_bytes, n_removed, spans, kept`` for each document.

    Texts are processed as UTF-8 bytes. A byte is removed if it belongs to a ``min_length``-byte
    substring that also occurs elsewhere in the same or another document. All occurrences are
    removed. ``spans`` holds the maximal removed ranges. ``kept`` holds the remaining text as
    binary, because a span may end inside a character. Texts shorter than ``min_length`` are
    unchanged, and duplicate rows count as repeats of each other.
    """
    if not 1 <= min_length <= 2**16:
        raise ValueError("min_length must be from 1 to 65,536")
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    repeated = _find_repeated_spans(
        texts, min_length, choices=min_length - min_length // 4
    )
    spans = repeated.groupBy(*DOC_KEY).agg(
        collect_set(array("start", "end")).alias("spans")
    )
    return map_batches(
        skew_join(texts, spans, DOC_KEY).select("doc_id", "text", "spans"),
        _remove_repeated_spans,
        "doc_id long, n_bytes long, n_removed long, "
        "spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_repeated_spans(texts: DataFrame, window: int, choices: int) -> DataFrame:
    """Return ``DOC_KEY, start, end`` for spans that cover all repeated windows in ``texts``.

    ``choices`` is the number of candidate substrings for each window's anchor.
    """
    segments = materialize(
        map_batches(
            texts,
            partial(_segments, window, choices),
            f"{DOC_KEY_SCHEMA}, start int, size int, anchor long, digest long, periodic boolean",
        ),
        "segments",
    )
    may_repeat = ((count("*") > 1) | bool_or("periodic")).alias("may_repeat")
    anchors = segments.groupBy("anchor").agg(may_repeat).filter("may_repeat")
    anchors = materialize(anchors.select("anchor"), "shared-anchors")
    candidates = skew_join(
        bloom_prefilter(segments, anchors, ["anchor"]), anchors, ["anchor"], "left_semi"
    )
    candidates = materialize(candidates, "shared-segments")
    contents = materialize(
        _distinct_segment_contents(candidates, texts), "contents", compression="zstd"
    )

    anchor_bytes = F.sum(col("size") * col("copies")).alias("load")
    skewed_anchors = (
        contents.groupBy("anchor").agg(anchor_bytes).filter(col("load") > _ANCHOR_BYTES)
    )
    if (
        choices == 1
        or (
            skewed_anchors := materialize(skewed_anchors.select("anchor"), "crowded")
        ).isEmpty()
    ):
        matches = _match_segments_by_anchor(contents, window)
    else:
        skewed_texts = skew_join(
            contents, skewed_anchors, ["anchor"], "left_semi"
        ).select(
            *[
                col(name).alias(key)
                for name, key in zip(_SEGMENT_KEY, DOC_KEY, strict=True)
            ],
            explode(array_repeat("text", col("copies"))).alias("text"),
        )
        skewed_texts = materialize(
            skewed_texts.hint("rebalance"), "crowded-contents", compression="zstd"
        )
        skewed_matches = _find_repeated_spans(
            skewed_texts, window, max(choices // _RESEGMENT_FACTOR, 1)
        )
        matches = _match_segments_by_anchor(
            skew_join(contents, skewed_anchors, ["anchor"], "left_anti"), window
        ).union(skewed_matches)
    return skew_join(candidates, matches, _SEGMENT_KEY, "inner").select(
        *DOC_KEY,
        (col("start") + col("from")).alias("start"),
        (col("start") + col("to")).alias("end"),
    )


def _distinct_segment_contents(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct segment's bytes. ``copies`` is capped at 2, enough to find a repeat."""
    distinct = segments.groupBy(*_SEGMENT_KEY, "size").agg(
        least(count("*"), lit(2)).cast("int").alias("copies"),
        F.min(struct(*DOC_KEY, "start")).alias("source"),
    )
    slices = collect_list(
        struct(*_SEGMENT_KEY, "size", "copies", "source.start")
    ).alias("cuts")
    by_source = distinct.groupBy(*[f"source.{name}" for name in DOC_KEY]).agg(slices)
    return map_batches(
        join_texts(materialize(by_source, "cuts"), texts).select("text", "cuts"),
        _extract_segments,
        "anchor long, digest long, size int, copies int, text binary",
    )


def _match_segments_by_anchor(contents: DataFrame, window: int) -> DataFrame:
    by_anchor = contents.repartition("anchor").sortWithinPartitions("anchor")
    schema = "anchor long, digest long, `from` long, `to` long"
    return map_batches(by_anchor, partial(_find_long_matches, window), schema)


def _segments(window: int, choices: int, batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches, 2**20):
        data, offsets = to_values_and_offsets(chunk["text"])
        if len(data) < window:
            continue
        change_positions, anchors = _anchor_changes(data, window, choices)
        # A run of windows ends when the anchor changes or the next window crosses a text boundary.
        starts = np.union1d(change_positions, offsets[offsets < len(data)])
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)), offsets[text_indices + 1] - window + 1
        )
        # The anchor never changes in periodic text, so split runs to bound the segment size.
        segments_per_run = np.maximum(-(-(ends - starts) // choices), 0)
        run_indices = np.repeat(np.arange(len(starts)), segments_per_run)
        starts, text_indices = (
            starts[run_indices] + concat_ranges(0, segments_per_run) * choices,
            text_indices[run_indices],
        )
        stops = np.minimum(starts + choices, ends[run_indices]) + window - 1
        content = data.tobytes()
        segments = [
            content[a:b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)
        ]
        digests = np.array(list(map(xxhash.xxh3_64_intdigest, segments)), np.uint64)
        yield [
            *[chunk[name].take(text_indices) for name in DOC_KEY],
            starts - offsets[text_indices],
            stops - starts,
            anchors[np.searchsorted(change_positions, starts, "right") - 1],
            digests.view(np.int64),
            [_may_overlap_itself(segment, window) for segment in segments],
        ]


def _may_overlap_itself(segment: bytes, window: int) -> bool:
    """Check if the bytes shared by all windows recur later, as they must if two windows match."""
    last_start = len(segment) - window
    return segment.find(segment[last_start:window], last_start + 1) >= 0


def _anchor_changes(
    data: np.ndarray, window: int, choices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the new anchors."""
    positions, anchors = [], []
    for start in range(0, len(data) - window + 1, _SLAB_BYTES):
        hashes = _BYTE_HASHES.take(data[start : start + _SLAB_BYTES + window])
        min_hashes = sliding_window_min(
            window_hashes(hashes, window - choices + 1), choices
        )
        changed = np.flatnonzero(
            np.append(start == 0, min_hashes[1:] != min_hashes[:-1])
        )
        positions.append(start + changed)
        anchors.append(min_hashes[changed])
    return np.concatenate(positions), np.concatenate(anchors).view(np.int64)


def _extract_segments(batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        texts, slices = chunk["text"].to_pylist(), chunk["cuts"].flatten()
        *metadata_columns, starts = slices.flatten()
        span_columns = (
            chunk["cuts"].value_parent_indices(),
            starts,
            slices.field("size"),
        )
        spans = zip(*(column.to_pylist() for column in span_columns), strict=True)
        yield [
            *metadata_columns,
            [texts[row][start : start + size] for row, start, size in spans],
        ]


def _rebatch_by_anchor(batches: Batches) -> Batches:
    """Rebatch rows sorted by anchor so that no anchor is split across batches."""
    pending = []
    for chunk in iter_chunks(batches, _BLOCK_BYTES):
        rows = pa.concat_batches([*pending, chunk])
        anchors = rows["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        if last_anchor_start:
            yield rows.slice(0, last_anchor_start)
        pending = [rows.slice(last_anchor_start)]
    yield from pending


def _find_long_matches(window: int, batches: Batches) -> Iterator[list]:
    for block in _rebatch_by_anchor(batches):
        duplicates = block["text"].filter(block["copies"].to_numpy() > 1)
        data, offsets = to_values_and_offsets(
            pa.concat_arrays([block["text"], duplicates])
        )
        match_lengths = RunLengthIndex(data, offsets).matching_statistics()[
            : offsets[len(block)]
        ]
        # Skip matches that end before the previous one does, since it already covers them.
        starts = np.flatnonzero(
            (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
        )
        segment_indices = np.searchsorted(offsets, starts, "right") - 1
        relative_starts = starts - offsets[segment_indices]
        keys = [block[name].take(segment_indices) for name in _SEGMENT_KEY]
        yield [*keys, relative_starts, relative_starts + match_lengths[starts]]


def _remove_repeated_spans(batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches, 2**20):
        texts = chunk["text"].to_pylist()
        cleaned_texts, removed_spans = list(texts), [[] for _ in texts]
        for row in np.flatnonzero(chunk["spans"].is_valid()):
            endpoints = chunk["spans"][row].values.flatten().to_numpy()
            starts, ends = (
                positions.tolist()
                for positions in merge_spans(endpoints[0::2], endpoints[1::2])
            )
            cleaned_texts[row] = remove_spans(texts[row], starts, ends)
            removed_spans[row] = list(zip(starts, ends, strict=True))
        n_bytes, n_remaining = (
            np.array([len(text) for text in column])
            for column in (texts, cleaned_texts)
        )
        yield [
            chunk["doc_id"],
            n_bytes,
            n_bytes - n_remaining,
            removed_spans,
            cleaned_texts,
        ]
