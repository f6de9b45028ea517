"""Near-duplicate document clustering with locality-sensitive hashing (LSH) of min-max signatures.

1. Documents with identical shingle sets are collapsed into one graph *node*.
2. Nodes whose signatures match on a band share a bucket. Each is verified against one pivot of
   the bucket using the full shingle sets, and the verified edges define connected components.
3. A bucket is resolved once all its members are in one component. In unresolved buckets, any two
   members might still match. Their nodes are re-bucketed by their rarest shingles (the exact
   prefix and position filters of Xiao et al., 2008), which prunes nodes that only share a passage.
   The remaining nodes are compared with a growing number of pivots, across components only, until
   every bucket is resolved.

The cost of a large duplicate cluster is therefore linear in its size, and no bucket is ever capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    least,
    monotonically_increasing_id,
    row_number,
    struct,
)

from forecourt.distributed.components import connected_components
from forecourt.distributed.keyed import skew_join, first_per_key
from forecourt.distributed.sieve import bloom_prefilter
from forecourt.llm.arrays import Batches, iter_chunks, list_column, map_batches
from forecourt.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    filter_kept_documents,
    select_keyed_texts,
    join_texts,
)
from forecourt.llm.shingles import band_keys, min_max_signatures, shingle_sets
from forecourt.sources.scratch import materialize

_PIVOT_GROWTH = 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_rows)**bands``: by
    default two in a million at the threshold, and under one in 10**8 for ``s >= 0.8``.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig | None = None
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns one row per document: ``doc_id, text_hash, n_shingles, component_id, kept``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a
    shingle forms a single shingle. A text without words matches nothing, not even another such
    text. Duplicate rows get the same result.
    """
    similarity = similarity or MinHashConfig()
    texts = select_keyed_texts(docs)
    schema = f"{DOC_KEY_SCHEMA}, size long, set_hash binary, buckets array<long>"
    sketches = map_batches(texts, partial(_compute_sketches, similarity), schema)
    sketches = materialize(
        sketches.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    non_empty = sketches.filter(col("size") > 0)
    nodes = materialize(first_per_key(non_empty, ["set_hash"], DOC_KEY), "nodes")

    labelled = _with_component_labels(
        nodes.drop("buckets"), _find_components(nodes, texts, similarity)
    )
    canonical_docs = labelled.groupBy("component").agg(
        F.min(struct(*DOC_KEY)).alias("leader")
    )
    canonical_by_set = skew_join(labelled, canonical_docs, ["component"]).select(
        "set_hash", "leader"
    )
    canonical_key = coalesce("leader", struct(*DOC_KEY))
    return skew_join(sketches, canonical_by_set, ["set_hash"]).select(
        *DOC_KEY,
        col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == struct(*DOC_KEY)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig | None = None
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return ``node, component`` for every node with at least one edge."""
    members = _lsh_bucket_members(nodes)
    candidates = nodes.join(members.select("node"), "node", "left_semi")
    candidates = materialize(candidates.select(*DOC_KEY, "node", "size"), "candidates")
    node_texts = materialize(
        join_texts(candidates, texts).drop(*DOC_KEY), "bodies", compression="zstd"
    )
    pivots = first_per_key(members, ["bucket"], ["node"])
    edges = _verify_candidate_pairs(pivots, members, node_texts, similarity)
    labels = connected_components(edges)

    unverified = _with_component_labels(members.filter(col("count") > 2), labels)
    unresolved = materialize(
        _filter_multi_component_buckets(unverified).select("node").distinct(),
        "unsettled",
    )
    if unresolved.isEmpty():
        return labels
    node_texts = bloom_prefilter(node_texts, unresolved, ["node"]).join(
        unresolved, "node", "left_semi"
    )
    node_texts = materialize(
        _with_component_labels(node_texts, labels),
        "unsettled-bodies",
        compression="zstd",
    )
    members = _rare_shingle_members(node_texts, similarity)
    n_pivots = 1
    while not (members := _prune_candidates(members, similarity)).isEmpty():
        n_pivots *= _PIVOT_GROWTH
        pivots = _select_pivots(members, n_pivots, similarity)
        new_edges = _verify_candidate_pairs(pivots, members, node_texts, similarity)
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            labels = connected_components(edges)
        non_pivots = skew_join(
            members, pivots.select("bucket", "node"), ["bucket", "node"], "left_anti"
        )
        members = materialize(_with_component_labels(non_pivots, labels), "members")
    return labels


def _lsh_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain at least two nodes.

    ``reach`` is an upper bound on a member's overlap with any other member.
    """
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    members = skew_join(
        bloom_prefilter(entries, shared_buckets, ["bucket"]),
        shared_buckets,
        ["bucket"],
        "inner",
    )
    members = materialize(members, "members")
    return members.withColumns({"reach": col("size"), "component": col("node")})


def _rare_shingle_members(
    node_texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Bucket nodes by their rarest shingles (prefix filtering).

    Every matching pair across two components shares the bucket of its rarest common shingle. Its
    other common shingles are at least as frequent, so a node is only added to a bucket if it has
    enough such shingles left to reach the threshold.
    """
    schema = "node long, size long, component long, shingles array<long>"
    node_shingles = map_batches(
        node_texts, partial(_compute_shingles, similarity.shingle_words), schema
    )
    entries = node_shingles.withColumn("bucket", explode("shingles")).drop("shingles")
    mixed_buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("frequency"), _has_multiple_components()
    )
    mixed_buckets = materialize(
        mixed_buckets.filter("is_mixed").drop("is_mixed"), "bridges"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "bucket")
    return materialize(
        skew_join(
            bloom_prefilter(entries, mixed_buckets, ["bucket"]),
            mixed_buckets,
            ["bucket"],
            "inner",
        )
        .withColumn("reach", row_number().over(frequency_window).cast("long"))
        .filter(similarity.allows(col("reach"), col("size"), col("reach")))
        .drop("frequency"),
        "members",
    )


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_mixed")


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-component buckets and add each bucket's minimum shingle set size."""
    buckets = members.groupBy("bucket").agg(
        _has_multiple_components(), F.min("size").alias("least_size")
    )
    return skew_join(
        members, buckets.filter("is_mixed").drop("is_mixed"), ["bucket"], "inner"
    )


def _prune_candidates(members: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Keep members that could still match a node of another component in their bucket."""
    can_match = similarity.allows(col("reach"), col("size"), col("least_size"))
    return materialize(
        _filter_multi_component_buckets(members).filter(can_match).drop("least_size"),
        "members",
    )


def _select_pivots(
    members: DataFrame, count: int, similarity: MinHashConfig
) -> DataFrame:
    """Select each bucket's top-ranked member and the top ``count`` outside its largest component.

    Members are ranked by the slack between their overlap bound and the similarity threshold.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest = first_per_key(
        component_sizes, ["bucket"], [desc("count"), "component"]
    ).drop("count")
    minority_members = skew_join(members, largest, ["bucket", "component"], "left_anti")
    slack = (100 + similarity.percent) * col("reach") - similarity.percent * col("size")
    order_by = [slack.desc(), "node"]
    minority_pivots = first_per_key(minority_members, ["bucket"], order_by, count)
    return materialize(
        minority_pivots.unionByName(first_per_key(members, ["bucket"], order_by)),
        "pivots",
    )


def _verify_candidate_pairs(
    pivots: DataFrame,
    members: DataFrame,
    node_texts: DataFrame,
    similarity: MinHashConfig,
) -> DataFrame:
    """Return edges ``a, b`` for candidate pairs whose exact Jaccard similarity meets the threshold.

    Each pivot is paired with the members of other components in its bucket.
    """
    pivots = pivots.select(
        "bucket", struct("node", "size", "reach", "component").alias("pivot")
    )
    sizes = col("size"), col("pivot.size")
    pairs = (
        skew_join(members, pivots, ["bucket"], "inner")
        .filter(col("component") != col("pivot.component"))
        .filter(similarity.allows(least("reach", "pivot.reach"), *sizes))
        .select(col("pivot.node").alias("a"), col("node").alias("b"))
        .distinct()
    )
    for side in ("a", "b"):
        side_texts = node_texts.select(
            col("node").alias(side), col("text").alias(f"text_{side}")
        )
        pairs = skew_join(pairs, side_texts, [side], "inner")
    overlaps = map_batches(
        pairs,
        partial(_compute_overlaps, similarity.shingle_words),
        "a long, b long, overlap long, size_a long, size_b long",
    )
    is_match = similarity.allows(col("overlap"), col("size_a"), col("size_b"))
    return materialize(overlaps.filter(is_match).select("a", "b"), "links")


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = skew_join(df.drop("component"), labels, ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))


def _compute_sketches(similarity: MinHashConfig, batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
        signatures = min_max_signatures(
            shingles, offsets, similarity.bands * similarity.band_rows
        )
        bucket_keys = band_keys(signatures, similarity.bands).view(np.int64).ravel()
        yield [
            *chunk.select(DOC_KEY).columns,
            np.diff(offsets),
            [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            list_column(bucket_keys, np.arange(len(chunk) + 1) * similarity.bands),
        ]


def _compute_shingles(width: int, batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], width)
        node_columns = chunk.select(["node", "size", "component"]).columns
        yield [*node_columns, list_column(shingles.view(np.int64), offsets)]


def _compute_overlaps(width: int, batches: Batches) -> Iterator[list]:
    for chunk in iter_chunks(batches, column="text_a"):
        texts = pa.concat_arrays([chunk["text_a"], chunk["text_b"]]).dictionary_encode()
        shingles, offsets = shingle_sets(texts.dictionary, width)
        sets = np.split(shingles, offsets[1:-1])
        pair_indices = texts.indices.to_numpy().reshape(2, -1)
        overlaps = [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in pair_indices.T
        ]
        yield [chunk["a"], chunk["b"], overlaps, *np.diff(offsets)[pair_indices]]
