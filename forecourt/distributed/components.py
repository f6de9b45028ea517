"""Connected components by iterative graph contraction.

Each node merges into the neighbour with the minimum hash, which shrinks the graph by a constant
factor on average, so even a path graph needs only O(log n) iterations. See Łącki, Mirrokni
and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from forecourt.distributed.keyed import skew_join, first_per_key
from forecourt.sources.scratch import materialize

# Switch to single-task union-find once at most this many edges remain.
UNION_FIND_MAX_EDGES = 200_000


def connected_components(
    edges: DataFrame, max_local_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return one ``(node, component)`` row per connected node in ``edges(a, b)``.

    Each component is labelled with its minimum node ID. Nodes with only self-loops are excluded.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while edges.count() > max_local_edges:
        contraction = _compute_contraction_labels(edges, seed=len(contractions))
        contractions.append(contraction)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )

    remaining_edges = edges.toDF("node", "component")
    labels = remaining_edges.coalesce(1).mapInArrow(_union_find, remaining_edges.schema)
    labels = materialize(labels, "components")
    for contraction in reversed(contractions):
        labels = materialize(_relabel(contraction, "component", labels), "components")
    if contractions:
        min_nodes = labels.groupBy("component").agg(F.min("node"))
        labels = materialize(_relabel(labels, "component", min_nodes), "components")
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    canonical_df = non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.distinct(), "edges")


def _compute_contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("a", "b")
    candidates = edges.select(explode(endpoints).alias("node"), "a", "b").select(
        "node", explode(endpoints).alias("component")
    )
    priority = xxhash64("component", lit(seed))
    return materialize(
        first_per_key(candidates, ["node"], [priority, "component"]), "contraction"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labelled_df = skew_join(df, labels.toDF(column, "_label"), [column])
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent, schema = {}, None

    def find_root(node):
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent[node]
        return node

    for batch in batches:
        schema = batch.schema
        for a, b in zip(*batch.to_pydict().values(), strict=True):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parent[max_root] = min_root
    if parent:
        nodes = list(parent)
        yield pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )
