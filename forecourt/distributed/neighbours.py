"""Exact k-nearest-neighbour search within groups, without an all-pairs comparison.

Each group is recursively split at quantiles along its highest-variance axis until no tile exceeds
a fixed number of points. Each query point first searches its own tile. The distance to its k-th
neighbour there is an upper bound on the search radius, so only the other tiles within that radius
need to be probed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    size,
    sqrt,
    stddev_pop,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from forecourt.distributed.keyed import skew_join, rank_per_key
from forecourt.sources.scratch import materialize

MAX_TILE_POINTS = 1024
_MAX_SPLITS = 64
_QUERY_BATCH_SIZE = 256
_NEIGHBOUR_SCHEMA = "seeker long, neighbour long, distance double"


def nearest_neighbours(
    df: DataFrame,
    id_column: str,
    group_column: str,
    feature_columns: Sequence[str],
    exclusion_key: str,
    k: int,
    max_tile_points: int = MAX_TILE_POINTS,
) -> DataFrame:
    """Find the ``k`` nearest other rows in each row's group by Euclidean distance.

    ``id_column`` must be a unique bigint. Rows with the same non-null ``exclusion_key`` value are
    never neighbours of each other. Returns ``id_column``, ``neighbour_rank``, ``neighbour`` (the
    neighbour's ID) and ``distance``.
    """
    fallback_id = when(col(exclusion_key).isNull(), col(id_column))
    all_points = df.select(
        col(id_column).alias("id"),
        col(group_column).alias("group"),
        to_json(struct(col(exclusion_key), fallback_id.alias("loner"))).alias("family"),
        array(*feature_columns).alias("point"),
    )
    # Rows with the same group, exclusion key and coordinates have the same neighbours, so query
    # only one of them. At most `k` of them are needed as neighbour candidates.
    dedup_keys = ["group", "family", "point"]
    points = rank_per_key(all_points, dedup_keys, ["id"], k, "twin_no")
    # Add a jitter axis, too small to affect distances, so that coincident points can be split.
    jitter = xxhash64("id") * 1e-40
    points = points.withColumns(
        {"position": array_append("point", jitter), "tile": lit("")}
    )
    points, levels = _partition_into_tiles(
        materialize(points, "points"), len(feature_columns) + 1, max_tile_points
    )
    queries = points.filter(col("twin_no") == 1)

    local_neighbours = materialize(_search_tiles(queries, points, k), "neighbours")
    radius = when(count("*") == k, F.max("distance"))
    search_radii = local_neighbours.groupBy(col("seeker").alias("id")).agg(
        radius.alias("reach")
    )
    probes = (
        queries.join(search_radii, "id", "left")
        .withColumn("reach", coalesce("reach", lit(float("inf"))))
        .filter((col("reach") > 0) & (col("tile") != ""))
        .withColumns({"home": col("tile"), "tile": lit("")})
    )
    for splits in levels:
        probes = _assign_to_child_tiles(probes, splits, col("reach"))
    candidates = local_neighbours
    if levels:
        cross_tile_probes = probes.filter(col("tile") != col("home"))
        candidates = candidates.unionByName(
            _search_tiles(cross_tile_probes, points.filter(col("tile") != ""), k)
        )

    top_k = rank_per_key(
        candidates, ["seeker"], ["distance", "neighbour"], k, "neighbour_rank"
    )
    query_mapping = skew_join(
        all_points, queries.select(*dedup_keys, col("id").alias("seeker")), dedup_keys
    )
    return skew_join(query_mapping, top_k, ["seeker"], "inner").select(
        col("id").alias(id_column), "neighbour_rank", "neighbour", "distance"
    )


def _partition_into_tiles(
    points: DataFrame, num_dimensions: int, max_tile_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf tile assignments, and the splits at each level."""
    coordinates = [col("position")[axis] for axis in range(num_dimensions)]
    axis_stats = [
        struct(
            when(F.min(c) < F.max(c), stddev_pop(c)).alias("width"),
            lit(axis).alias("axis"),
            F.max(c).alias("top"),
        )
        for axis, c in enumerate(coordinates)
    ]
    levels = []
    while True:
        oversized_tiles = (
            points.groupBy("group", "tile")
            .agg(count("*").alias("size"), greatest(*axis_stats).alias("widest"))
            .filter((col("size") > max_tile_points) & col("widest.width").isNotNull())
            .select("group", "tile", "size", "widest.axis", "widest.top")
        )
        if oversized_tiles.isEmpty():
            return points, levels
        levels.append(
            materialize(
                _compute_splits(points, oversized_tiles, max_tile_points), "cuts"
            )
        )
        points = materialize(
            _assign_to_child_tiles(points, levels[-1], lit(0.0)), "points"
        )


def _compute_splits(
    points: DataFrame, oversized_tiles: DataFrame, max_tile_points: int
) -> DataFrame:
    """Return the split ``axis`` and split points for each oversized tile."""
    coordinate = get("position", col("axis"))
    probabilities = [i / _MAX_SPLITS for i in range(_MAX_SPLITS)]
    # Limit the fan-out per level so that a large tile can also be split along other axes.
    target_tiles = ceil(col("size") * 1.5 / max_tile_points)
    fanout = least(
        target_tiles, greatest(ceil(sqrt(target_tiles)), lit(8)), lit(_MAX_SPLITS)
    )
    quantile_splits = transform(
        sequence(lit(1), fanout - 1),
        lambda i: get("marks", (i * _MAX_SPLITS / fanout).cast("int")),
    )
    valid_splits = array_remove(array_distinct(quantile_splits), col("bottom"))
    # If most points share the minimum coordinate, so do all quantiles; split at the midpoint.
    midpoint = col("bottom") / 2 + col("top") / 2
    fallback = array(when(midpoint > col("bottom"), midpoint).otherwise(col("top")))
    return (
        skew_join(points, oversized_tiles, ["group", "tile"], "inner")
        .groupBy(*oversized_tiles.columns)
        .agg(
            percentile_approx(coordinate, probabilities, 4 * _MAX_SPLITS).alias(
                "marks"
            ),
            F.min(coordinate).alias("bottom"),
        )
        .withColumn(
            "cuts", when(size(valid_splits) > 0, valid_splits).otherwise(fallback)
        )
        .select("group", "tile", "axis", "cuts")
    )


def _assign_to_child_tiles(
    points: DataFrame, splits: DataFrame, radius: Column
) -> DataFrame:
    """Assign each point in a split tile to every child tile within ``radius`` of it."""
    coordinate = get("position", col("axis"))

    def get_child_index(value: Column) -> Column:
        return array_size(F.filter("cuts", lambda split: split <= value))

    indices = sequence(
        get_child_index(coordinate - radius), get_child_index(coordinate + radius)
    )
    child_tile = concat("tile", lit("/"), col("part").cast("string"))
    return (
        skew_join(points, splits, ["group", "tile"])
        .withColumn("part", explode_outer(indices))
        .withColumn("tile", coalesce(child_tile, col("tile")))
        .select(*points.columns)
    )


def _search_tiles(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest points within each query's tile."""

    def search_tile(tile_queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        return _nearest_in_tile(tile_queries, tile_points, k)

    def group_by_tile(df: DataFrame):
        columns = ["group", "tile", "id", "family", "point"]
        return df.select(*columns).toDF(*columns).groupBy("group", "tile")

    return (
        group_by_tile(queries)
        .cogroup(group_by_tile(points))
        .applyInArrow(search_tile, _NEIGHBOUR_SCHEMA)
    )


def _nearest_in_tile(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if queries.num_rows and points.num_rows:
        combined = pa.concat_tables([points, queries], promote_options="default")
        ids = combined["id"].to_numpy()
        exclusion_codes = (
            combined["family"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        axes = (
            combined["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(ids), -1)
            .T.copy()
        )
        num_points = points.num_rows
        effective_k = min(k, points.num_rows)
        for start in range(num_points, len(ids), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            sq_distances = sum(
                (axis[batch, None] - axis[:num_points]) ** 2 for axis in axes
            )
            sq_distances[
                exclusion_codes[batch, None] == exclusion_codes[:num_points]
            ] = np.inf
            nearest = np.argpartition(sq_distances, effective_k - 1, axis=1)[
                :, :effective_k
            ]
            distances = np.sqrt(np.take_along_axis(sq_distances, nearest, axis=1))
            valid = np.isfinite(distances)
            results.append(
                (ids[batch][valid.nonzero()[0]], ids[nearest[valid]], distances[valid])
            )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["seeker", "neighbour", "distance"])
