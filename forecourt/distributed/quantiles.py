"""Exact quantiles without collecting a group's values into a single task.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory. Both quantile
functions here match its results: quantile p lies at position p * (n - 1) of the sorted values,
with linear interpolation. Nulls are ignored.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, log1p, signum, when

from forecourt.distributed.keyed import skew_join
from forecourt.distributed.ordered import total_before

# The logarithm of a double is below 710, so the initial histogram has under 200,000 buckets
# for any input; price data populates about 1,000.
_BUCKETS_PER_LOG_UNIT = 128
_SUBDIVISIONS = 2**17


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> tuple[int, list[float | None]]:
    """Return the non-null count and the quantiles, which are None if there are no values.

    The first pass builds a coarse histogram. Each later pass subdivides only the buckets that
    contain a target rank, until each has a single distinct value. Price data needs one such pass.
    """
    value = col(column)
    coarse_index = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    buckets = _compute_histogram(df, value, coarse_index)
    count = sum(bucket.size for bucket in buckets)
    if not count:
        return 0, [None] * len(probabilities)

    positions = [p * (count - 1) for p in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    while True:
        buckets.sort()
        cumulative_counts = list(accumulate(bucket.size for bucket in buckets))
        bucket_by_rank = {
            rank: buckets[bisect_right(cumulative_counts, rank)] for rank in ranks
        }
        to_split = {
            bucket for bucket in bucket_by_rank.values() if bucket.low < bucket.high
        }
        if not to_split:
            break
        fine_index = coalesce(
            *[_sub_bucket_index(value, bucket, i) for i, bucket in enumerate(to_split)]
        )
        buckets = [b for b in buckets if b not in to_split] + _compute_histogram(
            df, value, fine_index
        )

    def interpolate(position: float) -> float:
        lower = bucket_by_rank[math.floor(position)].low
        upper = bucket_by_rank[math.ceil(position)].low
        return lower + (upper - lower) * (position % 1)

    return count, [interpolate(position) for position in positions]


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count each non-null value of ``column`` per group, as ``occurrences``."""
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(*keys, column).agg(F.count("*").alias("occurrences"))


def quantiles_by_group(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Aggregate ``value_counts`` output to one row per group, with a column per named quantile."""
    ranked_df = total_before(counts, keys, [column], col("occurrences"), "_first_rank")
    last_ranks = ranked_df.groupBy(*keys).agg(
        (F.sum("occurrences") - 1).alias("_last_rank")
    )

    def get_value_at(rank: Column) -> Column:
        return F.max(when(col("_first_rank") <= rank, col(column)))

    def compute_quantile(probability: float) -> Column:
        position = col("_last_rank") * float(probability)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return (
        skew_join(ranked_df, last_ranks, keys)
        .groupBy(*keys)
        .agg(*[compute_quantile(p).alias(name) for name, p in probabilities.items()])
    )


def _compute_histogram(
    df: DataFrame, value: Column, bucket_index: Column
) -> list[_Bucket]:
    bucket_stats = (
        df.filter(bucket_index.isNotNull())
        .groupBy(bucket_index)
        .agg(F.min(value), F.max(value), F.count("*"))
        .collect()
    )
    return [_Bucket(*row[1:]) for row in bucket_stats]


def _sub_bucket_index(value: Column, bucket: _Bucket, index: int) -> Column:
    """Return the sub-bucket index for values within ``bucket``, or null for all other values."""
    fraction = (value - bucket.low) / (bucket.high - bucket.low)
    offset = when(value == bucket.high, _SUBDIVISIONS).otherwise(
        floor(fraction * _SUBDIVISIONS)
    )
    return when(
        value.between(bucket.low, bucket.high), index * (_SUBDIVISIONS + 1) + offset
    )
