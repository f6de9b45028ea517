"""Iterative removal of price outliers from each segment until convergence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.distributed.keyed import skew_join, anti_join, semi_join
from forecourt.distributed.quantiles import value_counts
from forecourt.pricing.market import QUARTILES, PriceBounds, compute_bounds_by_group
from forecourt.schema import DOUBLE, INT, LONG, TEXT, struct_type
from forecourt.sources.scratch import materialize

# Keep prices within this tolerance of a bound so rounding errors cannot make them outliers.
TOLERANCE = 1e-6

MAX_PRICES_PER_TASK = 500_000

_SEGMENT_KEY = ["brand_model"]
_TRIM_RESULT_SCHEMA = struct_type(
    brand_model=TEXT,
    rounds=INT,
    kept=LONG,
    removed=LONG,
    lower_bound=DOUBLE,
    upper_bound=DOUBLE,
    mean_price=DOUBLE,
)


def trim_segments(
    valid_offers: DataFrame, max_prices_per_task: int = MAX_PRICES_PER_TASK
) -> DataFrame:
    """Trim outliers and return each segment's round count, offer statistics and final bounds.

    Only rounds that remove outliers are counted. Offers are first aggregated into counts per
    distinct price. Segments with at most ``max_prices_per_task`` distinct prices are trimmed to
    convergence in a single task; larger segments need one Spark pass per round.
    """
    counts = value_counts(
        valid_offers.dropna(subset=_SEGMENT_KEY), _SEGMENT_KEY, "price"
    )
    counts = materialize(counts, "price-counts")
    large_segments = (
        counts.groupBy(*_SEGMENT_KEY)
        .agg(count("*").alias("prices"), F.sum("occurrences").alias("offers"))
        .where(col("prices") > max_prices_per_task)
    )
    if large_segments.isEmpty():
        return _trim_within_tasks(counts)
    return _trim_within_tasks(
        anti_join(counts, large_segments, _SEGMENT_KEY)
    ).unionByName(
        _trim_across_tasks(
            skew_join(counts, large_segments.drop("prices"), _SEGMENT_KEY, "inner")
        )
    )


def _trim_within_tasks(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_SEGMENT_KEY).applyInArrow(
        _trim_segment, _TRIM_RESULT_SCHEMA
    )


def _trim_segment(segment: pa.Table) -> pa.Table:
    segment = segment.sort_by("price")
    prices = segment["price"].to_numpy()
    counts = segment["occurrences"].to_numpy()
    num_offers, rounds = counts.sum(), 0
    while True:
        cum_counts = counts.cumsum()
        positions = np.array(list(QUARTILES.values())) * (cum_counts[-1] - 1)
        lower = prices[cum_counts.searchsorted(np.floor(positions), side="right")]
        upper = prices[cum_counts.searchsorted(np.ceil(positions), side="right")]
        bounds = PriceBounds(
            cum_counts[-1], *(lower + (upper - lower) * (positions % 1))
        )
        in_bounds = (prices >= bounds.lower - TOLERANCE) & (
            prices <= bounds.upper + TOLERANCE
        )
        if in_bounds.all():
            break
        prices = prices[in_bounds]
        counts = counts[in_bounds]
        rounds = rounds + 1
    name = segment["brand_model"][0].as_py()
    num_kept = cum_counts[-1]
    row = (
        name,
        rounds,
        num_kept,
        num_offers - num_kept,
        bounds.lower,
        bounds.upper,
        prices @ counts / num_kept,
    )
    return pa.table(
        [[value] for value in row], schema=to_arrow_schema(_TRIM_RESULT_SCHEMA)
    )


def _trim_across_tasks(counts: DataFrame, rounds: int = 0) -> DataFrame:
    bound_cols = ("lower_bound", "upper_bound")
    in_bounds = col("price").between(
        col(bound_cols[0]) - TOLERANCE, col(bound_cols[1]) + TOLERANCE
    )
    flagged = skew_join(
        counts, compute_bounds_by_group(counts, _SEGMENT_KEY), _SEGMENT_KEY
    ).withColumn("stays", in_bounds)
    flagged = materialize(flagged, "judged-prices")
    outliers = flagged.where(~col("stays"))
    num_kept = F.sum("occurrences")
    converged = (
        anti_join(flagged, outliers, _SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY, *bound_cols, "offers")
        .agg(
            lit(rounds).alias("rounds"),
            num_kept.alias("kept"),
            (col("offers") - num_kept).alias("removed"),
            (F.sum(col("price") * col("occurrences")) / num_kept).alias("mean_price"),
        )
        .select(*_TRIM_RESULT_SCHEMA.names)
    )
    if outliers.isEmpty():
        return converged
    remaining = semi_join(flagged.where("stays"), outliers, _SEGMENT_KEY).select(
        *counts.columns
    )
    return converged.unionByName(_trim_across_tasks(remaining, rounds + 1))
