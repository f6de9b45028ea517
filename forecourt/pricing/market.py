"""The market against which a price is judged: valid offers, outlier bounds, segment averages."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from forecourt.distributed.keyed import skew_join
from forecourt.distributed.quantiles import exact_quantiles, quantiles_by_group
from forecourt.operators.inventory import active_offers
from forecourt.pricing.features import (
    PRICING_YEAR,
    build_validation_rules,
    valid_offers,
    with_features,
)
from forecourt.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}

# Fewer offers than this give a segment no trustworthy average.
MIN_SEGMENT_OFFERS = 3

# Estimated quartiles are off by at most one in this many ranks.
_APPROX_QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class PriceBounds:
    """Prices more than one interquartile range outside the quartiles are outliers."""

    valid_count: int
    q1: float | None
    q3: float | None

    @classmethod
    def exact(cls, offers: DataFrame) -> "PriceBounds":
        count, (q1, q3) = exact_quantiles(offers, "price", list(QUARTILES.values()))
        return cls(count, q1, q3)

    @classmethod
    def estimated(cls, offers: DataFrame) -> "PriceBounds":
        """Bounds from a quantile sketch, which needs a single pass."""
        sketch = percentile_approx(
            "price", list(QUARTILES.values()), _APPROX_QUANTILE_ACCURACY
        )
        count, quartiles = offers.agg(F.count("price"), sketch).first()
        return cls(count, *(quartiles or (None, None)))

    @property
    def lower(self) -> float | None:
        return max(0.0, self.q1 - (self.q3 - self.q1)) if self.valid_count else None

    @property
    def upper(self) -> float | None:
        return self.q3 + (self.q3 - self.q1) if self.valid_count else None

    def contain(self, price: Column) -> Column:
        return price.between(self.lower, self.upper)

    def columns(self) -> list[Column]:
        limits = dict(
            q1=self.q1, q3=self.q3, lower_bound=self.lower, upper_bound=self.upper
        )
        return [
            lit(self.valid_count).cast("long").alias("valid_count"),
            *[lit(limit).cast("double").alias(name) for name, limit in limits.items()],
        ]


class Market:
    """The valid ones among ``offers``, whatever their state, and what follows from their prices.

    Quartiles, averages, fitting and rating each need a pass over the offers. The texts are
    parsed once, into a narrow scratch table of the price, the segment and the given ``columns``.
    """

    def __init__(
        self,
        offers: DataFrame,
        columns: Sequence[str] = (),
        pricing_year: int = PRICING_YEAR,
    ):
        names = dict.fromkeys([*columns, "brand_model", "price"])
        self.valid = materialize(
            valid_offers(offers, pricing_year).select(*names), "valid-offers"
        )
        self.bounds = PriceBounds.exact(self.valid)
        self.kept = self.valid.filter(self.bounds.contain(col("price")))
        self.pricing_year = pricing_year

    @cached_property
    def segments(self) -> DataFrame:
        """The segment averages. As a written table they are broadcast only while they are small."""
        return materialize(compute_segment_stats(self.kept), "segments")

    @cached_property
    def targets(self) -> DataFrame:
        """The offers within the bounds, with ``avg_price`` and ``price_ratio`` if any."""
        return with_price_ratio(self.kept, self.segments)

    @property
    def training(self) -> DataFrame:
        return filter_labeled_rows(self.targets)


def build_bounds_report(valid: DataFrame, bounds: PriceBounds) -> DataFrame:
    """One row: the bounds, and how many prices lie below, above and within them."""
    price = col("price")
    return valid.agg(
        *bounds.columns(),
        count_if(price < lit(bounds.lower)).alias("low_outliers"),
        count_if(price > lit(bounds.upper)).alias("high_outliers"),
        count_if(bounds.contain(price)).alias("kept"),
    )


def compute_bounds_by_group(price_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``lower_bound`` and ``upper_bound`` of each group of counted prices."""
    q1, q3 = col("q1"), col("q3")
    return quantiles_by_group(price_counts, keys, "price", QUARTILES).select(
        *keys,
        greatest(q1 - (q3 - q1), lit(0.0)).alias("lower_bound"),
        (q3 + (q3 - q1)).alias("upper_bound"),
    )


def compute_segment_stats(
    kept: DataFrame, keys: Sequence[str] = ("brand_model",)
) -> DataFrame:
    """Each large enough segment's size and its average price in whole units."""
    return (
        kept.filter(col("brand_model").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("offer_count"), bround(avg("price")).alias("avg_price"))
        .filter(col("offer_count") >= MIN_SEGMENT_OFFERS)
    )


def with_price_ratio(
    offers: DataFrame, segments: DataFrame, keys: Sequence[str] = ("brand_model",)
) -> DataFrame:
    """Add the segment's ``avg_price`` and the price relative to it; both may be null."""
    averaged = skew_join(offers, segments.select(*keys, "avg_price"), keys)
    return averaged.withColumn("price_ratio", try_divide("price", "avg_price"))


def filter_labeled_rows(targets: DataFrame) -> DataFrame:
    """The rows that have a ``price_ratio``, from which a model can learn."""
    return targets.filter(col("price_ratio").isNotNull())


def compute_pricing_funnel(
    offers: DataFrame, pricing_year: int = PRICING_YEAR
) -> DataFrame:
    """Per search, how many stored rows are rated and for which first reason the others are not."""
    market = Market(active_offers(offers), pricing_year=pricing_year)
    hurdles = {
        "not_active": col("is_active"),
        **build_validation_rules(pricing_year),
        "price_outlier": market.bounds.contain(col("price")),
        "no_segment": col("price_ratio").isNotNull(),
    }
    failures = [
        when(~passed.eqNullSafe(True), name) for name, passed in hurdles.items()
    ]
    return (
        with_price_ratio(with_features(offers, pricing_year), market.segments)
        .groupBy("search_url", coalesce(*failures, lit("rated")).alias("outcome"))
        .agg(F.count("*").alias("offer_count"))
    )
