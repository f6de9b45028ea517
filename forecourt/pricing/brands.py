"""Per-brand price models, each trained independently on that brand's offers.

Each step processes all brands together, keyed by brand. A brand's offers are never collected into
one task: its solver receives one aggregated row per combination of fuel, gearbox and body.
"""

import json
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, when

from forecourt.distributed.keyed import skew_join
from forecourt.distributed.quantiles import value_counts
from forecourt.pricing.features import PRICING_YEAR, valid_offers
from forecourt.pricing.market import (
    compute_bounds_by_group,
    compute_segment_stats,
    with_price_ratio,
    filter_labeled_rows,
)
from forecourt.pricing.model import PRICE_DESIGN, fit_metric_aggregates, with_rating
from forecourt.pricing.regression import FIT_TYPE, build_regression_cells, solve_cells
from forecourt.sources.scratch import materialize
from forecourt.sources.versions import VersionedFolder

MIN_TRAINING_ROWS = 30

_BRAND_KEY = ["brand"]
_SEGMENT_KEY = ["brand", "brand_model"]
_BRAND_FIT_SCHEMA = "brand string, fit string, n_features long"


@dataclass(frozen=True)
class BrandModels:
    """Per-brand price bounds and fits (``models``), with average segment prices (``segments``)."""

    models: DataFrame
    segments: DataFrame
    pricing_year: int = PRICING_YEAR

    @classmethod
    def train(
        cls, valid_offers: DataFrame, pricing_year: int = PRICING_YEAR
    ) -> "BrandModels":
        """Train on ``valid_offers`` output, skipping brands with too few training rows."""
        branded_offers = valid_offers.dropna(subset=_BRAND_KEY)
        bounds = materialize(
            compute_bounds_by_group(
                value_counts(branded_offers, _BRAND_KEY, "price"), _BRAND_KEY
            ),
            "bounds",
        )
        inliers = _filter_within_bounds(branded_offers, bounds)
        segments = materialize(compute_segment_stats(inliers, _SEGMENT_KEY), "segments")
        training_row_count = F.sum(when(col("avg_price") > 0, col("offer_count")))
        eligible_brands = (
            segments.groupBy(*_BRAND_KEY)
            .agg(
                count("*").alias("n_segments"),
                training_row_count.alias("training_rows"),
            )
            .filter(col("training_rows") >= MIN_TRAINING_ROWS)
            .drop("training_rows")
        )
        targets = with_price_ratio(inliers, segments, _SEGMENT_KEY)
        fits = _fit_per_brand(targets, eligible_brands)
        return cls(
            fits.join(eligible_brands, _BRAND_KEY).join(bounds, _BRAND_KEY),
            segments,
            pricing_year,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "BrandModels":
        version = VersionedFolder(spark, location).current()
        if "models" not in version.tables:
            raise FileNotFoundError(f"{location} holds no price models per brand")
        return cls(
            version.read("models"),
            version.read("segments"),
            version.note["pricing_year"],
        )

    def save(self, location: str) -> None:
        VersionedFolder(self.models.sparkSession, location).publish(
            {"pricing_year": self.pricing_year},
            models=self.models,
            segments=self.segments,
        )

    def rate(self, offers: DataFrame) -> DataFrame:
        """Rate each raw offer with its brand's trained model, without refitting."""
        rated_offers = self._rate_valid(valid_offers(offers, self.pricing_year))
        return rated_offers.drop(*set(self.models.columns) - set(_BRAND_KEY))

    def metrics(self, valid_offers: DataFrame) -> DataFrame:
        """Evaluate the models on ``valid_offers`` and return one row of metrics per brand."""
        return (
            self._rate_valid(valid_offers)
            .groupBy(*_BRAND_KEY, "n_features", "n_segments")
            .agg(count("*").alias("n_samples"), *fit_metric_aggregates())
            .select(
                *_BRAND_KEY,
                "n_samples",
                "n_features",
                "n_segments",
                "rmse",
                "mae",
                "r2",
            )
        )

    def _rate_valid(self, valid_offers: DataFrame) -> DataFrame:
        targets = filter_labeled_rows(
            with_price_ratio(valid_offers, self.segments, _SEGMENT_KEY)
        )
        inliers = _filter_within_bounds(targets, self.models)
        predicted_ratio = PRICE_DESIGN.prediction(col("fit"))
        return with_rating(inliers.withColumn("predicted_ratio", predicted_ratio))


def _filter_within_bounds(offers: DataFrame, brand_bounds: DataFrame) -> DataFrame:
    is_within_bounds = col("price").between(col("lower_bound"), col("upper_bound"))
    return skew_join(offers, brand_bounds, _BRAND_KEY, "inner").filter(is_within_bounds)


def _fit_per_brand(targets: DataFrame, brands: DataFrame) -> DataFrame:
    cells = skew_join(
        build_regression_cells(targets, PRICE_DESIGN, by=_BRAND_KEY),
        brands,
        _BRAND_KEY,
        "left_semi",
    )
    fits = cells.groupBy(*_BRAND_KEY).applyInArrow(_fit_brand, _BRAND_FIT_SCHEMA)
    return fits.withColumns(
        {"fit": from_json("fit", FIT_TYPE), "n_features": col("n_features").cast("int")}
    )


def _fit_brand(cells: pa.Table) -> pa.Table:
    brand = cells["brand"][0].as_py()
    fit = solve_cells(cells, PRICE_DESIGN)
    row = {
        "brand": brand,
        "fit": json.dumps(asdict(fit)),
        "n_features": fit.feature_count,
    }
    return pa.Table.from_pylist([row])
