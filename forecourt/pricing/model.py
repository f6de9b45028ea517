"""A linear model that predicts a car's price relative to its segment average."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from forecourt.errors import NoUsableOffersError
from forecourt.pricing.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    valid_offers,
)
from forecourt.pricing.market import (
    Market,
    PriceBounds,
    with_price_ratio,
    filter_labeled_rows,
)
from forecourt.pricing.regression import Design, LeastSquares, LinearFit
from forecourt.sources.versions import VersionedFolder

PRICE_DESIGN = Design("price_ratio", NUMERIC_FEATURES, CATEGORICAL_FEATURES)

# Minimum value score for each deal category; lower or null scores are rated overpriced.
CATEGORY_THRESHOLDS = {
    "Excellent Deal": 15,
    "Good Deal": 8,
    "Fair Price": -5,
    "Slightly Overpriced": -15,
}
OVERPRICED = "Overpriced"

RATING_COLUMNS = ("predicted_price", "value_score", "deal_category")

EFFECT_GROUPS = {
    "wear": ("mileage", "age", "mileage_per_year"),
    "engine": ("engine_capacity", "power"),
    **{name: (name,) for name in CATEGORICAL_FEATURES},
}


@dataclass(frozen=True)
class PriceModel:
    """A linear model of ``price_ratio``, with its market's price bounds and segment averages."""

    fit: LinearFit
    bounds: PriceBounds
    segments: DataFrame
    pricing_year: int

    @classmethod
    def train(cls, market: Market) -> "PriceModel":
        fit = require_fit(LeastSquares(market.targets, PRICE_DESIGN).solve())
        return cls(fit, market.bounds, market.segments, market.pricing_year)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "PriceModel":
        version = VersionedFolder(spark, location).current()
        if "fit" not in version.note:
            raise FileNotFoundError(
                f"{location} holds no price model of the linear kind"
            )
        fit = LinearFit(**version.note["fit"])
        bounds = PriceBounds(**version.note["bounds"])
        return cls(fit, bounds, version.read("segments"), version.note["pricing_year"])

    def save(self, location: str) -> None:
        meta = {
            "fit": asdict(self.fit),
            "bounds": asdict(self.bounds),
            "pricing_year": self.pricing_year,
        }
        VersionedFolder(self.segments.sparkSession, location).publish(
            meta, segments=self.segments
        )

    def rate(self, targets_df: DataFrame) -> DataFrame:
        """Rate the ``targets`` of any ``Market`` against that market's segment averages."""
        return with_rating(
            PRICE_DESIGN.predict(targets_df, self.fit, "predicted_ratio")
        )

    def rate_frozen(self, offers: DataFrame) -> DataFrame:
        """Rate raw offers against the bounds and averages that the model was trained with.

        Each offer is rated independently, so ``offers`` may be a streaming DataFrame. Offers that
        are invalid, out of bounds or in an unknown segment are dropped.
        """
        df = valid_offers(offers, self.pricing_year).filter(
            self.bounds.contain(col("price"))
        )
        return self.rate(filter_labeled_rows(with_price_ratio(df, self.segments)))

    def explain(self, targets_df: DataFrame) -> DataFrame:
        """Decompose ``predicted_ratio`` into ``base_ratio`` and one effect per feature group."""
        base = col("_fit.base")
        effects = PRICE_DESIGN.effects(col("_fit"))
        terms = {
            f"{group}_effect": sum(effects[name] for name in names)
            for group, names in EFFECT_GROUPS.items()
        }
        columns = {
            "base_ratio": base,
            **terms,
            "predicted_ratio": sum(terms.values(), base),
        }
        return (
            targets_df.withColumn("_fit", self.fit.column())
            .withColumns(columns)
            .drop("_fit")
        )

    def metrics(self, training_df: DataFrame) -> DataFrame:
        """Return one row of goodness-of-fit metrics for ``training_df``."""
        metrics_df = self.rate(training_df).agg(
            count("*").alias("n_samples"),
            *fit_metric_aggregates(),
            avg("price_ratio").alias("price_ratio_mean"),
            stddev_samp("price_ratio").alias("price_ratio_std"),
        )
        return metrics_df.select(
            "n_samples",
            lit(self.fit.feature_count).alias("n_features"),
            self.segments.agg(count("*")).scalar().alias("n_segments"),
            *metrics_df.columns[1:],
        )


def require_fit(fit: LinearFit | None) -> LinearFit:
    if fit is None:
        raise NoUsableOffersError(
            "There is no training row: no valid offer lies in a segment with an average price."
        )
    return fit


def deal_category(score: Column) -> Column:
    cases = [
        when(score >= threshold, name)
        for name, threshold in CATEGORY_THRESHOLDS.items()
    ]
    return coalesce(*cases, lit(OVERPRICED))


def with_rating(predictions_df: DataFrame) -> DataFrame:
    """Derive the predicted price, savings, value score and deal category from ``predicted_ratio``.

    ``value_score`` is the predicted price minus the asking price, as a percentage of the
    segment average. ``ratio_difference`` is ``actual_ratio`` minus ``predicted_ratio``.
    """
    predicted_price = col("avg_price") * col("predicted_ratio")
    rating_cols = {
        "predicted_price": predicted_price,
        "savings_pln": predicted_price - col("price"),
        "actual_ratio": col("price_ratio"),
        "ratio_difference": col("price_ratio") - col("predicted_ratio"),
        "value_score": 100 * prediction_error(),
    }
    rated_df = predictions_df.withColumns(rating_cols)
    return rated_df.withColumn("deal_category", deal_category(col("value_score")))


def rate_by_average(targets_df: DataFrame) -> DataFrame:
    """Rate offers without a model, using the segment average as the predicted price."""
    return with_rating(targets_df.withColumn("predicted_ratio", lit(1.0)))


def prediction_error() -> Column:
    return col("predicted_ratio") - col("price_ratio")


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))


def fit_metric_aggregates() -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` aggregates; ``r2`` is null for a constant target."""
    error = prediction_error()
    unexplained_fraction = try_divide(avg(error * error), var_pop("price_ratio"))
    return [
        root_mean_square(error).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(
            F.min("price_ratio") < F.max("price_ratio"), 1 - unexplained_fraction
        ).alias("r2"),
    ]
