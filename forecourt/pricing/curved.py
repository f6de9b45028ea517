"""A price model for nonlinear depreciation.

A car loses a percentage of its value each year, not a fixed amount, and it loses most early on.
This model therefore predicts the log price ratio from a linear spline in age and the logarithms
of mileage, engine capacity and power. It is still linear in its coefficients and is fitted in one
pass, where a tree ensemble would need hundreds.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, log, log1p

from forecourt.pricing.features import CATEGORICAL_FEATURES, PRICING_YEAR
from forecourt.pricing.model import require_fit, with_rating
from forecourt.pricing.regression import Design, LeastSquares, LinearFit
from forecourt.sources.versions import VersionedFolder

# The ages, in years, at which the rate of depreciation may change.
AGE_KNOTS = (3, 7, 12, 20)

_RIDGE_PENALTY = 1e-4

MAX_RATIO = 20.0


@dataclass(frozen=True)
class CurvedPriceModel:
    """A ridge regression model of the logarithm of ``price_ratio``.

    Extreme feature values would give implausible predictions, so predictions are clipped between
    ``1 / max_ratio`` and ``max_ratio`` times the segment average. None disables clipping.
    """

    fit: LinearFit
    pricing_year: int = PRICING_YEAR
    max_ratio: float | None = MAX_RATIO

    @classmethod
    def train(
        cls,
        training_df: DataFrame,
        pricing_year: int = PRICING_YEAR,
        max_ratio: float | None = MAX_RATIO,
    ) -> "CurvedPriceModel":
        df = training_df.withColumns(
            {**_build_basis_columns(), "log_ratio": log("price_ratio")}
        )
        # The logarithm magnifies tiny placeholder prices, so downweight them by their price ratio.
        weight = least("price_ratio", lit(1.0))
        fit = LeastSquares(df, _design(), weight).solve(_RIDGE_PENALTY)
        return cls(require_fit(fit), pricing_year, max_ratio)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "CurvedPriceModel":
        metadata = VersionedFolder(spark, location).current().note
        if "curved_fit" not in metadata:
            raise FileNotFoundError(
                f"{location} holds no price model of the curved kind"
            )
        fit = LinearFit(**metadata["curved_fit"])
        return cls(fit, metadata["pricing_year"], metadata.get("max_ratio", MAX_RATIO))

    def save(self, spark: SparkSession, location: str) -> None:
        metadata = {"curved_fit": asdict(self.fit), "pricing_year": self.pricing_year}
        VersionedFolder(spark, location).publish(
            metadata | {"max_ratio": self.max_ratio}
        )

    def rate(self, targets_df: DataFrame) -> DataFrame:
        """Rate the ``targets`` of any ``Market`` against that market's segment averages."""
        return with_rating(self.predict(targets_df))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted_ratio`` column."""
        predicted = _design().predict(
            df.withColumns(_build_basis_columns()), self.fit, "log_ratio"
        )
        ratio = exp("log_ratio")
        if self.max_ratio is not None:
            ratio = greatest(least(ratio, lit(self.max_ratio)), lit(1 / self.max_ratio))
        return predicted.select(*df.columns, ratio.alias("predicted_ratio"))


def _build_basis_columns() -> dict[str, Column]:
    return {
        **{
            f"years_past_{k}": greatest(col("age") - k, lit(0.0))
            for k in (0, *AGE_KNOTS)
        },
        "log_mileage": log1p(col("mileage") / 100_000),
        "log_yearly_mileage": log1p(col("mileage_per_year") / 10_000),
        "mileage_unstated": (col("mileage") == 0).cast("double"),
        "log_capacity": log("engine_capacity"),
        "log_power": log("power"),
    }


def _design() -> Design:
    return Design("log_ratio", tuple(_build_basis_columns()), CATEGORICAL_FEATURES)
