"""Jobs that prepare, train, check and save price models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, min_by

from forecourt.operators.inventory import active_offers
from forecourt.plans.result import JobResult, collect_metrics
from forecourt.pricing import encoding
from forecourt.pricing.brands import BrandModels
from forecourt.pricing.curved import CurvedPriceModel
from forecourt.pricing.features import (
    MODEL_FEATURES,
    PRICING_YEAR,
    is_valid,
    valid_offers,
    with_features,
)
from forecourt.pricing.market import Market, build_bounds_report
from forecourt.pricing.model import PRICE_DESIGN, PriceModel, require_fit, with_rating
from forecourt.pricing.regression import LeastSquares
from forecourt.pricing.robust import fit_huber
from forecourt.pricing.validation import cross_validate, fold_number
from forecourt.sources.scratch import materialize
from forecourt.sources.versions import VersionedFolder


def validate_offers(offers: DataFrame, pricing_year: int = PRICING_YEAR) -> JobResult:
    """Keep the active offers that are fit for pricing, and report how many those are."""
    active = active_offers(offers)
    counts = with_features(active, pricing_year).agg(
        count("*").alias("active_rows"),
        count_if(is_valid(pricing_year)).alias("valid_rows"),
    )
    return JobResult(
        "validate", valid_offers(active, pricing_year), collect_metrics(counts)
    )


def compute_targets(market: Market) -> JobResult:
    """The market's relative prices, with its bounds and the number of trimmed rows."""
    figures = collect_metrics(build_bounds_report(market.valid, market.bounds))
    figures["trimmed_rows"] = figures["valid_count"] - figures["kept"]
    return JobResult("targets", market.targets, figures)


def fit_encoding(rows: DataFrame, output: str) -> JobResult:
    """Learn the category levels of ``rows``, save them as the table ``levels`` and apply them."""
    saved = VersionedFolder(rows.sparkSession, output).publish(
        levels=encoding.fit_category_levels(rows)
    )
    encoded = encoding.encode_categories(rows, saved.read("levels"))
    return JobResult("encode", encoded, written_to=saved.path)


def fit_scaling(rows: DataFrame, output: str) -> JobResult:
    """Learn means and deviations of ``rows``, save them as the table ``scaling`` and apply them."""
    saved = VersionedFolder(rows.sparkSession, output).publish(
        scaling=encoding.fit_scaler(rows)
    )
    scaled = encoding.scale_features(rows, saved.read("scaling"))
    return JobResult("scale", scaled, written_to=saved.path)


def train_model(market: Market, output: str) -> JobResult:
    """Train and save the price model; the metrics are those of the model as loaded again."""
    PriceModel.train(market).save(output)
    model = PriceModel.load(market.valid.sparkSession, output)
    return JobResult("train", model.metrics(market.training), written_to=output)


def train_brand_models(
    offers: DataFrame, output: str, pricing_year: int = PRICING_YEAR
) -> JobResult:
    """Train and save a model for every brand of the active offers; return each one's metrics."""
    valid = valid_offers(active_offers(offers), pricing_year)
    valid = materialize(
        valid.select("brand_model", "price", *MODEL_FEATURES), "valid-offers"
    )
    BrandModels.train(valid, pricing_year).save(output)
    models = BrandModels.load(offers.sparkSession, output)
    return JobResult("train per brand", models.metrics(valid), written_to=output)


def tune_model(market: Market) -> JobResult:
    """Cross-validate the ridge penalties and report the one with the lowest error."""
    errors = materialize(cross_validate(market.training), "cross-validation")
    best = min_by("penalty", "rmse").alias("best_penalty")
    return JobResult("tune", errors, collect_metrics(errors.agg(best)))


def train_curved_model(market: Market, output: str) -> JobResult:
    """Train and save the curved model on four folds, and predict the fifth.

    The figures compare its error on those held-out offers with the linear model's.
    """
    spark = market.valid.sparkSession
    fitting = market.training.filter(fold_number() != 0)
    CurvedPriceModel.train(fitting, market.pricing_year).save(spark, output)
    model = CurvedPriceModel.load(spark, output)
    held_out = model.predict(market.training.filter(fold_number() == 0))

    linear = require_fit(LeastSquares(fitting, PRICE_DESIGN).solve())
    errors = PRICE_DESIGN.predict(held_out, linear, "linear_ratio").agg(
        avg(F.abs(col("predicted_ratio") - col("price_ratio"))).alias("curved_mae"),
        avg(F.abs(col("linear_ratio") - col("price_ratio"))).alias("linear_mae"),
    )
    return JobResult(
        "train curved", held_out, collect_metrics(errors), written_to=output
    )


def train_robust_model(market: Market) -> JobResult:
    """Rate the training offers by the Huber fit; report its loss and whether it converged."""
    robust = fit_huber(market.training)
    rated = with_rating(
        PRICE_DESIGN.predict(market.training, robust.fit, "predicted_ratio")
    )
    figures = {
        "loss": robust.loss,
        "passes": robust.passes,
        "converged": robust.converged,
    }
    return JobResult("train robust", rated, figures)
