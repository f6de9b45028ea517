"""Queries for training and evaluating price models and rating deals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.history import lifetimes
from forecourt.operators.inventory import active_offers
from forecourt.operators.records import offers_from_records
from forecourt.plans import modelling, pricing
from forecourt.pricing import deals, validation
from forecourt.pricing.features import CATEGORICAL_FEATURES, MODEL_FEATURES
from forecourt.pricing.model import EFFECT_GROUPS, RATING_COLUMNS, PriceModel
from forecourt.queries.dataset import Dataset

BACKTEST_CUTOFF = date(2025, 7, 1)

_RATED_COLUMNS = (
    "url",
    "brand_model",
    "price",
    "avg_price",
    "price_ratio",
    "predicted_ratio",
)
_DISPLAY_COLUMNS = ("row_id", "url", "model", "year")


def fit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the price model, and return its fit metrics."""
    data = Dataset(spark, data_dir)
    return modelling.train_model(
        data.market(*MODEL_FEATURES), data.output("model")
    ).rows


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable summary of the price model's training data."""
    return deals.summarize_market(
        Dataset(spark, data_dir).market("year", *CATEGORICAL_FEATURES)
    )


def rate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's expected price, value score and deal category, best deal first."""
    rated = _get_rated_offers(Dataset(spark, data_dir), "row_id", "url")
    return deals.sort_by_value_score(
        rated.select("row_id", *_RATED_COLUMNS, *RATING_COLUMNS)
    )


def price_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pricing job and return the exported offers with their savings."""
    data = Dataset(spark, data_dir)
    return pricing.price_store(data.store, data.output("rated")).rows


def rate_new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate newly scraped offers with a model trained on the store."""
    data = Dataset(spark, data_dir)
    model = PriceModel.train(data.market(*MODEL_FEATURES))
    batch = offers_from_records(data.table("scraped_offers"))
    rated = pricing.rate_batch(model, batch, ["scrape_id", "url"])
    return rated.select("scrape_id", *_RATED_COLUMNS, *RATING_COLUMNS)


def top_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 deals, formatted for display."""
    return deals.top_deals(
        _get_rated_offers(Dataset(spark, data_dir), *_DISPLAY_COLUMNS)
    )


def best_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best deal, formatted for display."""
    return deals.top_deals(
        _get_rated_offers(Dataset(spark, data_dir), *_DISPLAY_COLUMNS), 1
    ).drop("deal_rank")


def deal_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rated offers across deal categories."""
    return deals.compute_deal_distribution(_get_rated_offers(Dataset(spark, data_dir)))


def best_deal_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best deal for each tracked search."""
    rated = _get_rated_offers(Dataset(spark, data_dir), "search_url", "row_id", "url")
    best_deals = deals.get_best_deal_per_search(rated)
    offer_cols = ("row_id", "url", "brand_model", "price")
    return best_deals.select("search_url", "rated_offers", *offer_cols, *RATING_COLUMNS)


def explain_deal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each prediction into wear, engine, brand, fuel, gearbox and body contributions."""
    market = Dataset(spark, data_dir).market("row_id", *MODEL_FEATURES)
    effect_cols = [f"{group}_effect" for group in EFFECT_GROUPS]
    explained = PriceModel.train(market).explain(market.training)
    return explained.select("row_id", "base_ratio", *effect_cols, "predicted_ratio")


def deal_remark_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's deal categories with the site's own price labels."""
    return deals.compute_remark_agreement(
        _get_rated_offers(Dataset(spark, data_dir), "price_details")
    )


def deal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether higher-rated offers were delisted sooner."""
    data = Dataset(spark, data_dir)
    return deals.compute_deal_outcomes(
        _get_rated_offers(data, "url"), lifetimes(data.snapshots())
    )


def refresh_and_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the periodic refresh: apply the feed, deduplicate, retrain and rate active offers."""
    data = Dataset(spark, data_dir)
    links = data.table("search_links")
    scraped = data.table("scraped_offers")
    return pricing.refresh_and_rate(
        data.store, links, scraped, data.output("rated")
    ).rows


def new_deals_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the store from stored pages and shortlist the good deals among the new offers."""
    data = Dataset(spark, data_dir)
    tables = map(data.table, ("crawl_searches", "result_pages", "offer_pages"))
    return pricing.shortlist_new_deals(
        data.store, *tables, data.output("shortlist")
    ).rows


def price_models_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one price model per brand, and return their fit metrics."""
    data = Dataset(spark, data_dir)
    return modelling.train_brand_models(data.offers, data.output("models")).rows


def price_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly error metrics for a model trained only on offers from before the cutoff."""
    return validation.backtest(
        active_offers(Dataset(spark, data_dir).offers), BACKTEST_CUTOFF
    )


def tune_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's cross-validation error metrics for several ridge penalties."""
    market = Dataset(spark, data_dir).market("row_id", "url", *MODEL_FEATURES)
    return modelling.tune_model(market).rows


def nonlinear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a nonlinear depreciation model and return its predictions on the holdout set."""
    data = Dataset(spark, data_dir)
    market = data.market("row_id", "url", *MODEL_FEATURES)
    predictions = modelling.train_curved_model(market, data.output("model")).rows
    return predictions.select("row_id", "price_ratio", "predicted_ratio")


def robust_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score offers with a robust regression that limits the influence of incorrect prices."""
    result = modelling.train_robust_model(
        Dataset(spark, data_dir).market("row_id", *MODEL_FEATURES)
    )
    return result.rows.select("row_id", "price_ratio", "predicted_ratio", "value_score")


def _get_rated_offers(data: Dataset, *columns: str) -> DataFrame:
    return pricing.rate_active_offers(data.offers, columns)
