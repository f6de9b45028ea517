"""Queries for price statistics that do not require a trained model."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.inventory import active_offers
from forecourt.plans import modelling
from forecourt.pricing import features, market, trends, trimming
from forecourt.pricing.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from forecourt.pricing.market import Market, PriceBounds
from forecourt.pricing.model import rate_by_average
from forecourt.queries.dataset import Dataset
from forecourt.sources.scratch import materialize


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price, year, mileage, engine capacity and power as numbers and add derived features."""
    parsed = features.with_features(Dataset(spark, data_dir).offers)
    return parsed.select("row_id", "url", *FEATURES)


def valid_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active offers that have valid numeric values and are priced in the home currency."""
    valid = modelling.validate_offers(Dataset(spark, data_dir).offers).rows
    return valid.select("row_id", "url", *FEATURES)


def pricing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated and excluded offers per search, with exclusions broken down by reason."""
    return market.compute_pricing_funnel(Dataset(spark, data_dir).offers)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles, IQR outlier bounds and outlier counts."""
    active_market = Dataset(spark, data_dir).market()
    return market.build_bounds_report(active_market.valid, active_market.bounds).drop(
        "kept"
    )


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds from approximate quartiles and count the prices within them."""
    prices = materialize(
        _get_valid_offers(Dataset(spark, data_dir)).select("price"), "prices"
    )
    report = market.build_bounds_report(prices, PriceBounds.estimated(prices))
    return report.drop("low_outliers", "high_outliers")


def segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price for each brand and model that meets the minimum offer count."""
    return market.compute_segment_stats(Dataset(spark, data_dir).market().kept)


def relative_price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each non-outlier price to its segment average."""
    targets = modelling.compute_targets(
        Dataset(spark, data_dir).market("row_id", "url")
    ).rows
    return targets.select(
        "row_id", "url", "brand_model", "price", "avg_price", "price_ratio"
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode brand, fuel, gearbox and body as one-hot indices and save the vocabulary."""
    data = Dataset(spark, data_dir)
    inliers = data.market("row_id", *CATEGORICAL_FEATURES).kept
    encoded = modelling.fit_encoding(inliers, data.output("levels")).rows
    return encoded.select(
        "row_id", *[f"{c}_slot" for c in CATEGORICAL_FEATURES], "slot_count"
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize numeric features to z-scores and save their means and standard deviations."""
    data = Dataset(spark, data_dir)
    training = data.market("row_id", *NUMERIC_FEATURES).training
    scaled = modelling.fit_scaling(training, data.output("scaling")).rows
    return scaled.select("row_id", *[f"{name}_z" for name in NUMERIC_FEATURES])


def baseline_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate offers using only their segment's average price as a baseline."""
    rated = rate_by_average(Dataset(spark, data_dir).market("row_id", "url").training)
    offer_cols = ("row_id", "url", "brand_model", "price", "avg_price")
    return rated.select(*offer_cols, "value_score", "savings_pln", "deal_category")


def segment_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove price outliers within each segment and summarize the remaining offers."""
    return trimming.trim_segments(_get_valid_offers(Dataset(spark, data_dir)))


def segment_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the annual depreciation for each segment."""
    return trends.compute_segment_depreciation(
        Dataset(spark, data_dir).market("age").training
    )


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly asking price index over both active and inactive offers."""
    full_market = Market(Dataset(spark, data_dir).offers, ["first_seen"])
    return trends.compute_monthly_price_index(full_market.training)


def approx_price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate low, typical and high asking prices per brand, model and production year."""
    return trends.build_price_guide(_get_valid_offers(Dataset(spark, data_dir)))


def comparable_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rated offer's five nearest neighbors with the same brand and model."""
    training = (
        Dataset(spark, data_dir).market("row_id", "url", *NUMERIC_FEATURES).training
    )
    return trends.comparable_offers(training)


def _get_valid_offers(data: Dataset) -> DataFrame:
    return features.valid_offers(active_offers(data.offers))
