"""Price trends by age, month and production year, and lookup of comparable offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    percentile_approx,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from forecourt.distributed.keyed import skew_join
from forecourt.distributed.neighbours import nearest_neighbours
from forecourt.distributed.quantiles import quantiles_by_group, value_counts
from forecourt.errors import ForecourtError
from forecourt.functions.times import month_start
from forecourt.pricing.encoding import fit_scaler, scale_features
from forecourt.pricing.market import MIN_SEGMENT_OFFERS

NUM_COMPARABLES = 5

_GUIDE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The price guide's quantiles have a relative rank error of at most 1 / accuracy.
_GUIDE_ACCURACY = 1000


def compute_segment_depreciation(training_df: DataFrame) -> DataFrame:
    """Regress price on age for each segment and return the slope, intercept and R-squared."""
    ages_differ = F.min("age") < F.max("age")
    prices_differ = F.min("price") < F.max("price")
    return training_df.groupBy("brand_model").agg(
        count("*").alias("offer_count"),
        when(ages_differ, regr_slope("price", "age")).alias("price_per_year"),
        when(ages_differ, regr_intercept("price", "age")).alias("price_when_new"),
        when(ages_differ & prices_differ, regr_r2("price", "age")).alias("r2"),
    )


def compute_monthly_price_index(training_df: DataFrame) -> DataFrame:
    """Compute the median asking price and price index by the month offers were first seen.

    The index averages prices relative to their segments, so changes in the mix of brands and
    models alone do not affect it.
    """
    keys = ["month_start"]
    dated_df = training_df.withColumn("month_start", month_start("first_seen")).dropna(
        subset=keys
    )
    price_counts = value_counts(dated_df, keys, "price")
    medians_df = quantiles_by_group(price_counts, keys, "price", {"median_price": 0.5})
    monthly_df = dated_df.groupBy(*keys).agg(
        count("*").alias("offer_count"), (100 * avg("price_ratio")).alias("price_index")
    )
    prev_df = monthly_df.select(add_months("month_start", 1), "price_index").toDF(
        *keys, "before"
    )
    month_on_month = try_divide("price_index", "before").alias("month_on_month")
    return (
        monthly_df.join(medians_df, keys)
        .join(prev_df, keys, "left")
        .select(*keys, "offer_count", "median_price", "price_index", month_on_month)
    )


def build_price_guide(valid_df: DataFrame) -> DataFrame:
    """Return approximate p10, p50 and p90 prices for each segment and production year."""
    quantiles = percentile_approx(
        "price", list(_GUIDE_QUANTILES.values()), _GUIDE_ACCURACY
    )
    return (
        valid_df.filter(col("brand_model").isNotNull())
        .groupBy("brand_model", col("year").cast("int").alias("year"))
        .agg(
            count("*").alias("offer_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_GUIDE_QUANTILES)],
        )
        .filter(col("offer_count") >= MIN_SEGMENT_OFFERS)
    )


def comparable_offers(training_df: DataFrame, k: int = NUM_COMPARABLES) -> DataFrame:
    """Find each offer's ``k`` nearest neighbours in its segment by age, mileage and power.

    Rows with the same URL as the offer are excluded. ``row_id`` must be unique and non-null.
    """
    if not training_df.filter(col("row_id").isNull()).isEmpty():
        raise ForecourtError(
            "Some offers have no row_id yet; run `save --number-rows` first."
        )
    scaled_df = scale_features(training_df, fit_scaler(training_df))
    feature_cols = ("age_z", "mileage_z", "power_z")
    knn_df = nearest_neighbours(
        scaled_df, "row_id", "brand_model", feature_cols, "url", k
    )
    prices = training_df.select("row_id", "price").toDF("neighbour", "other_price")
    return skew_join(knn_df, prices, ["neighbour"]).withColumnRenamed(
        "neighbour", "other_row_id"
    )
