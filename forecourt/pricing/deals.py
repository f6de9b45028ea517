"""Reports on rated offers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bround,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from forecourt.distributed.keyed import skew_join, first_per_key
from forecourt.functions.display import car_label, money_text, score_text, year_text
from forecourt.pricing.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from forecourt.pricing.market import Market
from forecourt.pricing.model import CATEGORY_THRESHOLDS, OVERPRICED
from forecourt.schema import HOME_CURRENCY

TOP_DEALS = 15

# Column order and rounding precision for the export of rated offers.
EXPORT_COLUMNS = (
    "row_id",
    "value_score",
    "deal_category",
    "price",
    "predicted_price",
    "brand",
    "model",
    "year",
    "age",
    "mileage",
    "engine_capacity",
    "power",
    "fuel",
    "gearbox",
    "body",
    "mileage_per_year",
    "price_ratio",
    "predicted_ratio",
    "url",
    "price_raw",
    "currency",
    "year_raw",
    "mileage_raw",
    "engine_capacity_raw",
    "power_raw",
    "savings_pln",
)
EXPORT_DECIMALS = {
    "value_score": 1,
    "price": 0,
    "predicted_price": 0,
    "mileage": 0,
    "engine_capacity": 0,
    "power": 0,
    "mileage_per_year": 0,
    "price_ratio": 3,
    "predicted_ratio": 3,
    "savings_pln": 0,
}


def sort_by_value_score(rated_df: DataFrame) -> DataFrame:
    return rated_df.orderBy(*_value_score_order(rated_df))


def filter_good_deals(rated_df: DataFrame) -> DataFrame:
    """Return the offers rated "Good Deal" or better."""
    return rated_df.filter(col("value_score") >= CATEGORY_THRESHOLDS["Good Deal"])


def top_deals(rated_df: DataFrame, limit: int = TOP_DEALS) -> DataFrame:
    """Return the top ``limit`` deals, ranked and formatted for display."""
    rank = row_number().over(Window.orderBy(*_value_score_order(rated_df)))
    return (
        sort_by_value_score(rated_df)
        .limit(limit)
        .select(
            rank.alias("deal_rank"),
            "row_id",
            "url",
            car_label(col("brand"), col("model")).alias("car_label"),
            col("year").cast("int"),
            money_text(col("price")).alias("price_text"),
            money_text(col("predicted_price")).alias("expected_text"),
            "value_score",
            score_text(col("value_score")).alias("score_text"),
            "deal_category",
        )
    )


def get_best_deal_per_search(rated_df: DataFrame) -> DataFrame:
    """Return the highest-scoring offer for each search, with its ``rated_offers`` count."""
    df = rated_df.filter(col("search_url").isNotNull())
    sizes = df.groupBy("search_url").agg(count("*").alias("rated_offers"))
    return sizes.join(
        first_per_key(df, ["search_url"], _value_score_order(rated_df)), "search_url"
    )


def compute_deal_distribution(rated_df: DataFrame) -> DataFrame:
    """Return the offer count and percentage for each non-empty deal category, largest first."""
    counts = [
        struct(
            count_if(col("deal_category") == name).alias("offer_count"),
            lit(name).alias("deal_category"),
        )
        for name in (*CATEGORY_THRESHOLDS, OVERPRICED)
    ]
    share_pct = 100 * col("offer_count") / col("total")
    return (
        rated_df.agg(count("*").alias("total"), array(*counts).alias("counts"))
        .select("total", inline(sort_array("counts", asc=False)))
        .filter(col("offer_count") > 0)
        .select("deal_category", "offer_count", share_pct.alias("share_pct"))
    )


def compute_remark_agreement(rated_df: DataFrame) -> DataFrame:
    """Return the distribution of deal categories for each of the site's own price remarks."""
    remark_total = F.sum("offer_count").over(Window.partitionBy("price_details"))
    return (
        rated_df.filter(col("price_details").isNotNull())
        .groupBy("price_details", "deal_category")
        .agg(count("*").alias("offer_count"))
        .withColumn("share_pct", 100 * col("offer_count") / remark_total)
    )


def compute_deal_outcomes(rated_df: DataFrame, lifetimes_df: DataFrame) -> DataFrame:
    """Return the count, share and mean days listed of delisted offers per deal category."""
    days_to_delisting = when(col("gone_at").isNotNull(), col("days_listed"))
    return (
        skew_join(
            rated_df.select("url", "deal_category"), lifetimes_df, ["url"], "inner"
        )
        .groupBy("deal_category")
        .agg(
            count("*").alias("offer_count"),
            count("gone_at").alias("gone"),
            (count("gone_at") / count("*")).alias("gone_share"),
            avg(days_to_delisting).alias("mean_days"),
        )
    )


def summarize_market(market: Market) -> DataFrame:
    """Return a one-row summary of the market's training data, formatted for display.

    The market must include the ``year`` column and the categorical features.
    """
    unit = lit(f" {HOME_CURRENCY}")
    dash = lit(" - ")
    level_counts = [count_distinct(struct(name)) for name in CATEGORICAL_FEATURES]
    features_df = market.kept.select(*CATEGORICAL_FEATURES).distinct()
    features_df = features_df.agg(
        (len(NUMERIC_FEATURES) + sum(level_counts)).cast("int")
    )
    segments_df = market.training.groupBy("brand", "brand_model").agg(
        count("*").alias("offers"),
        F.sum("price").alias("asked"),
        *[F.min(name).alias(f"lowest_{name}") for name in ("price", "year")],
        *[F.max(name).alias(f"highest_{name}") for name in ("price", "year")],
    )

    def format_range(name: str, fmt: Callable[[Column], Column]) -> Column:
        return concat(fmt(F.min(f"lowest_{name}")), dash, fmt(F.max(f"highest_{name}")))

    summary_df = segments_df.agg(
        zeroifnull(F.sum("offers")).alias("total_offers"),
        concat(format_range("price", money_text), unit).alias("price_range"),
        format_range("year", year_text).alias("year_range"),
        count_distinct("brand").alias("brands"),
        count_distinct("brand_model").alias("segments"),
        concat(money_text(F.sum("asked") / F.sum("offers")), unit).alias(
            "avg_price_text"
        ),
    )
    return summary_df.withColumn("features_used", features_df.scalar())


def format_for_export(rated_df: DataFrame) -> DataFrame:
    """Select the available ``EXPORT_COLUMNS``, rounded half to even, with the best deal first."""
    columns = [
        (
            bround(name, EXPORT_DECIMALS[name]).alias(name)
            if name in EXPORT_DECIMALS
            else name
        )
        for name in EXPORT_COLUMNS
        if name in rated_df.columns
    ]
    return sort_by_value_score(rated_df).select(*columns)


def _value_score_order(rated_df: DataFrame) -> list[Column]:
    tiebreakers = [
        name for name in ("url", "row_id", "scrape_id") if name in rated_df.columns
    ]
    return [desc_nulls_last("value_score"), *map(asc_nulls_last, tiebreakers)]
