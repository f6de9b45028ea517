"""Feature extraction from raw offer fields, and validation of offers for pricing."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, nanvl, try_divide

from forecourt.distributed.columns import with_columns_no_pushdown
from forecourt.functions.parsing import parse_measure, parse_price, parse_year
from forecourt.schema import HOME_CURRENCY

# Reference year for computing age. Later production years are treated as typos.
PRICING_YEAR = 2025
LAST_VINTAGE_YEAR = 1980

FEATURES = (
    "price",
    "year",
    "mileage",
    "engine_capacity",
    "power",
    "age",
    "mileage_per_year",
    "brand_model",
)
NUMERIC_FEATURES = ("mileage", "engine_capacity", "power", "age", "mileage_per_year")
CATEGORICAL_FEATURES = ("brand", "fuel", "gearbox", "body")
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def with_features(offers: DataFrame, pricing_year: int = PRICING_YEAR) -> DataFrame:
    """Add the ``FEATURES`` columns. ``brand_model`` is the segment key for price comparisons."""
    parsed_cols = {
        "price": parse_price(col("price_raw")),
        "year": parse_year(col("year_raw")),
        "mileage": parse_measure(col("mileage_raw")),
        "engine_capacity": parse_measure(col("engine_capacity_raw")),
        "power": parse_measure(col("power_raw")),
    }
    age = pricing_year - col("year")
    derived_cols = {
        "age": age,
        "mileage_per_year": nanvl(try_divide("mileage", age + 1), lit(None)),
        "brand_model": concat("brand", lit("_"), "model"),
    }
    return with_columns_no_pushdown(offers, parsed_cols).withColumns(derived_cols)


def build_validation_rules(pricing_year: int = PRICING_YEAR) -> dict[str, Column]:
    """Return the conditions a valid offer must meet, keyed by failure reason in priority order."""
    return {
        "bad_price": col("price") > 0,
        "bad_year": (col("year") > LAST_VINTAGE_YEAR) & (col("year") <= pricing_year),
        "bad_engine": col("engine_capacity") > 0,
        "bad_power": col("power") > 0,
        "other_currency": col("currency") == HOME_CURRENCY,
    }


def is_valid(pricing_year: int = PRICING_YEAR) -> Column:
    return reduce(and_, build_validation_rules(pricing_year).values())


def valid_offers(offers: DataFrame, pricing_year: int = PRICING_YEAR) -> DataFrame:
    """Add features and keep offers that pass all validation rules. Missing mileage counts as 0."""
    return with_features(offers, pricing_year).filter(is_valid(pricing_year))
