"""Feature encoding: one-hot indices for categorical features and z-scores for numeric ones.

Each encoding is fitted as a small table that can be saved and applied to later batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    stddev_pop,
    struct,
    when,
)

from forecourt.distributed.keyed import skew_join
from forecourt.distributed.ordered import total_before
from forecourt.pricing.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def fit_category_levels(df: DataFrame) -> DataFrame:
    """Assign a zero-based ``slot`` index to each ``feature`` and ``level``, including null."""
    values = posexplode(array(*CATEGORICAL_FEATURES)).alias("feature_no", "level")
    order = ["feature_no", asc_nulls_last("level")]
    indexed_df = total_before(df.select(values).distinct(), [], order, lit(1), "slot")
    feature = get(lit(list(CATEGORICAL_FEATURES)), "feature_no")
    return indexed_df.select(feature.alias("feature"), "level", col("slot").cast("int"))


def encode_categories(df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Add ``slot_count`` and each feature's one-hot index, which is null for unseen values."""
    for name in CATEGORICAL_FEATURES:
        lookup_df = levels_df.filter(col("feature") == name).select("level", "slot")
        df = skew_join(df, lookup_df.toDF(name, f"{name}_slot"), [name])
    return df.withColumn("slot_count", levels_df.agg(count("*").cast("int")).scalar())


def fit_scaler(df: DataFrame) -> DataFrame:
    """Return the ``mean`` and population standard ``deviation`` of each numeric ``feature``."""
    statistics = [
        struct(
            lit(name).alias("feature"),
            avg(name).alias("mean"),
            when(F.min(name) < F.max(name), stddev_pop(name))
            .otherwise(0.0)
            .alias("deviation"),
        )
        for name in NUMERIC_FEATURES
    ]
    return df.agg(array(*statistics).alias("statistics")).select(inline("statistics"))


def scale_features(df: DataFrame, scaler_df: DataFrame) -> DataFrame:
    """Add each feature's z-score as ``<feature>_z``; features fitted with zero variance get 0."""
    z_scores = {
        f"{name}_z": (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaler_df.take(len(NUMERIC_FEATURES))
    }
    return df.withColumns(z_scores)
