"""Rank, join and replicate rows by keys that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

DIGEST_COLUMN = "_digest"

_COPIES_PER_BLOCK = 1000


def with_digest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``DIGEST_COLUMN``, a hash of the string keys, for use as the leading sort key.

    Spark's fast prefix comparison only helps when the first eight bytes differ, and every URL
    starts with ``https://``. The original keys still determine equality.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumn(
        DIGEST_COLUMN, F.hash(lit(0), *[key for key in keys if key in string_columns])
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key. Null is treated as a regular key value."""
    return rank_per_key(df, keys, order, limit, "_rank").drop("_rank")


def rank_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_column``.

    Spark applies a limit on ``row_number`` inside every map task before the shuffle, so a hot
    key sends at most ``limit`` rows per input partition to its reducer.
    """
    row_number = F.row_number().over(
        Window.partitionBy(DIGEST_COLUMN, *keys).orderBy(*order)
    )
    ranked_df = with_digest(df, keys).withColumn(rank_column, row_number)
    return ranked_df.filter(col(rank_column) <= limit).drop(DIGEST_COLUMN)


def skew_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join read
    directly from a shuffle. After a plain ``groupBy`` on the join key they do not, so the hot key
    would stay in one task. Null-safe equality hashes the keys differently, which forces a separate
    shuffle of the small side and keeps the join splittable. It also makes null keys match each
    other, so filter them out of ``lookup_df`` if they should not match.
    """
    key_aliases = {key: f"_fact_{key}" for key in (DIGEST_COLUMN, *on)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    lookup_df = with_digest(lookup_df, on).withColumnsRenamed(key_aliases)
    return (
        with_digest(df, on)
        .join(lookup_df, conditions, how)
        .drop(DIGEST_COLUMN, *key_aliases.values())
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key is in ``other_df``. Keys containing a null never match."""
    return skew_join(df, _distinct_keys(other_df, on), on, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key is not in ``other_df``. Keys containing a null never match."""
    return skew_join(df, _distinct_keys(other_df, on), on, "left_anti")


def replicate_rows_with_index(
    df: DataFrame, count_column: str, index_column: str, key: str
) -> DataFrame:
    """Replicate each row ``count_column`` times, with a 1-based index in ``index_column``.

    Copies are generated in blocks that are repartitioned by ``key`` and block offset, so a single
    very large count is spread across many tasks.
    """
    starts = sequence(lit(1), col(count_column).cast("long"), lit(_COPIES_PER_BLOCK))
    end = least(col("_start") + (_COPIES_PER_BLOCK - 1), col(count_column))
    blocks = df.withColumn("_start", explode(when(col(count_column) > 0, starts)))
    indices = explode(sequence("_start", end))
    return (
        repartition_across_cores(blocks, [key, "_start"])
        .withColumn(index_column, indices)
        .drop("_start")
    )


def replicate_rows(df: DataFrame, count_column: str, key: str) -> DataFrame:
    """Replicate each row ``count_column`` times.

    Only rows with a large count are shuffled, but the input is scanned twice.
    """
    is_large = col(count_column) > _COPIES_PER_BLOCK
    indices = explode(when(col(count_column) > 0, sequence(lit(1), col(count_column))))
    unshuffled_df = df.filter(~is_large).withColumn("_copy", indices)
    return unshuffled_df.union(
        replicate_rows_with_index(df.filter(is_large), count_column, "_copy", key)
    ).drop("_copy")


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition small but compute-heavy rows across all cores.

    AQE coalesces partitions by data size and would otherwise put all the rows in one task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).dropna().distinct()
