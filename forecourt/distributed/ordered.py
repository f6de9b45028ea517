"""Running aggregates and lag lookups over groups too large for a single task.

A window function sorts each entire group in one task. These functions instead range-partition the
rows into evenly sized partitions and evaluate the window within each one. When a group spans
multiple partitions, its partial aggregate is carried forward from one partition to the next.

``order`` should be unique within a group, because tied rows always land in the same partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    spark_partition_id,
    zeroifnull,
)

from forecourt.distributed.keyed import DIGEST_COLUMN, skew_join, with_digest
from forecourt.sources.scratch import materialize

Order = Sequence[Column | str]


def total_before(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the group's preceding rows (0 if none)."""
    return _scan(
        rows,
        keys,
        order,
        value,
        name,
        F.sum,
        lambda a, b: zeroifnull(a) + zeroifnull(b),
    )


def greatest_before(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the maximum non-null ``value`` over the group's preceding rows.

    If ``value`` is a struct whose leading fields are the order columns, this acts like ``lag``.
    """
    return _scan(rows, keys, order, value, name, F.max, greatest)


def least_before(
    rows: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the minimum non-null ``value`` over the group's preceding rows."""
    return _scan(rows, keys, order, value, name, F.min, least)


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both reads the same partition IDs.
    partitioned_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    partition_keys = [*keys, "_slice"]
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    carry = aggregate(col("_summary")).over(
        preceding.partitionBy(*keys).orderBy("_slice")
    )
    carry_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(aggregate(value).alias("_summary"))
        .select(*partition_keys, carry.alias("_carried"))
        .filter(col("_carried").isNotNull())
    )
    local_agg = aggregate(value).over(
        preceding.partitionBy(DIGEST_COLUMN, *partition_keys).orderBy(*order)
    )
    local_df = (
        with_digest(partitioned_df, keys)
        .withColumn(name, local_agg)
        .drop(DIGEST_COLUMN)
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast side has
    # at most one row per partition.
    return (
        skew_join(local_df, broadcast(carry_df), partition_keys)
        .withColumn(name, combine(col(name), col("_carried")))
        .drop("_slice", "_carried")
    )
