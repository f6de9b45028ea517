"""Limit the size of Arrow batches sent to Python workers."""

from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures a limit.

    A batch of 10,000 documents is large, and the executor and the Python worker each hold multiple
    copies of it in memory. The setting persists for the session and only affects batching.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
