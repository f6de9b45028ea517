"""Streaming sources backed by Parquet folders."""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.files import SharedPath
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import read_table

REPLAY_BATCHES = 3

_MIN_BYTES_PER_SPLIT = 128 * 2**10


def watch_folder(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving files in ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an archived feed, with its rows unchanged, in about ``num_batches`` micro-batches.

    A table with enough files is streamed in place. Spark cannot split a file across batches, so
    a table with too few files is first copied into smaller files of consecutive rows.
    """
    df = read_table(spark, path, schema)
    if len(df.inputFiles()) < num_batches:
        splits_per_batch = math.ceil(
            SharedPath(spark, path).size() / num_batches / _MIN_BYTES_PER_SPLIT
        )
        num_files = num_batches * min(
            splits_per_batch, spark.sparkContext.defaultParallelism
        )
        path = new_scratch_path(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    return watch_folder(
        spark, path, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one arbitrary row per key from the first batch containing it, using the state store.

    Each task deduplicates its Arrow batches first, so a hot key cannot skew one state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
