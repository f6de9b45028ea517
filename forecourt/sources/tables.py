"""Helpers for reading input tables with their declared schemas."""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt.errors import MissingColumnsError
from forecourt.sources.files import SharedPath

# For inputs between these sizes, the extra parallelism outweighs the cost of a shuffle.
_TINY_INPUT_BYTES = 256 * 2**10
_SMALL_INPUT_BYTES_PER_CORE = 8 * 2**20


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"No column {', '.join(missing)} in {source_name}.")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with ``schema``, failing if any column is missing.

    Spark would otherwise read a missing column as nulls. A feed without URLs would then look
    like empty search results and deactivate every offer.
    """
    try:
        inferred_df = spark.read.parquet(path)
    except AnalysisException as error:
        raise FileNotFoundError(f"{path} holds no Parquet table") from error
    require_columns(inferred_df, schema.names, path)
    return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling missing ones with nulls."""
    existing = set(df.columns)
    missing = {
        f.name: lit(None).cast(f.dataType) for f in schema if f.name not in existing
    }
    return df.withColumns(missing).select(*schema.names)


def repartition_small_input(
    df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Repartition input read from a few small files so that parsing uses every core.

    ``source_df`` is the table that ``df`` was derived from. Larger inputs already provide a
    split per core and are not shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = (
        [] if df.isStreaming else (df if source_df is None else source_df).inputFiles()
    )
    if not 0 < len(files) < num_cores:
        return df
    total_bytes = sum(SharedPath(spark, unquote(file)).size() for file in files)
    is_small = _TINY_INPUT_BYTES < total_bytes < num_cores * _SMALL_INPUT_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df
