"""Composite keys that identify documents even when their ids are null or duplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, struct, xxhash64

from forecourt.distributed.sieve import bloom_prefilter, bloom_prefilter_complement
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import require_columns

# Composite key that identifies a document. Only duplicate rows share both values.
DOC_KEY = ("doc_id", "text_hash")
DOC_KEY_SCHEMA = "doc_id long, text_hash long"

WHITE_SPACE = " \t\n\v\f\r"


def select_keyed_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``DOC_KEY`` and a non-null ``text`` column, followed by ``extra_cols``."""
    require_columns(docs_df, ("doc_id", "text"), "the documents")
    return docs_df.select(
        *_doc_key_columns(), text_or_empty().alias("text"), *extra_cols
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def join_texts(keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join ``text`` onto a scratch table unique on ``DOC_KEY``, shuffling few unmatched texts."""
    key = struct(*DOC_KEY).alias("key")
    deduplicated_df = _deduplicate_by_key(
        bloom_prefilter(texts_df, keys_df, DOC_KEY).select(key, "text"), "key"
    )
    return keys_df.select(key, "*").join(deduplicated_df, "key").drop("key")


def filter_kept_documents(docs_df: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Return the documents flagged as kept, deduplicated by key and with all their columns.

    ``keep_flags_df`` must have ``DOC_KEY`` and ``kept`` for every row of ``docs_df``. Most rows
    that are neither dropped nor duplicated are identified at scan time and bypass the shuffle.
    """
    all_kept = bool_and("kept").alias("kept")
    key_stats_df = keep_flags_df.groupBy(*DOC_KEY).agg(
        count("*").alias("rows"), all_kept
    )
    affected_keys_df = materialize(
        key_stats_df.filter((col("rows") > 1) | ~col("kept")), "contested"
    )
    keyed_df = docs_df.select(*_doc_key_columns(), struct("*").alias("row"))
    key = struct(*DOC_KEY).alias("key")
    candidates_df = bloom_prefilter(keyed_df, affected_keys_df, ["doc_id"]).select(
        key, "row"
    )
    deduplicated_df = _deduplicate_by_key(
        candidates_df, col("row").dropFields("text").cast("string")
    )
    retained_df = deduplicated_df.join(
        affected_keys_df.filter(~col("kept")).select(key), "key", "left_anti"
    )
    return (
        bloom_prefilter_complement(keyed_df, affected_keys_df, ["doc_id"])
        .select("row.*")
        .union(retained_df.select("row.*"))
    )


def _deduplicate_by_key(df: DataFrame, order_by: Column | str) -> DataFrame:
    """Keep one row per ``key``, pruning duplicates before a shuffle a join on ``key`` can reuse."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(order_by))
    return df.withColumn("copy", row_number).filter(col("copy") == 1).drop("copy")


def _doc_key_columns() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    return [doc_id.alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]
