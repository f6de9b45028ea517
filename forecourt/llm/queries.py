"""Report queries over a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains ``documents.parquet`` (doc_id, text), ``labels.parquet`` (doc_id, quality)
and ``benchmark.parquet`` (item_id, text). Each query runs one operator over all documents and
returns digests in place of large outputs, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from forecourt.llm import (
    decontamination,
    exact,
    lines,
    minhash,
    quality,
    repeats,
    scoring,
    shards,
)
from forecourt.llm.packing import pack_documents
from forecourt.llm.tokens import resolve_tokenizer_path
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.tables import repartition_small_input

TOKENIZER_FILENAME = "word_bpe_49k.json"
SHARD_END_ID = 1
PACKING_END_ID = 2
SEQUENCE_TOKENS = 4096
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(table(spark, data_dir, "documents"))


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the quality classifier for ``docs`` on the labels outside the test fold."""
    train_labels = table(spark, data_dir, "labels").filter(~in_fold(QUALITY_TEST_FOLD))
    return quality.fit_quality_model(docs, train_labels)


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece with its token ids and checksum."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME)
    measures = {"ids_crc32": crc32}
    return pack_documents(
        docs, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS, measures
    ).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within one edit of an earlier line."""
    return lines.deduplicate_lines(documents(spark, data_dir))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics from removing all 400-byte substrings that occur more than once."""
    return repeats.remove_repeated_substrings(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards to scratch space, read them back and summarise each document's tokens."""
    docs = table(spark, data_dir, "documents")
    shard_dir = new_scratch_path(spark, "tokens")
    shards.write_token_shards(
        docs, shard_dir, resolve_tokenizer_path(TOKENIZER_FILENAME), SHARD_END_ID
    )
    return shards.read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    measures = {"text_sha256": lambda content: sha2(content, 256)}
    return exact.find_exact_duplicates(
        documents(spark, data_dir), measures=measures
    ).drop("text_hash")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted class and whether its label was held out."""
    docs = documents(spark, data_dir)
    return quality.score_quality(
        docs, train_quality_model(spark, docs, data_dir)
    ).select(
        "doc_id",
        in_fold(QUALITY_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= quality.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the near-duplicate cluster of each document."""
    return minhash.find_near_duplicates(documents(spark, data_dir)).drop("text_hash")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    return build_packed_pieces(documents(spark, data_dir)).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a model trained on four of the five folds."""
    return scoring.score_documents(
        documents(spark, data_dir), in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )
