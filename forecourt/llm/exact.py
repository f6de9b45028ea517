"""Exact deduplication by progressive refinement.

Documents are grouped by length, and groups of two or more are split by prefix hash. Only the
remaining duplicate candidates get a full content hash. The text itself is never shuffled, only
lengths, hashes and ids.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from forecourt.distributed.keyed import skew_join, semi_join
from forecourt.distributed.sieve import bloom_prefilter
from forecourt.llm.documents import (
    DOC_KEY,
    WHITE_SPACE,
    filter_kept_documents,
    select_keyed_texts,
)
from forecourt.sources.scratch import materialize

Normaliser = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def find_exact_duplicates(
    docs_df: DataFrame,
    normalise: Normaliser = without_white_space,
    prefix_length: int = 64,
    measures: Mapping[str, Normaliser] | None = None,
) -> DataFrame:
    """Return one row per document: ``doc_id, text_hash, keep_id, group_size, kept``.

    Documents are duplicates if their normalised texts match. Each group keeps the document with
    the most characters in its original text, breaking ties by lowest id. Null and blank texts form
    one group. Duplicate rows all count towards ``group_size`` and get the same ``kept`` flag.

    ``measures`` adds columns that are computed from the normalised text in the first scan.
    """
    measures = measures or {}
    texts_df = select_keyed_texts(docs_df).withColumn("content", normalise(col("text")))
    fingerprints_df = materialize(
        texts_df.select(
            *DOC_KEY,
            octet_length("content").alias("length"),
            xxhash64(substring("content", 1, prefix_length)).alias("prefix_hash"),
            *[
                measure_fn(col("content")).alias(f"measure_{name}")
                for name, measure_fn in measures.items()
            ],
        ),
        "outlines",
    )
    same_length_df = _keep_duplicate_groups(
        fingerprints_df.select(*DOC_KEY, "length", "prefix_hash"), ["length"]
    )
    candidates_df = materialize(
        _keep_duplicate_groups(same_length_df, ["length", "prefix_hash"]).select(
            *DOC_KEY
        ),
        "suspects",
    )
    hashed_df = bloom_prefilter(texts_df, candidates_df, ["doc_id"]).select(
        *DOC_KEY,
        length("text").alias("n_chars"),
        unhex(sha2("content", 256)).alias("full_hash"),
    )
    # The few Bloom filter false positives end up as singleton groups.
    hashed_df = materialize(hashed_df, "full-hashes")
    groups_df = hashed_df.groupBy("full_hash").agg(
        F.min(struct(-col("n_chars"), *DOC_KEY)).alias("best"),
        count("*").alias("group_size"),
    )
    members_df = skew_join(
        hashed_df.select(*DOC_KEY, "full_hash").distinct(), groups_df, ["full_hash"]
    )
    is_unmatched = col("best").isNull()
    is_canonical = struct(*DOC_KEY) == struct(
        *[col("best")[name].alias(name) for name in DOC_KEY]
    )
    return skew_join(fingerprints_df, members_df, DOC_KEY).select(
        *DOC_KEY,
        when(is_unmatched, col("doc_id"))
        .otherwise(col("best.doc_id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unmatched | is_canonical).alias("kept"),
        *[col(f"measure_{name}").alias(name) for name in measures],
    )


def drop_exact_duplicates(
    docs_df: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, preserving all columns."""
    return filter_kept_documents(docs_df, find_exact_duplicates(docs_df, normalise))


def _keep_duplicate_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    return semi_join(df, df.groupBy(*keys).count().filter(col("count") > 1), keys)
