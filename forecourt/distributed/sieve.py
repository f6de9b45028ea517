"""Bloom filter joins that discard non-matching wide rows at scan time, before a shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from forecourt.distributed.columns import with_columns_no_pushdown
from forecourt.distributed.keyed import skew_join

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys. The default keeps
# the broadcast within 8 MiB; a cluster with large executors can afford 100 times that.
BLOOM_WORDS_CONFIG_KEY = "spark.forecourt.sieveWords"
_DEFAULT_BLOOM_WORDS = 900_000
_WORDS_PER_PAGE = 128
_HASH_BIT_SHIFTS = (40, 46, 52, 58)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of bounded size. The default false positive rate is
    1% at four million keys and rises gradually beyond that, so an exact match must follow.
    The key columns must have the same types on both sides. Null keys match each other.
    """
    return df.join(*_build_bloom_filter(keys_df, on), "left_semi")


def bloom_prefilter_complement(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return exactly the rows ``bloom_prefilter`` rejects; none has a key in ``keys_df``."""
    return df.join(*_build_bloom_filter(keys_df, on), "left_anti")


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is in ``keys_df``. Reads ``keys_df`` twice."""
    return skew_join(
        bloom_prefilter(df, keys_df, on),
        keys_df.select(*on).distinct(),
        on,
        "left_semi",
    )


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose key is not in ``keys_df``, shuffling very few of them.

    Both inputs are read twice.
    """
    false_positives_df = skew_join(
        bloom_prefilter(df, keys_df, on),
        keys_df.select(*on).distinct(),
        on,
        "left_anti",
    )
    return bloom_prefilter_complement(df, keys_df, on).unionByName(false_positives_df)


def bloom_lookup_join(
    keys_df: DataFrame, wide_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``keys_df`` to a large, wide table, prefiltered to the few rows that may match.

    ``keys_df`` is read twice and should be cheap to compute, such as a scratch table.
    """
    return skew_join(keys_df, bloom_prefilter(wide_df, keys_df, on), on, how)


def _build_bloom_filter(
    keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    num_words = int(
        keys_df.sparkSession.conf.get(BLOOM_WORDS_CONFIG_KEY, str(_DEFAULT_BLOOM_WORDS))
    )
    key_hash = xxhash64(*on)
    word_index = pmod(key_hash, lit(num_words))
    page = floor(word_index / _WORDS_PER_PAGE)
    slot = (word_index % _WORDS_PER_PAGE).cast("int")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [_bit_mask(key_hash, shift) for shift in _HASH_BIT_SHIFTS],
    )
    # Pack words into pages, because a broadcast row costs ten times as much as a single word.
    sparse_pages_df = (
        keys_df.groupBy(page.alias("_page"), slot.alias("slot"))
        .agg(bit_or(mask).alias("bits"))
        .groupBy("_page")
        .agg(collect_list(struct("slot", "bits")).alias("words"))
    )
    dense_words = transform(
        sequence(lit(0), lit(_WORDS_PER_PAGE - 1)),
        lambda i: zeroifnull(col("words")[i]),
    )
    pages_df = with_columns_no_pushdown(
        sparse_pages_df, {"words": map_from_entries("words")}
    )
    might_contain = (page == col("_page")) & (
        get("_words", slot).bitwiseAND(mask) == mask
    )
    return (
        broadcast(pages_df.select("_page", dense_words.alias("_words"))),
        might_contain,
    )


def _bit_mask(key_hash: Column, shift: int) -> Column:
    bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
