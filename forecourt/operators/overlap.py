"""Overlap metrics for searches that list the same offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from forecourt.distributed.keyed import skew_join, repartition_across_cores
from forecourt.operators.inventory import urls_by_search
from forecourt.sources.scratch import materialize

SEARCHES_PER_BLOCK = 128


def search_overlap(
    links: DataFrame, searches_per_block: int = SEARCHES_PER_BLOCK
) -> DataFrame:
    """Compute the shared URL count, Jaccard index and containment of each overlapping search pair.

    The output has one row per pair, so generating pairs is unavoidable. To avoid doing it per
    URL, URLs listed by the same searches are counted first, and each distinct combination of
    searches is then exploded once.
    """
    search_links = materialize(urls_by_search(links), "listed")
    url_counts = search_links.groupBy("search_url").count()
    shared_counts = (
        _count_block_pairs(search_links, searches_per_block)
        .select(explode("left").alias("one"), "right", "is_same_block", "urls")
        .select("one", explode("right").alias("other"), "is_same_block", "urls")
        .filter(~col("is_same_block") | (col("one") < col("other")))
        .groupBy(
            least("one", "other").alias("search_a"),
            greatest("one", "other").alias("search_b"),
        )
        .agg(F.sum("urls").alias("shared_urls"))
    )
    pair_stats = skew_join(
        shared_counts, url_counts.toDF("search_a", "urls_a"), ["search_a"]
    )
    pair_stats = skew_join(
        pair_stats, url_counts.toDF("search_b", "urls_b"), ["search_b"]
    )
    shared_urls = col("shared_urls")
    return pair_stats.select(
        "search_a",
        "search_b",
        "urls_a",
        "urls_b",
        "shared_urls",
        (shared_urls / (col("urls_a") + col("urls_b") - shared_urls)).alias("jaccard"),
        (shared_urls / least("urls_a", "urls_b")).alias("containment"),
    )


def _count_block_pairs(search_links: DataFrame, searches_per_block: int) -> DataFrame:
    """Count the shared ``urls`` for each pair of search blocks, ``left`` and ``right``.

    Nearly every URL has a single block, which is paired with itself. For a hot URL, such as an
    offer promoted in every search, the searches are hashed into many blocks. This keeps the arrays
    small and spreads the block pairs across tasks.
    """
    block_counts = (
        search_links.groupBy("url")
        .count()
        .filter(col("count") > 1)
        .select("url", ceil(col("count") / searches_per_block).alias("blocks"))
    )
    blocks = (
        skew_join(search_links, block_counts, ["url"], "inner")
        .groupBy("url", "blocks", pmod(xxhash64("search_url"), "blocks").alias("block"))
        .agg(sort_array(collect_list("search_url")).alias("searches"))
    )
    blocks = materialize(blocks, "blocks")
    left = col("searches").alias("left")
    right = col("searches").alias("right")
    self_pairs = blocks.select(left, right, lit(True).alias("is_same_block"))

    split_blocks = blocks.filter(col("blocks") > 1)
    right_block_ids = explode(sequence(col("block") + 1, "blocks")).alias("block")
    cross_pairs = (
        split_blocks.select("url", left, right_block_ids)
        .join(split_blocks.select("url", "block", right), ["url", "block"])
        .select("left", "right", lit(False).alias("is_same_block"))
    )
    grouped = self_pairs.unionByName(cross_pairs).groupBy(
        "left", "right", "is_same_block"
    )
    return repartition_across_cores(
        grouped.agg(count("*").alias("urls")), ["left", "right"]
    )
