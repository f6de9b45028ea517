"""Data quality checks and repairs for the store: duplicate URLs and invalid tracking columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from forecourt.distributed.keyed import skew_join, first_per_key
from forecourt.distributed.ordered import total_before
from forecourt.distributed.sieve import bloom_prefilter, bloom_prefilter_complement
from forecourt.functions.display import truncate_text
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.merge import apply_status_updates
from forecourt.sources.scratch import materialize

DISPLAY_URL_LENGTH = 80


def duplicate_report(offers: DataFrame) -> DataFrame:
    """Return each duplicated URL with its row count and first and last seen timestamps."""
    display_url = truncate_text(col("url"), DISPLAY_URL_LENGTH, DISPLAY_URL_LENGTH)
    return (
        filter_has_url(offers)
        .groupBy("url")
        .agg(
            count("*").alias("copies"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(col("copies") > 1)
        .select(
            "url", display_url.alias("display_url"), "copies", "first_seen", "last_seen"
        )
    )


def verify_summary(offers: DataFrame) -> DataFrame:
    """Return a single-row summary of offer and duplicate counts.

    Rows with a null URL count as duplicates of each other, but not towards ``duplicated_urls``.
    """
    copies = col("copies")
    totals = _count_rows_per_url(offers).agg(
        zeroifnull(F.sum(copies)).alias("total_offers"),
        zeroifnull(F.sum(when(copies > 1, copies))).alias("duplicate_entries"),
        count_if((copies > 1) & col("url").isNotNull()).alias("duplicated_urls"),
    )
    unique_count = (
        col("total_offers") - col("duplicate_entries") + col("duplicated_urls")
    )
    return totals.withColumn("unique_urls", unique_count)


def duplicate_count(offers: DataFrame) -> DataFrame:
    """Return a single row with ``removable_rows``, the number of rows ``dedupe_offers`` drops."""
    removable_rows = zeroifnull(F.sum(col("copies") - 1))
    return _count_rows_per_url(offers).agg(removable_rows.alias("removable_rows"))


def dedupe_offers(
    offers: DataFrame, tie_breakers: Sequence[Column] | None = None
) -> DataFrame:
    """Keep one full row per URL, preferring active rows and then the most recently seen.

    Remaining ties are resolved by ``tie_breakers`` (default: lowest ``row_id``). All rows with a
    null URL form one group.
    """
    sort_order = [desc_nulls_last("is_active"), desc_nulls_last("last_seen")]
    return first_per_key(
        offers, ["url"], [*sort_order, *(tie_breakers or [asc_nulls_last("row_id")])]
    )


def find_duplicate_urls(offers: DataFrame) -> DataFrame:
    """Return each duplicated URL, including null, with its row count in ``copies``."""
    return _count_rows_per_url(offers).filter(col("copies") > 1)


def drop_known_duplicates(
    offers: DataFrame,
    duplicate_urls: DataFrame,
    status_updates: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate like ``dedupe_offers``, given the output of ``find_duplicate_urls``.

    A Bloom filter avoids shuffling the other URLs. If ``status_updates`` is given, rows are ranked
    as if the updates had been applied, but are returned with their original values.
    """
    candidates = bloom_prefilter(offers, duplicate_urls, ["url"])
    if status_updates is None:
        deduped = dedupe_offers(candidates)
    else:
        status_cols = ("is_active", "last_seen")
        deduped = dedupe_offers(
            apply_status_updates(
                candidates.withColumn("_own", struct(*status_cols)), status_updates
            )
        )
        deduped = deduped.withColumns(
            {name: col("_own")[name] for name in status_cols}
        ).drop("_own")
    return bloom_prefilter_complement(offers, duplicate_urls, ["url"]).unionByName(
        deduped
    )


def cleanup_preview(offers: DataFrame) -> DataFrame:
    """Return every row of each duplicated URL, with ``copies`` and a ``would_remove`` flag."""
    rows = offers.select("row_id", "url", "is_active", "last_seen")
    duplicates = skew_join(rows, find_duplicate_urls(rows), ["url"], "inner")
    # Rows inserted by one run have no row_id and may be identical; number them so only one is kept.
    numbered = materialize(
        duplicates.withColumn("copy", monotonically_increasing_id()), "copies"
    )
    retained = dedupe_offers(numbered).select("url", col("copy").alias("winner"))
    would_remove = (col("copy") != col("winner")).alias("would_remove")
    return skew_join(numbered, retained, ["url"]).select(
        *duplicates.columns, would_remove
    )


def assign_new_row_ids(offers: DataFrame) -> DataFrame:
    """Assign the next available ``row_id`` values to newly inserted rows, oldest first."""
    is_new = col("row_id").isNull()
    next_row_id = offers.agg(zeroifnull(F.max("row_id")) + 1).first()[0]
    indexed = total_before(
        offers.filter(is_new), [], ["first_seen", "url"], lit(1), "row_id"
    )
    new_rows = indexed.withColumn("row_id", col("row_id") + next_row_id)
    return offers.filter(~is_new).unionByName(new_rows)


def find_violations(offers: DataFrame) -> DataFrame:
    """Return one row per tracking column violation that would cause an incorrect update."""
    first_seen = col("first_seen")
    last_seen = col("last_seen")
    checks = {
        "no_url": _is_blank("url"),
        "no_search": _is_blank("search_url"),
        "no_state": col("is_active").isNull(),
        "no_time": first_seen.isNull() | last_seen.isNull(),
        "times_reversed": first_seen > last_seen,
    }
    violations = array(*[when(failed, name) for name, failed in checks.items()])
    return offers.select("row_id", explode(violations).alias("problem"), "url").filter(
        col("problem").isNotNull()
    )


def _count_rows_per_url(offers: DataFrame) -> DataFrame:
    return offers.groupBy("url").agg(count("*").alias("copies"))


def _is_blank(column: str) -> Column:
    return col(column).isNull() | (col(column) == "")
