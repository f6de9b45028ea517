"""Merge operations that insert, refresh or deactivate offers in the store.

Refreshes and deactivations are both expressed as *status updates*: a narrow table of ``url``,
``is_active`` and ``last_seen`` with one row per URL. The wide store is joined only once, to the
final status updates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, desc, lit, zeroifnull

from forecourt.distributed.keyed import skew_join, first_per_key, anti_join, semi_join
from forecourt.distributed.sieve import bloom_prefilter
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.records import (
    offers_from_records,
    promote_attributes,
    filter_usable_records,
)
from forecourt.operators.snapshots import FEED_RUN_KEY, Snapshots


def new_links(links: DataFrame, offers: DataFrame) -> DataFrame:
    """Return links whose URL is not stored under any search, keeping duplicates."""
    return anti_join(filter_has_url(links), offers, ["url"])


def filter_stored_links(links: DataFrame, offers: DataFrame) -> DataFrame:
    """Return links whose URL is already stored, keeping duplicates."""
    return semi_join(links, offers, ["url"])


def init_tracking_columns(records: DataFrame, seen_at: Column) -> DataFrame:
    return records.withColumns(
        {"first_seen": seen_at, "last_seen": seen_at, "is_active": lit(True)}
    )


def append_offers(offers: DataFrame, new_offers: DataFrame) -> DataFrame:
    """Append ``new_offers`` using the columns of ``offers``, filling missing columns with null."""
    return offers.unionByName(new_offers, allowMissingColumns=True).select(
        *offers.columns
    )


def apply_status_updates(
    offers: DataFrame, status_updates: DataFrame, flag: str | None = None
) -> DataFrame:
    """Apply each status update to all rows of its URL. ``flag`` names a column marking them."""
    updates = status_updates.select(
        "url", col("is_active").alias("_active"), col("last_seen").alias("_seen")
    )
    update_exprs = {
        "is_active": coalesce("_active", "is_active"),
        "last_seen": coalesce("_seen", "last_seen"),
    }
    if flag:
        update_exprs[flag] = col("_active").isNotNull()
    return (
        skew_join(offers, updates, ["url"])
        .withColumns(update_exprs)
        .drop("_active", "_seen")
    )


def select_records_to_insert(scraped: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the rows that an insert-only merge adds.

    The records of one run form a batch. Each new URL is inserted from the first batch that
    contains it, with all of that batch's records for the URL.
    """
    new_records = anti_join(filter_usable_records(scraped), offers, ["url"])
    first_batches = first_per_key(
        new_records.select("url", *FEED_RUN_KEY), ["url"], FEED_RUN_KEY
    )
    to_insert = skew_join(
        filter_usable_records(scraped),
        first_batches,
        ["url", *FEED_RUN_KEY],
        "left_semi",
    )
    return init_tracking_columns(offers_from_records(to_insert), col("run_ts"))


def build_active_updates(links: DataFrame) -> DataFrame:
    """Build updates that mark each listed URL active as of the latest run that lists it."""
    latest = (
        filter_has_url(links).groupBy("url").agg(F.max("run_ts").alias("last_seen"))
    )
    return latest.withColumn("is_active", lit(True))


def find_missing_urls(offers: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return each search's stored URLs absent from its latest complete run, with ``run_ts``."""
    latest = snapshots.latest(complete_only=True)
    stored_urls = filter_has_url(offers).select("search_url", "url").distinct()
    expected_urls = skew_join(
        stored_urls, latest.runs.select("search_url", "run_ts"), ["search_url"], "inner"
    )
    return anti_join(expected_urls, latest.sightings, ["search_url", "url"])


def build_inactive_updates(offers: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Build updates that mark each missing URL inactive as of the latest run that omits it."""
    missing = (
        find_missing_urls(offers, snapshots)
        .groupBy("url")
        .agg(F.max("run_ts").alias("last_seen"))
    )
    return missing.withColumn("is_active", lit(False))


def compute_batch_outcomes(offers: DataFrame, batch: Snapshots) -> DataFrame:
    """Compute the status of each listed or missing URL, treating the runs as simultaneous.

    A URL listed by any search is active, even if its owning search omits it. Each row also has
    the URL's ``links`` and ``stored_rows`` counts and the minimum ``search_url`` that lists it.
    """
    complete_searches = batch.complete_runs().select(
        "search_url", lit(True).alias("swept")
    )
    stored = skew_join(
        filter_has_url(offers).select("url", "search_url"),
        complete_searches,
        ["search_url"],
    )
    combined = batch.sightings.select("url", "search_url", "links").unionByName(
        stored.select("url", "swept", lit(True).alias("stored")),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy("url")
        .agg(
            zeroifnull(F.sum("links")).alias("links"),
            count("stored").alias("stored_rows"),
            F.min("search_url").alias("search_url"),
            bool_or("swept").alias("swept"),
        )
        .withColumn("is_active", col("links") > 0)
        .filter(col("is_active") | col("swept"))
        .withColumn("last_seen", batch.runs.agg(F.max("run_ts")).scalar())
        .drop("swept")
    )


def build_batch_inserts(outcomes: DataFrame, scraped: DataFrame) -> DataFrame:
    """Build one row per new URL in ``compute_batch_outcomes`` from its latest usable attempt."""
    new_urls = outcomes.filter(col("stored_rows") == 0)
    attempts = filter_usable_records(scraped).select("scrape_id", "url", "attributes")
    latest = first_per_key(
        bloom_prefilter(attempts, new_urls, ["url"]), ["url"], [desc("scrape_id")]
    )
    return init_tracking_columns(
        promote_attributes(latest.join(new_urls, "url")), col("last_seen")
    )
