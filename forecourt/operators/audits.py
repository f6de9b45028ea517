"""Audit the store against the feed for unscraped and incorrectly deactivated offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lit

from forecourt.distributed.keyed import skew_join
from forecourt.functions.pairs import has_pairs
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.reconcile import find_unstored_observations
from forecourt.operators.snapshots import Snapshots


def scrape_backlog(
    offers: DataFrame, snapshots: Snapshots, scraped: DataFrame
) -> DataFrame:
    """Return listed URLs that are not in the store and have never been scraped successfully."""
    latest_runs = snapshots.latest().runs.select(
        *snapshots.run_key, lit(True).alias("is_latest")
    )
    unstored_urls = (
        skew_join(
            find_unstored_observations(snapshots, offers),
            latest_runs,
            snapshots.run_key,
        )
        .groupBy("url")
        .agg(
            F.min("run_ts").alias("first_listed"),
            F.max("run_ts").alias("last_listed"),
            count("*").alias("runs"),
            (count("is_latest") > 0).alias("still_listed"),
        )
    )
    scrape_attempts = (
        filter_has_url(scraped)
        .groupBy("url")
        .agg(
            count_distinct("scrape_id").alias("failed_tries"),
            bool_or(has_pairs(col("attributes"))).alias("was_read"),
        )
    )
    return (
        unstored_urls.join(scrape_attempts, "url", "left")
        .fillna({"failed_tries": 0, "was_read": False})
        .filter(~col("was_read"))
        .select(
            "url", "first_listed", "last_listed", "runs", "failed_tries", "still_listed"
        )
    )


def disputed_deactivations(offers: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return stored URLs that have no active row but appear in the latest run of any search.

    ``offers`` is either the store or just the status updates from reconciling ``snapshots``.
    """
    inactive_urls = (
        filter_has_url(offers)
        .groupBy("url")
        .agg(
            count_if("is_active").alias("active"),
            F.max("last_seen").alias("deactivated_at"),
        )
        .filter(col("active") == 0)
    )
    listed_urls = (
        snapshots.tally(snapshots.latest().sightings)
        .groupBy("url")
        .agg(count("*").alias("listing_searches"), F.max("run_ts").alias("last_listed"))
    )
    return inactive_urls.join(listed_urls, "url").drop("active")
