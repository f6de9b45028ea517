"""Queries for merging search links and scraped records into the store."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import audits, merge, records
from forecourt.operators.counters import COUNTERS
from forecourt.operators.reconcile import Reconciliation
from forecourt.plans import maintenance, merges
from forecourt.queries.dataset import Dataset
from forecourt.schema import TEXT_COLUMNS, TRACKING_COLUMNS

_LINK_COLUMNS = ("search_url", "run_ts", "page_no", "link_no", "url")


def offers_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert successfully scraped records to the offer schema."""
    return merges.convert_records(Dataset(spark, data_dir).table("scraped_offers")).rows


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency and values of each attribute label in the scraped records."""
    return records.attribute_profile(Dataset(spark, data_dir).table("scraped_offers"))


def new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links to offers that are not yet in the store."""
    data = Dataset(spark, data_dir)
    return merge.new_links(data.table("search_links"), data.offers).select(
        *_LINK_COLUMNS
    )


def stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links to offers that are already in the store."""
    data = Dataset(spark, data_dir)
    return merge.filter_stored_links(data.table("search_links"), data.offers).select(
        *_LINK_COLUMNS
    )


def missing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's stored URLs that are missing from its latest complete run."""
    data = Dataset(spark, data_dir)
    return merge.find_missing_urls(data.offers, data.snapshots())


def add_new_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of scraped records into the store and return the inserted rows."""
    data = Dataset(spark, data_dir)
    inserted = merges.add_new_offers(data.store, data.table("scraped_offers")).rows
    return inserted.select("scrape_id", *TRACKING_COLUMNS, *TEXT_COLUMNS)


def update_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark offers that a search lists again as seen and active, and return the updated store."""
    data = Dataset(spark, data_dir)
    saved = merges.update_existing(data.store, data.table("search_links")).rows
    return saved.select("row_id", *TRACKING_COLUMNS, "updated")


def mark_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deactivate offers that their search no longer lists, and return the updated store."""
    data = Dataset(spark, data_dir)
    saved = merges.mark_inactive(data.store, data.table("search_links")).rows
    return saved.select("row_id", *TRACKING_COLUMNS, "marked")


def reconcile_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest run of all searches as a single batch and return the updated store."""
    data = Dataset(spark, data_dir)
    links = data.table("search_links")
    scraped = data.table("scraped_offers")
    return merges.apply_latest_batch(data.store, links, scraped).rows.drop("attributes")


def reconcile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count found, inserted, failed, updated and deactivated offers for each run in the feed."""
    counters = _build_reconciliation(Dataset(spark, data_dir)).counters()
    return counters.select("search_url", "run_ts", "is_complete", *COUNTERS)


def failed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that each run could not insert because they had no scraped record."""
    failed = _build_reconciliation(Dataset(spark, data_dir)).failed_links()
    return failed.select("search_url", "run_ts", "url", "links")


def scrape_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers found by searches but never successfully scraped, so they can be retried."""
    data = Dataset(spark, data_dir)
    return audits.scrape_backlog(
        data.offers, data.snapshots(), data.table("scraped_offers")
    )


def disputed_deactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers that are inactive after reconciliation but still listed by some search."""
    reconciliation = _build_reconciliation(Dataset(spark, data_dir))
    return audits.disputed_deactivations(
        reconciliation.verdicts, reconciliation.snapshots
    )


def _build_reconciliation(data: Dataset) -> Reconciliation:
    return Reconciliation.from_records(
        data.offers, data.snapshots(), data.table("scraped_offers")
    )
