"""Queries for offer store statistics, integrity checks, imports and exports."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import integrity, inventory
from forecourt.plans import export, maintenance
from forecourt.queries.dataset import Dataset
from forecourt.schema import TEXT_COLUMNS, TRACKING_COLUMNS


def active_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that are still listed."""
    return inventory.active_offers(Dataset(spark, data_dir).offers).drop("attributes")


def all_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs in the store, which do not need to be fetched again."""
    return inventory.distinct_urls(Dataset(spark, data_dir).offers)


def urls_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs assigned to each search."""
    return inventory.urls_by_search(Dataset(spark, data_dir).offers)


def offer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, active and inactive offer counts and the number of tracked searches."""
    return maintenance.compute_store_statistics(Dataset(spark, data_dir).store).rows


def search_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store statistics for each search."""
    return inventory.search_stats(Dataset(spark, data_dir).offers)


def verify_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate URLs in the store."""
    return maintenance.verify_store(Dataset(spark, data_dir).store).rows


def verify_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, duplicate entries and distinct URLs in the store."""
    return integrity.verify_summary(Dataset(spark, data_dir).offers)


def store_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tracking columns and return one row per violation."""
    return integrity.find_violations(Dataset(spark, data_dir).offers)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that deduplication would remove."""
    return integrity.duplicate_count(Dataset(spark, data_dir).offers)


def cleanup_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with duplicate URLs, flagging those that deduplication would remove."""
    return maintenance.preview_cleanup(Dataset(spark, data_dir).store).rows


def cleanup_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the store, keeping the top-ranked row per URL."""
    return maintenance.clean_store(Dataset(spark, data_dir).store).rows.drop(
        "attributes"
    )


def save_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the store sorted by ``last_seen`` descending and return each row's output position."""
    saved = maintenance.save_store(Dataset(spark, data_dir).store).rows
    return saved.select("row_id", "place", *TRACKING_COLUMNS)


def export_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active offers to CSV and read them back."""
    data = Dataset(spark, data_dir)
    return export.export_offers(data.store, data.output("export")).rows.drop(
        "attributes"
    )


def export_all_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all offers to a wide CSV with one column per attribute and list its columns."""
    data = Dataset(spark, data_dir)
    return export.export_wide_sheet(data.store, data.output("export")).rows


def load_offer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy CSV store files into the offer schema."""
    data = Dataset(spark, data_dir)
    loaded = maintenance.load_sheets(
        data.table("offer_sheets"), data.output("sheets")
    ).rows
    return loaded.drop("row_id", "attributes")


def merge_offer_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge legacy CSV files into the store; return the top-ranked row per URL and its source."""
    data = Dataset(spark, data_dir)
    merged = maintenance.merge_sheets(data.store, data.table("offer_sheets")).rows
    return merged.select(
        *TRACKING_COLUMNS, "row_id", "sheet_id", "record_no", *TEXT_COLUMNS
    )
