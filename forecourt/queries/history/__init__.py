"""Queries for listing history, search overlap and repost detection."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import history, lookalikes, overlap, reposts
from forecourt.queries.dataset import Dataset
from forecourt.sources.versions import VersionedFolder


def offer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of listing intervals per search and offer."""
    data = Dataset(spark, data_dir)
    folder = VersionedFolder(spark, data.output("history"))
    return folder.publish(spells=history.status_history(data.snapshots())).read(
        "spells"
    )


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's time on the market and whether it has been delisted."""
    return history.lifetimes(Dataset(spark, data_dir).snapshots())


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves by brand: the share of new offers still listed after N days."""
    data = Dataset(spark, data_dir)
    lifetimes = history.lifetimes(data.snapshots())
    return history.survival_by_brand(
        lifetimes, data.offers, data.table("scraped_offers")
    )


def weekly_market_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed, new, relisted and delisted offers per search and week."""
    return history.weekly_flow(Dataset(spark, data_dir).snapshots())


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct offer counts, per search and overall."""
    return history.approx_distinct_urls(Dataset(spark, data_dir).table("search_links"))


def search_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of searches that have offers in common."""
    return overlap.search_overlap(Dataset(spark, data_dir).table("search_links"))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offer URLs into vehicles by matching VINs and license plates."""
    return reposts.group_reposts(Dataset(spark, data_dir).offers)


def repost_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change for each repost of a vehicle."""
    return reposts.compute_repost_price_changes(Dataset(spark, data_dir).offers)


def match_unmarked_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely reposts that share no VIN or license plate with the earlier offer."""
    return lookalikes.find_unmarked_reposts(Dataset(spark, data_dir).offers)
