"""Queries that run each streaming job over a full replay of its feed."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.pricing.features import MODEL_FEATURES
from forecourt.pricing.model import PriceModel
from forecourt.queries.dataset import Dataset
from forecourt.schema import TEXT_COLUMNS
from forecourt.streaming.links import FetchQueue, ListingSessions, SearchActivity
from forecourt.streaming.pages import OfferDetails
from forecourt.streaming.records import DealAlerts, RecordIngestion, SegmentPrices
from forecourt.streaming.store import StoreReconciler


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally reconcile the store with the search link stream."""
    data = Dataset(spark, data_dir)
    job = StoreReconciler(data.store, data.table("scraped_offers"))
    return job.catch_up(data.stream("search_links")).drop("attributes")


def stream_new_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each new offer URL to the fetch queue exactly once."""
    data = Dataset(spark, data_dir)
    job = FetchQueue(spark, data.output("queue"), data.offers)
    return job.catch_up(data.stream("search_links"))


def stream_search_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links, empty pages, failed pages and late arrivals per search and week."""
    data = Dataset(spark, data_dir)
    return SearchActivity(spark, data.output("activity")).catch_up(
        data.stream("search_links")
    )


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each offer's observations across all searches."""
    data = Dataset(spark, data_dir)
    return ListingSessions(spark, data.output("sessions")).catch_up(
        data.stream("search_links")
    )


def stream_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each scraped record once into the offer schema, marked as accepted or quarantined."""
    data = Dataset(spark, data_dir)
    ingested = RecordIngestion(spark, data.output("records")).catch_up(
        data.stream("scraped_offers")
    )
    return ingested.select(
        "scrape_id", "status", "url", "search_url", "run_ts", *TEXT_COLUMNS
    )


def stream_deal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per scraped offer rated a good deal by a frozen model trained on the store."""
    data = Dataset(spark, data_dir)
    job = DealAlerts(
        spark,
        data.output("alerts"),
        train=lambda: PriceModel.train(data.market(*MODEL_FEATURES)),
    )
    return job.catch_up(data.stream("scraped_offers"))


def stream_segment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running price statistics for each brand and model."""
    data = Dataset(spark, data_dir)
    return SegmentPrices(spark, data.output("segments")).catch_up(
        data.stream("scraped_offers")
    )


def stream_extract_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract details from each offer's latest valid page, updating them as new pages arrive."""
    data = Dataset(spark, data_dir)
    details = OfferDetails(spark, data.output("details")).catch_up(
        data.stream("offer_pages")
    )
    return details.select("url", "fetch_id", "fetched_at", *TEXT_COLUMNS)
