"""Queries for parsing stored HTML pages and updating the store from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.counters import COUNTERS
from forecourt.pages import audit
from forecourt.plans import backfill
from forecourt.plans.result import JobResult
from forecourt.queries.dataset import Dataset
from forecourt.sources.tables import repartition_small_input
from forecourt.sources.versions import VersionedFolder


def audit_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the crawler's retries, redundant fetches and rate limit violations per hour."""
    data = Dataset(spark, data_dir)
    return audit.audit_fetches(
        data.offers, data.table("result_pages"), data.table("offer_pages")
    )
