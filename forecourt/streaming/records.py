"""Streaming jobs that consume the scraped record feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from forecourt.distributed.actions import run_concurrently
from forecourt.distributed.keyed import first_per_key
from forecourt.operators.records import (
    RECORD_COLUMNS,
    promote_attributes,
    record_status,
    filter_usable_records,
)
from forecourt.pricing.deals import filter_good_deals
from forecourt.pricing.features import PRICING_YEAR, is_valid, with_features
from forecourt.pricing.market import MIN_SEGMENT_OFFERS
from forecourt.pricing.model import RATING_COLUMNS, PriceModel
from forecourt.sources.scratch import materialize
from forecourt.sources.upserts import KeyedTable
from forecourt.sources.versions import Version, VersionedFolder
from forecourt.streaming.feeds import deduplicate_stream
from forecourt.streaming.job import StreamJob


class RecordIngestion(StreamJob):
    """Writes deduplicated scrape attempts to ``accepted`` or ``quarantine`` in the offer schema."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        deduped = deduplicate_stream(
            stream.select(*RECORD_COLUMNS, "attributes"), "scrape_id"
        )
        return promote_attributes(
            deduped.select(
                *RECORD_COLUMNS, record_status().alias("status"), "attributes"
            )
        )

    def write_batch(self, batch: DataFrame, draft: Version) -> None:
        is_rejected = col("status").isin("failed", "no_url")
        batch.persist()
        try:
            draft.append("accepted", batch.filter(~is_rejected))
            draft.append("quarantine", batch.filter(is_rejected))
        finally:
            batch.unpersist()

    def result(self) -> DataFrame:
        return self.table("accepted").unionByName(self.table("quarantine"))


class DealAlerts(StreamJob):
    """Appends a row to ``alerts`` per scrape attempt that the frozen price model rates a good deal.

    ``train`` is called only on the first start. The model is saved with the alerts, so a
    restart reuses it regardless of changes to the store.
    """

    def __init__(
        self, spark: SparkSession, location: str, train: Callable[[], PriceModel]
    ):
        super().__init__(spark, location)
        model_location = f"{self.versions.location}/_model"
        if not VersionedFolder(spark, model_location).current().number:
            train().save(model_location)
        self.model = PriceModel.load(spark, model_location)

    def prepare(self, stream: DataFrame) -> DataFrame:
        deals = filter_good_deals(
            self.model.rate_frozen(promote_attributes(filter_usable_records(stream)))
        )
        columns = [
            "scrape_id",
            "url",
            "search_url",
            "brand_model",
            "price",
            *RATING_COLUMNS,
        ]
        # Duplicates get the same rating, so deduplicate after filtering to keep the state small.
        return deduplicate_stream(deals.select(*columns), "scrape_id")

    def write_batch(self, batch: DataFrame, draft: Version) -> None:
        draft.append("alerts", batch)

    def result(self) -> DataFrame:
        return self.table("alerts")


def _get_latest_per_url(records: DataFrame) -> DataFrame:
    return first_per_key(records, ["url"], [desc("run_ts"), desc("scrape_id")])


def _net_counts(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("brand_model", "price").agg(F.sum("offers").alias("offers"))
    return totals.filter(col("offers") != 0)


class SegmentPrices(StreamJob):
    """Maintains price statistics per segment over the latest record for each URL.

    A newer record retracts its URL's previous price, but a minimum does not support retraction.
    The job therefore stores a count per segment and price, and applies each batch as deltas.
    """

    _newest = KeyedTable("newest", ("url",), _get_latest_per_url)
    _price_counts = KeyedTable("price_counts", ("brand_model", "price"), _net_counts)
    _segments = KeyedTable("segments", ("brand_model",))

    def __init__(
        self, spark: SparkSession, location: str, pricing_year: int = PRICING_YEAR
    ):
        super().__init__(spark, location)
        self._pricing_year = pricing_year

    def prepare(self, stream: DataFrame) -> DataFrame:
        records = with_features(
            promote_attributes(filter_usable_records(stream)), self._pricing_year
        )
        # An invalid record gets a null segment but still supersedes older records for its URL.
        segment = when(is_valid(self._pricing_year), col("brand_model")).alias(
            "brand_model"
        )
        return records.select("url", "run_ts", "scrape_id", segment, "price")

    def write_batch(self, batch: DataFrame, draft: Version) -> None:
        incoming = materialize(_get_latest_per_url(batch), "arrived")
        deltas = _to_count_deltas(incoming, 1)
        if self._newest.exists(draft):
            existing = self._newest.read(draft, wanted=incoming)
            merged = _get_latest_per_url(existing.unionByName(incoming))
            deltas = _to_count_deltas(merged, 1).union(_to_count_deltas(existing, -1))
        run_concurrently(
            self.spark,
            lambda: self._newest.upsert(draft, incoming),
            lambda: self._adjust_segments(
                materialize(_net_counts(deltas), "changes"), draft
            ),
        )

    def result(self) -> DataFrame:
        segments = self._segments.read(self.versions.current())
        return segments.filter(col("offer_count") >= MIN_SEGMENT_OFFERS)

    def _adjust_segments(self, deltas: DataFrame, draft: Version) -> None:
        self._price_counts.upsert(draft, deltas)
        affected_segments = deltas.select("brand_model").distinct()
        segment_stats = (
            self._price_counts.read(draft, wanted=affected_segments)
            .groupBy("brand_model")
            .agg(
                F.sum("offers").alias("offer_count"),
                (F.sum(col("price") * col("offers")) / F.sum("offers")).alias(
                    "mean_price"
                ),
                F.min("price").alias("min_price"),
                F.max("price").alias("max_price"),
            )
        )
        # A segment with no remaining offers is overwritten with nulls.
        self._segments.upsert(
            draft, affected_segments.join(segment_stats, "brand_model", "left")
        )


def _to_count_deltas(records: DataFrame, sign: int) -> DataFrame:
    return records.select("brand_model", "price", lit(sign).alias("offers")).dropna()
