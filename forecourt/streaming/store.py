"""Streaming job that keeps the offer store in sync with the search link feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.operators.snapshots import FEED_RUN_KEY, Snapshots
from forecourt.plans.ledger import FeedUpdate
from forecourt.sources.store import OfferStore
from forecourt.sources.versions import Version
from forecourt.streaming.job import StreamJob


class StoreReconciler(StreamJob):
    """Publishes a store version per batch, equivalent to a full reconciliation of all links so far.

    A batch writes only URLs that it contains or that belong to its searches. ``scraped`` is a
    static DataFrame of records, or a callable that reloads them for each batch. With a callable,
    a link whose record arrives late is inserted by the next batch.
    """

    def __init__(self, store: OfferStore, scraped: DataFrame | Callable[[], DataFrame]):
        super().__init__(store.spark, store.writable_location())
        self._store = store
        self._read_records = scraped if callable(scraped) else lambda: scraped

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*FEED_RUN_KEY, "url", "page_ok")

    def write_batch(self, batch: DataFrame, draft: Version) -> None:
        snapshots = Snapshots.from_feed(batch, checksums=True).materialized()
        FeedUpdate(
            self._store, draft, snapshots, self._read_records(), streamed=True
        ).write(draft)

    def result(self) -> DataFrame:
        return self._store.read()
