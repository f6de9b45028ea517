"""Streaming job that parses offer pages as they are stored."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.distributed.actions import run_concurrently
from forecourt.operators.records import promote_attributes
from forecourt.pages.fetches import good_fetches, is_good, latest_per_url
from forecourt.pages.layout import DEFAULT_LAYOUT, SiteLayout
from forecourt.pages.offers import FIELDS, parse_offer_pages
from forecourt.sources.upserts import KeyedTable
from forecourt.sources.versions import Version
from forecourt.streaming.job import StreamJob


class OfferDetails(StreamJob):
    """Upserts details from each URL's latest valid fetch; invalid fetches go to ``bad_fetches``.

    Rows are ordered by fetch time, not arrival time, so late data never overwrites a newer fetch.
    """

    _details = KeyedTable("details", ("url",), latest_per_url)

    def __init__(
        self, spark: SparkSession, location: str, layout: SiteLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, location)
        self._layout = layout

    def write_batch(self, batch: DataFrame, draft: Version) -> None:
        parsed = parse_offer_pages(good_fetches(batch), self._layout).drop(*FIELDS)
        run_concurrently(
            self.spark,
            lambda: self._details.upsert(
                draft, latest_per_url(promote_attributes(parsed))
            ),
            lambda: draft.append("bad_fetches", batch.filter(~is_good()).drop("html")),
        )

    def result(self) -> DataFrame:
        return self._details.read(self.versions.current())
