"""Access to the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt import schema
from forecourt.operators.inventory import active_offers
from forecourt.operators.snapshots import Snapshots
from forecourt.pricing.market import Market
from forecourt.sources.files import SharedPath
from forecourt.sources.scratch import new_scratch_path
from forecourt.sources.store import OfferStore
from forecourt.sources.tables import read_table
from forecourt.streaming.feeds import replay_table

TABLES: dict[str, StructType] = {
    "offers": schema.OFFERS,
    "search_links": schema.SEARCH_LINKS,
    "scraped_offers": schema.SCRAPED_OFFERS,
    "crawl_searches": schema.CRAWLS,
    "result_pages": schema.FETCHES,
    "offer_pages": schema.FETCHES,
    "offer_sheets": schema.SHEETS,
    "pages": schema.WEB_PAGES,
}


class Dataset:
    """Input tables at ``<name>.parquet`` or ``<name>``; ``offers`` may also be an offer store."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    @cached_property
    def store(self) -> OfferStore:
        """An offer store in scratch space, seeded from the ``offers`` table."""
        return OfferStore(self.spark, self.output("store"), seed=self._path("offers"))

    @property
    def offers(self) -> DataFrame:
        return self.store.read()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self._path(name), TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Replay a table as a stream of several micro-batches."""
        return replay_table(self.spark, self._path(name), TABLES[name])

    def snapshots(self) -> Snapshots:
        return Snapshots.from_feed(self.table("search_links")).materialized()

    def market(self, *columns: str) -> Market:
        """Build a ``Market`` from the active offers with the given columns."""
        return Market(active_offers(self.offers), columns)

    def output(self, name: str) -> str:
        return new_scratch_path(self.spark, name)

    def _path(self, name: str) -> str:
        base_path = f"{self._data_dir}/{name}"
        parquet_path = f"{self._data_dir}/{name}.parquet"
        return (
            parquet_path if SharedPath(self.spark, parquet_path).exists() else base_path
        )
