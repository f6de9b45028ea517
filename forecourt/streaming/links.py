"""Streaming jobs that consume the search link feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from forecourt.distributed.keyed import anti_join
from forecourt.functions.times import hours_interval, week_start
from forecourt.operators.history import links_as_sessions, merge_sessions
from forecourt.operators.inventory import filter_has_url
from forecourt.sources.upserts import KeyedTable
from forecourt.sources.versions import Version, VersionedFolder
from forecourt.streaming.feeds import deduplicate_stream
from forecourt.streaming.job import StreamJob

LATE_AFTER_HOURS = 24


class FetchQueue(StreamJob):
    """Appends each URL missing from ``offers`` to the ``queue`` table the first time it is listed.

    Stored URLs are snapshotted on the first start and seed the deduplication state in the first
    batch. Later batches only look up their URLs in that state, without reading the store or queue.
    """

    def __init__(self, spark: SparkSession, location: str, offers: DataFrame):
        super().__init__(spark, location)
        folder = VersionedFolder(spark, f"{self.versions.location}/_stored")
        if not folder.current().number:
            folder.publish(urls=filter_has_url(offers).select("url"))
        self._stored = folder.current()

    def prepare(self, stream: DataFrame) -> DataFrame:
        stored_urls = self.spark.readStream.schema("url string").parquet(
            f"{self._stored.path}/urls"
        )
        links = filter_has_url(stream).select("url", "search_url", "run_ts")
        return deduplicate_stream(
            links.unionByName(stored_urls, allowMissingColumns=True), "url"
        )

    def write_batch(self, batch: DataFrame, draft: Version) -> None:
        if "queue" not in draft.tables:
            batch = anti_join(batch, self._stored.read("urls"), ["url"])
        draft.append("queue", batch)

    def result(self) -> DataFrame:
        return self.table("queue")


class SearchActivity(StreamJob):
    """Maintains weekly counts of links, empty pages, failed pages and late rows per search."""

    output_mode = "update"
    _weeks = KeyedTable("weeks", ("search_url", "week_start"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = col("received_at") - col("run_ts") > hours_interval(LATE_AFTER_HOURS)
        return stream.groupBy(
            "search_url", week_start("run_ts").alias("week_start")
        ).agg(
            count("url").alias("links"),
            count_if(col("url").isNull() & col("page_ok")).alias("empty_pages"),
            count_if(~col("page_ok")).alias("failed_pages"),
            count_if(is_late).alias("late_rows"),
            F.max("run_ts").alias("last_run"),
        )

    def write_batch(self, batch: DataFrame, draft: Version) -> None:
        self._weeks.upsert(draft, batch)

    def result(self) -> DataFrame:
        return self._weeks.read(self.versions.current())


class ListingSessions(StreamJob):
    """Maintains listing sessions: periods in which an offer was repeatedly seen by any search.

    Spark's ``session_window`` either drops late rows or emits all sessions with every batch.
    Instead, each batch is merged with only its URLs' sessions, so a late link can merge two.
    """

    _sessions = KeyedTable("sessions", ("url",))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return links_as_sessions(stream)

    def write_batch(self, batch: DataFrame, draft: Version) -> None:
        if self._sessions.exists(draft):
            batch = batch.unionByName(self._sessions.read(draft, wanted=batch))
        self._sessions.upsert(draft, merge_sessions(batch))

    def result(self) -> DataFrame:
        return self._sessions.read(self.versions.current())
