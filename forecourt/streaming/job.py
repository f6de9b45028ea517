"""Base class for streaming jobs that publish each micro-batch as one version, exactly once."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources.scratch import scratch_scope
from forecourt.sources.versions import Version, VersionedFolder


class StreamJob(ABC):
    """A job that consumes a stream and keeps the tables at ``location`` up to date.

    All tables of a batch are published atomically with the batch id. On restart, Spark replays
    the last uncommitted batch; if its id is already published, the replay is a no-op. The
    checkpoint is stored in the same folder, so batch ids and output stay in sync.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, location)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may use Spark's state store."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, draft: Version) -> None:
        """Write the changes from one micro-batch of ``prepare`` output to ``draft``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last published batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.publish_batch)
            .option("checkpointLocation", f"{self.versions.location}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        current = self.versions.current()
        if current.note.get("batch_id", -1) >= batch_id:
            # Spark commits the state of a batch only if all its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark), self.versions.draft(current.number) as draft:
            draft.note["batch_id"] = batch_id
            self.write_batch(batch_df, draft)

    def table(self, name: str) -> DataFrame:
        return self.versions.current().read(name)
