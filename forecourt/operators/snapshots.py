"""Search snapshots: the offers each search run listed, and whether it fetched every page."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, desc, lit, struct, xxhash64

from forecourt.distributed.keyed import skew_join, first_per_key
from forecourt.distributed.sieve import bloom_prefilter
from forecourt.operators.inventory import filter_has_url
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import require_columns

FEED_RUN_KEY = ("run_ts", "search_url")


@dataclass(frozen=True)
class Snapshots:
    """A set of search runs with their result lists.

    ``run_key`` names the columns that identify a run and define the order in which runs are
    applied. ``runs`` has one row per run, with ``is_complete``. ``sightings`` holds observations:
    a run key, a listed ``url`` and the number of ``links`` that the row represents. It may contain
    multiple rows per run and URL.
    """

    runs: DataFrame
    sightings: DataFrame
    run_key: tuple[str, ...] = FEED_RUN_KEY

    @classmethod
    def from_feed(cls, links: DataFrame, checksums: bool = False) -> "Snapshots":
        """Build snapshots from a feed of links. A run is complete if none of its pages failed.

        With ``checksums``, each run has a ``checksum`` that changes when a row is added to it.
        """
        require_columns(links, ["url", "page_ok", *FEED_RUN_KEY], "the search links")
        run_aggs = [bool_and("page_ok").alias("is_complete")]
        if checksums:
            run_aggs.append(
                xxhash64(count("*"), F.sum(F.hash("url"))).alias("checksum")
            )
        runs = links.groupBy(*FEED_RUN_KEY).agg(*run_aggs)
        link_count = lit(1).cast("long").alias("links")
        return cls(runs, filter_has_url(links).select(*FEED_RUN_KEY, "url", link_count))

    @property
    def turn(self) -> Column:
        """The run key as a struct that sorts in the order in which runs are applied."""
        return struct(*self.run_key)

    def materialized(self) -> "Snapshots":
        """Return a copy with the runs materialized, for plans that use them repeatedly.

        With their size known, Spark can broadcast them and avoid shuffling the links.
        """
        return replace(self, runs=materialize(self.runs, "runs"))

    def complete_runs(self) -> DataFrame:
        return self.runs.filter(col("is_complete"))

    def latest(self, complete_only: bool = False) -> "Snapshots":
        """Keep only the latest run, or the latest complete run, of each search."""
        candidates = self.complete_runs() if complete_only else self.runs
        latest_first = [desc(name) for name in self.run_key]
        return self.only(first_per_key(candidates, ["search_url"], latest_first))

    def only(self, runs: DataFrame) -> "Snapshots":
        """Keep only the given ``runs``. Links of other runs are filtered out during the scan."""
        prefiltered = bloom_prefilter(self.sightings, runs, self.run_key)
        observations = skew_join(prefiltered, runs, self.run_key, "left_semi")
        return replace(self, runs=runs, sightings=observations)

    def without(self, runs: DataFrame) -> "Snapshots":
        """Exclude the given runs."""
        excluded_keys = runs.select(*self.run_key)
        return replace(
            self,
            runs=skew_join(self.runs, excluded_keys, self.run_key, "left_anti"),
            sightings=skew_join(
                self.sightings, excluded_keys, self.run_key, "left_anti"
            ),
        )

    def tally(self, observations: DataFrame) -> DataFrame:
        """Sum ``links`` per run and URL in ``observations``."""
        return observations.groupBy("url", *self.run_key).agg(
            F.sum("links").alias("links")
        )
