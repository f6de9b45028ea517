"""Apply any number of search runs to the store at once, exactly as if they came one by one.

A single run inserts its readable links to unknown URLs, refreshes all rows of the URLs that it
lists and, if it is complete, deactivates the unlisted URLs of which its search owns a row.
Replaying thousands of runs would rewrite the store thousands of times. It is not needed:

* A URL is inserted once, by the first run that both lists it and has a record for it.
* Its final state is set by the last run to touch it. That is its last listing, unless an owning
  search has a complete run after that, which then cannot have listed it.

Both are aggregates per URL, so the cost does not depend on the number of runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from forecourt.distributed.keyed import skew_join, replicate_rows, first_per_key
from forecourt.distributed.sieve import bloom_prefilter, bloom_prefilter_complement
from forecourt.operators.counters import compute_run_counters
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.merge import (
    append_offers,
    new_links,
    apply_status_updates,
    init_tracking_columns,
)
from forecourt.operators.records import promote_attributes, filter_usable_records
from forecourt.operators.snapshots import FEED_RUN_KEY, Snapshots
from forecourt.sources.scratch import materialize

OBSERVATION_KEY = ("url", *FEED_RUN_KEY)


@dataclass(frozen=True)
class Reconciliation:
    """Snapshots applied to ``offers``.

    ``unstored`` holds the sightings of URLs that ``offers`` lacks, and ``admitted`` those among
    them that insert their URL. These have its ``attributes``, or name a record of ``scraped``.
    """

    offers: DataFrame
    snapshots: Snapshots
    unstored: DataFrame
    admitted: DataFrame
    scraped: DataFrame | None = None

    @classmethod
    def from_records(
        cls, offers: DataFrame, snapshots: Snapshots, scraped: DataFrame
    ) -> "Reconciliation":
        """A run can insert only what was scraped during that run."""
        tries = materialize_usable_attempts(scraped)
        tried = replace(
            snapshots,
            sightings=bloom_prefilter(snapshots.sightings, tries, OBSERVATION_KEY),
        )
        admitted = materialize(
            select_insert_attempts(find_unstored_observations(tried, offers), tries),
            "admitted",
        )
        return cls(
            offers,
            snapshots,
            find_unstored_observations(snapshots, offers),
            admitted,
            scraped,
        )

    @classmethod
    def from_extraction(
        cls,
        offers: DataFrame,
        snapshots: Snapshots,
        extract: Callable[[DataFrame], DataFrame],
    ) -> "Reconciliation":
        """``extract`` gives at most one record for each unknown URL, which serves every run."""
        unstored = materialize(
            find_unstored_observations(snapshots, offers), "unstored"
        )
        records = filter_usable_records(extract(unstored)).select("url", "attributes")
        admitted = first_per_key(unstored, ["url"], snapshots.run_key).join(
            records, "url"
        )
        return cls(offers, snapshots, unstored, materialize(admitted, "admitted"))

    @cached_property
    def verdicts(self) -> DataFrame:
        """Written down to make their size known: a small update never shuffles the store."""
        return materialize(
            compute_final_statuses(self.offers, self.admitted, self.snapshots),
            "verdicts",
        )

    def added_rows(self) -> DataFrame:
        if self.scraped is None:
            return build_insert_rows(promote_attributes(self.admitted))
        return build_inserts_from_scraped(
            self.admitted, self.scraped, filter_usable_records(self.scraped)
        )

    def final_store(self) -> DataFrame:
        """Every row of the store after all the runs."""
        return apply_status_updates(
            append_offers(self.offers, self.added_rows()), self.verdicts
        )

    def failed_links(self) -> DataFrame:
        """The sightings of URLs that were neither stored at their turn nor inserted by it."""
        turn = self.snapshots.turn
        since = self.admitted.select("url", turn.alias("since"))
        too_early = col("since").isNull() | (turn < col("since"))
        return skew_join(self.unstored, since, ["url"]).filter(too_early).drop("since")

    def counters(self) -> DataFrame:
        """What each run did at its turn."""
        return compute_run_counters(self.offers, self.admitted, self.snapshots)


def find_unstored_observations(snapshots: Snapshots, offers: DataFrame) -> DataFrame:
    """One row for each run and listed URL that the store lacks at the start."""
    return snapshots.tally(new_links(snapshots.sightings, offers))


def materialize_usable_attempts(scraped: DataFrame) -> DataFrame:
    """The sighting and ``scrape_id`` of each usable record, as a narrow scratch table."""
    return materialize(
        filter_usable_records(scraped).select(*OBSERVATION_KEY, "scrape_id"),
        "tries",
        "zstd",
    )


def select_insert_attempts(unstored: DataFrame, tries: DataFrame) -> DataFrame:
    """The inserting sighting of each URL, with the first of that run's ``usable_tries`` for it."""
    readable = skew_join(tries, unstored, OBSERVATION_KEY, "inner")
    return first_per_key(readable, ["url"], [*FEED_RUN_KEY, "scrape_id"])


def build_inserts_from_scraped(
    admitted: DataFrame, scraped: DataFrame, tries: DataFrame
) -> DataFrame:
    """The ``inserted_rows`` of the ``admissions`` among the ``tries`` of ``scraped``.

    A record that came once and is linked once makes one row as it stands, without a shuffle.
    """
    by_id = ["scrape_id"]
    key = [*OBSERVATION_KEY, "scrape_id"]
    came = bloom_prefilter(tries, admitted, by_id).select("scrape_id", lit(1), lit(0))
    contested = (
        admitted.select("scrape_id", lit(0).alias("deliveries"), "links")
        .union(came)
        .groupBy("scrape_id")
        .agg(((F.sum("deliveries") == 1) & (F.sum("links") == 1)).alias("is_single"))
        .filter(~col("is_single"))
    )
    contested = materialize(contested, "contested-tries")
    records = bloom_prefilter(
        filter_usable_records(scraped).select(*key, "attributes"), admitted, by_id
    )
    once = first_per_key(bloom_prefilter(records, contested, by_id), key, by_id)
    counted = materialize(
        skew_join(once, bloom_prefilter(admitted, contested, by_id), key, "inner"),
        "counted",
    )
    single = init_tracking_columns(
        bloom_prefilter_complement(records, contested, by_id), col("run_ts")
    )
    return promote_attributes(single.unionByName(build_insert_rows(counted)))


def build_insert_rows(admitted: DataFrame) -> DataFrame:
    """The new store rows: one for each link of an inserting sighting, repeats included."""
    return replicate_rows(
        init_tracking_columns(admitted, col("run_ts")), "links", key="url"
    ).drop("links")


def compute_final_statuses(
    offers: DataFrame, admitted: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """The state in which the runs leave each URL that any of them touches."""
    owned = append_offers(filter_has_url(offers).select("url", "search_url"), admitted)
    listings = snapshots.sightings.withColumn("is_active", lit(True))
    return resolve_latest_statuses(owned, snapshots.runs, listings, snapshots.run_key)


def resolve_latest_statuses(
    owned: DataFrame, runs: DataFrame, touches: DataFrame, run_key: Sequence[str]
) -> DataFrame:
    """Each URL's state after its ``touches`` and after the complete runs of its owners."""
    last_first = [desc(name) for name in run_key]
    last_sweeps = first_per_key(runs.filter("is_complete"), ["search_url"], last_first)
    sweeps = skew_join(owned, last_sweeps, ["search_url"], "inner")
    events = touches.select("url", *run_key, "is_active").union(
        sweeps.select("url", *run_key, lit(False))
    )
    # Within one run a listing outranks the sweep.
    return first_per_key(events, ["url"], [*last_first, desc("is_active")]).select(
        "url", "is_active", col("run_ts").alias("last_seen")
    )
