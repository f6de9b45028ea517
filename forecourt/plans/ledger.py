"""Merge a feed into the store incrementally, with the same result as a single batch.

A late-arriving page or record can invalidate an earlier result. It may list an offer marked
inactive, show that its run was incomplete, or let an earlier run insert a URL. The store therefore
keeps a *ledger* of three narrow state tables that late rows update monotonically: the runs, the
latest status event per URL, and the links to URLs missing from the store. Incoming data is upserted
into the ledger, and status is recomputed only for the URLs it can affect. All jobs that update
offer status share the ledger, so a late run never overwrites a newer update.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from forecourt.distributed.actions import run_concurrently
from forecourt.distributed.keyed import (
    DIGEST_COLUMN,
    skew_join,
    first_per_key,
    with_digest,
)
from forecourt.distributed.sieve import bloom_anti_join, bloom_prefilter
from forecourt.operators import reconcile
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.snapshots import FEED_RUN_KEY, Snapshots
from forecourt.sources.scratch import materialize
from forecourt.sources.store import OfferStore
from forecourt.sources.upserts import KeyedTable
from forecourt.sources.versions import Version

_OBSERVATION_KEY = reconcile.OBSERVATION_KEY


def _get_latest_status_events(rows: DataFrame) -> DataFrame:
    return first_per_key(
        rows, ["url"], [desc(name) for name in (*FEED_RUN_KEY, "is_active")]
    )


def _sum_link_counts(rows: DataFrame) -> DataFrame:
    aggregates = F.max("in_whole_run").alias("in_whole_run"), F.sum("streamed").alias(
        "streamed"
    )
    return rows.groupBy(*_OBSERVATION_KEY).agg(*aggregates)


def _count_links(rows: DataFrame) -> DataFrame:
    link_count = greatest("in_whole_run", "streamed").alias("links")
    return _sum_link_counts(rows).select(*_OBSERVATION_KEY, link_count)


_RUNS_TABLE = KeyedTable("feed_runs", FEED_RUN_KEY, lambda rows: rows.distinct())
_STATUS_EVENTS_TABLE = KeyedTable("last_touches", ("url",), _get_latest_status_events)
_UNSTORED_LINKS_TABLE = KeyedTable("unstored_links", _OBSERVATION_KEY, _sum_link_counts)


def find_changed_runs(links: DataFrame, version: Version) -> Snapshots:
    """Return the feed runs that are new or have changed since the ledger recorded them."""
    feed = Snapshots.from_feed(links, checksums=True)
    if not _RUNS_TABLE.exists(version):
        return feed.materialized()
    changed_runs = skew_join(
        feed.runs, _RUNS_TABLE.read(version), feed.runs.columns, "left_anti"
    )
    incoming = feed.only(materialize(changed_runs, "runs"))
    return replace(
        incoming, sightings=materialize(incoming.sightings, "arrived", "zstd")
    )


def record_status_updates(draft: Version, status_updates: DataFrame) -> None:
    """Record status updates made outside the feed so that older runs cannot overwrite them."""
    null_search_url = lit(None).cast("string").alias("search_url")
    status_events = status_updates.select(
        "url", col("last_seen").alias("run_ts"), null_search_url, "is_active"
    )
    _STATUS_EVENTS_TABLE.upsert(draft, status_events)


class FeedUpdate:
    """An incremental update to a version from checksummed ``incoming`` runs and ``scraped`` records.

    If ``streamed``, each link is delivered once and counts are additive. Otherwise each run includes
    all its links so far. ``admitted`` holds the observations that insert or reinsert a URL.
    """

    def __init__(
        self,
        store: OfferStore,
        version: Version,
        incoming: Snapshots,
        scraped: DataFrame,
        streamed: bool = False,
    ):
        self._store = store
        self._arrived = incoming
        self._scraped = scraped
        self._touches = (
            version.read(_STATUS_EVENTS_TABLE.name)
            if _STATUS_EVENTS_TABLE.exists(version)
            else None
        )
        self._settled = store.settled(version)
        self._revisable = store.revisable(version)
        listing_events = incoming.sightings.select(
            *_OBSERVATION_KEY, lit(True).alias("is_active")
        )
        self._listings, self._tries = run_concurrently(
            store.spark,
            lambda: materialize(
                _get_latest_status_events(listing_events), "last-listings", "zstd"
            ),
            lambda: reconcile.materialize_usable_attempts(scraped),
        )
        self.unstored = materialize(self._unstored_sightings(), "unstored", "zstd")
        self._unstored = self.unstored.select(
            *_OBSERVATION_KEY,
            when(lit(not streamed), col("links")).alias("in_whole_run"),
            when(lit(streamed), col("links")).alias("streamed"),
        )
        if _UNSTORED_LINKS_TABLE.exists(version):
            previous_links = version.read(_UNSTORED_LINKS_TABLE.name)
            inserts = self._revisions(self._unstored.unionByName(previous_links))
            previous_links = bloom_anti_join(
                previous_links,
                bloom_prefilter(self._settled, previous_links, ["url"]),
                ["url"],
            )
            self.unstored = _count_links(self._unstored.unionByName(previous_links))
        else:
            attempted_links = bloom_prefilter(
                self.unstored, self._tries, _OBSERVATION_KEY
            )
            inserts = reconcile.select_insert_attempts(attempted_links, self._tries)
        self.admitted = materialize(inserts, "admitted", "zstd")

    def write(self, draft: Version) -> None:
        """Upsert the ledger tables and write the inserts and status updates to the store."""
        run_concurrently(
            draft.spark,
            lambda: _RUNS_TABLE.upsert(draft, self._arrived.runs),
            lambda: _STATUS_EVENTS_TABLE.upsert(draft, self._listings),
            lambda: _UNSTORED_LINKS_TABLE.upsert(draft, self._unstored),
            lambda: self._store.write_added(
                draft,
                reconcile.build_inserts_from_scraped(
                    self.admitted, self._scraped, self._tries
                ),
            ),
        )
        self._store.write_verdicts(draft, self._verdicts(draft))

    def _unstored_sightings(self) -> DataFrame:
        """Count links to unstored URLs, looking up each URL once and filtering during the scan."""
        stored_urls = bloom_prefilter(self._settled, self._listings, ["url"]).select(
            "url", lit(True)
        )
        urls = self._listings.select("url", lit(False).alias("is_stored")).union(
            stored_urls
        )
        urls = urls.groupBy("url").agg(bool_or("is_stored").alias("is_stored"))
        unstored_urls = materialize(
            urls.filter(~col("is_stored")), "unknown-urls", "zstd"
        )
        candidates = bloom_prefilter(self._arrived.sightings, unstored_urls, ["url"])
        false_positives = bloom_prefilter(
            self._settled.select("url"), unstored_urls, ["url"]
        )
        return self._arrived.tally(
            bloom_anti_join(candidates, false_positives, ["url"])
        )

    def _revisions(self, pending_links: DataFrame) -> DataFrame:
        """Return the inserts from ``pending_links`` that take precedence over any stored rows."""
        attempted_links = _count_links(
            bloom_prefilter(pending_links, self._tries, _OBSERVATION_KEY)
        )
        new_inserts = reconcile.select_insert_attempts(
            attempted_links, self._tries
        ).withColumn("is_stored", lit(False))
        previous_inserts = self._revisable.withColumnRenamed("first_seen", "run_ts")
        previous_inserts = previous_inserts.groupBy(*_OBSERVATION_KEY, "scrape_id").agg(
            count("*").alias("links")
        )
        finalized_urls = bloom_prefilter(self._settled, self._tries, ["url"]).select(
            "url"
        )
        # Nulls sort first, so finalized rows always take precedence and previous inserts win ties.
        candidates = new_inserts.unionByName(
            previous_inserts, allowMissingColumns=True
        ).unionByName(finalized_urls, allowMissingColumns=True)
        precedence = [*FEED_RUN_KEY, "scrape_id", desc("links"), "is_stored"]
        best_per_url = first_per_key(candidates, ["url"], precedence)
        return best_per_url.filter(~col("is_stored")).drop("is_stored")

    def _verdicts(self, draft: Version) -> DataFrame:
        is_complete = bool_and("is_complete").alias("is_complete")
        runs = draft.read(_RUNS_TABLE.name).groupBy(*FEED_RUN_KEY).agg(is_complete)
        offer_searches = filter_has_url(self._store.unjudged(draft)).select(
            "url", "search_url"
        )
        if self._touches is None:
            return reconcile.resolve_latest_statuses(
                offer_searches, runs, self._listings, FEED_RUN_KEY
            )
        # A URL with no remaining status event gets a null update, which clears any previous one.
        return (
            with_digest(self._events(offer_searches, runs), ["url"])
            .groupBy(DIGEST_COLUMN, "url")
            .agg(F.max("touch").alias("touch"), bool_or("affects").alias("is_affected"))
            .filter("is_affected")
            .select("url", "touch.is_active", col("touch.run_ts").alias("last_seen"))
        )

    def _events(self, offer_searches: DataFrame, runs: DataFrame) -> DataFrame:
        """Return all status events for a superset of the affected URLs, which ``affects`` flags."""

        def build_status_event(is_active: Column) -> Column:
            return struct(*FEED_RUN_KEY, is_active.alias("is_active"))

        searched_offers = bloom_prefilter(
            offer_searches, self._arrived.runs, ["search_url"]
        )
        candidate_urls = searched_offers.select("url").union(
            self._listings.select("url")
        )
        candidate_urls = candidate_urls.union(self.admitted.select("url"))
        searches = (
            runs.filter("is_complete")
            .select("search_url", "run_ts", lit(False).alias("affects"))
            .union(self._arrived.runs.select("search_url", lit(None), lit(True)))
            .groupBy("search_url")
            .agg(F.max("run_ts").alias("run_ts"), bool_or("affects").alias("affects"))
        )
        offer_runs = skew_join(
            bloom_prefilter(offer_searches, candidate_urls, ["url"]),
            searches,
            ["search_url"],
            "inner",
        )
        deactivation_event = when(
            col("run_ts").isNotNull(), build_status_event(lit(False))
        ).alias("touch")
        recorded_event = build_status_event(col("is_active"))
        return (
            offer_runs.select("url", deactivation_event, "affects")
            .union(
                bloom_prefilter(self._touches, candidate_urls, ["url"]).select(
                    "url", recorded_event, lit(False)
                )
            )
            .union(self._listings.select("url", recorded_event, lit(True)))
            .union(self.admitted.select("url", lit(None), lit(True)))
        )
