"""Compute per-run reconciliation counters without replaying the runs.

A run's ``turn`` is its sequence number. A ``sweep`` is a complete run, which deactivates the URLs
that its search owns but no longer lists. A URL may start out active and is active after each
listing. It stays active until the next sweep of any owning search, which deactivates it unless it
is listed again. That sweep is looked up on a ``timeline``: the sweeps of one search, identified by
the ``turn`` of the first.

Runs and URLs get surrogate keys up front, so the expensive stages hash and sort only integers.
Window partitions hold one row per run of a search, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    when,
)

from forecourt.distributed.actions import run_concurrently
from forecourt.distributed.keyed import skew_join
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.snapshots import Snapshots
from forecourt.sources.scratch import materialize

COUNTERS = (
    "total_found",
    "new_offers",
    "failed_scrapes",
    "updated_offers",
    "refreshed_offers",
    "inactive_offers",
    "newly_inactive",
)

# For a URL with up to this many owning searches, the next sweep is looked up on each owner's
# timeline. URLs with more get a dedicated timeline to avoid a listings-by-owners join fan-out.
FEW_OWNERS_THRESHOLD = 32


def compute_run_counters(
    offers: DataFrame,
    new_offers: DataFrame,
    snapshots: Snapshots,
    owner_threshold: int = FEW_OWNERS_THRESHOLD,
) -> DataFrame:
    """Return one row per run with its key, ``is_complete`` and the ``COUNTERS``.

    ``updated_offers`` includes newly inserted rows; ``refreshed_offers`` excludes them.
    ``inactive_offers`` includes already inactive URLs; ``newly_inactive`` excludes them.
    Observations from runs that are not in ``snapshots.runs`` are ignored.
    """
    spark = offers.sparkSession
    run_key = snapshots.run_key
    runs = materialize(_number_runs(snapshots), "timelines")
    row_counts = materialize(
        _count_rows_per_url_timeline(
            offers, skew_join(new_offers, runs, run_key), runs
        ),
        "holdings",
    )
    urls = materialize(_assign_url_ids(row_counts), "urls")
    observations = skew_join(snapshots.sightings, runs, run_key, "inner")
    listings, shared_timelines = run_concurrently(
        spark,
        lambda: materialize(_listings(observations, urls), "listings"),
        lambda: materialize(_shared_url_timelines(row_counts, urls), "co-owners"),
    )
    sweep_checks = _build_sweep_checks(
        listings, urls, shared_timelines, runs, owner_threshold
    )
    owned_url_count = F.sum("gained").over(
        Window.partitionBy("search_url").orderBy("turn")
    )
    unlisted_count = owned_url_count - col("own_urls_listed")
    return (
        runs.join(
            _aggregate_run_counts(listings, row_counts, sweep_checks), "turn", "left"
        )
        .fillna(0)
        .withColumn("refreshed_offers", col("updated_offers") - col("new_offers"))
        .withColumn(
            "inactive_offers", when(col("is_complete"), unlisted_count).otherwise(0)
        )
        .select(*run_key, "is_complete", *COUNTERS)
    )


def _number_runs(snapshots: Snapshots) -> DataFrame:
    """Add an increasing sequence number (``turn``) and a ``timeline`` id to each run."""
    sorted_runs = snapshots.runs.orderBy(*snapshots.run_key)
    sweep_turn = when(col("is_complete"), col("turn"))
    numbered_runs = sorted_runs.withColumn("turn", monotonically_increasing_id())
    return numbered_runs.withColumn(
        "timeline", F.min(sweep_turn).over(Window.partitionBy("search_url"))
    )


def _count_rows_per_url_timeline(
    offers: DataFrame, new_offers: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count ``rows`` per URL and timeline. For new rows, ``since`` is the inserting ``turn``."""
    search_timelines = runs.filter(col("turn") == col("timeline")).select(
        "search_url", "timeline"
    )
    stored = (
        skew_join(filter_has_url(offers), search_timelines, ["search_url"])
        .groupBy("url", "timeline")
        .agg(count("*").alias("rows"), bool_or("is_active").alias("was_active"))
    )
    inserted = new_offers.select(
        "url", "timeline", col("links").alias("rows"), col("turn").alias("since")
    )
    return stored.unionByName(inserted, allowMissingColumns=True)


def _assign_url_ids(row_counts: DataFrame) -> DataFrame:
    """Return one row per URL in the final store, with a surrogate key ``url_id``."""
    urls = row_counts.groupBy("url").agg(
        F.sum("rows").alias("rows"),
        bool_or("was_active").alias("was_active"),
        F.max("since").alias("since"),
        count("timeline").alias("owners"),
        F.min("timeline").alias("first_sweep"),
    )
    return urls.withColumn("url_id", monotonically_increasing_id())


def _shared_url_timelines(row_counts: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the timelines of the few URLs that belong to more than one timeline."""
    shared_urls = urls.filter(col("owners") > 1).select("url", "url_id", "owners")
    return skew_join(
        row_counts.select("url", "timeline").dropna(), shared_urls, ["url"], "inner"
    )


def _listings(observations: DataFrame, urls: DataFrame) -> DataFrame:
    """Aggregate by run and listed URL, grouping URLs not yet stored under a null ``url_id``."""
    turn, since = col("turn"), col("since")
    url_id = when(since.isNull() | (since <= turn), col("url_id")).alias("url_id")
    return (
        skew_join(observations.select("url", "turn", "links"), urls, ["url"])
        .groupBy("turn", url_id)
        .agg(
            F.sum("links").alias("links"),
            F.max("rows").alias("rows"),
            F.max("first_sweep").alias("first_sweep"),
            bool_or(since == turn).alias("inserts"),
        )
    )


def _aggregate_run_counts(
    listings: DataFrame, row_counts: DataFrame, sweep_checks: DataFrame
) -> DataFrame:
    """Aggregate counts per run. Existing URLs count as ``gained`` at their search's first sweep."""
    links = col("links")
    is_insert = col("inserts")
    is_stored = col("url_id").isNotNull()
    existing_urls = row_counts.filter(
        col("since").isNull() & col("timeline").isNotNull()
    )
    events = listings.unionByName(sweep_checks, allowMissingColumns=True).unionByName(
        existing_urls.select(col("timeline").alias("turn"), lit(True).alias("is_held")),
        allowMissingColumns=True,
    )
    return events.groupBy("turn").agg(
        F.sum(links).alias("total_found"),
        F.sum(when(is_insert, links)).alias("new_offers"),
        F.sum(when(~is_stored, links)).alias("failed_scrapes"),
        F.sum(when(is_stored, col("rows"))).alias("updated_offers"),
        count_if(is_insert | col("is_held")).alias("gained"),
        count_if("listed").alias("own_urls_listed"),
        count_if(~col("listed")).alias("newly_inactive"),
    )


def _build_sweep_checks(
    listings: DataFrame,
    urls: DataFrame,
    shared_timelines: DataFrame,
    runs: DataFrame,
    owner_threshold: int,
) -> DataFrame:
    """Return one row per sweep and owned URL that was either ``listed`` or active but unlisted."""
    sweeps = runs.filter(col("is_complete")).select("timeline", "turn")
    has_many_owners = col("owners") > owner_threshold
    url_timeline = -1 - col("url_id")
    url_sweeps = (
        shared_timelines.filter(has_many_owners)
        .join(sweeps, "timeline")
        .select(url_timeline, "turn")
    )
    lookup_timeline = (
        when(has_many_owners, url_timeline).otherwise(col("timeline")).alias("timeline")
    )
    lookups = skew_join(
        listings.select("url_id", "turn", "first_sweep").dropna(),
        shared_timelines.select("url_id", lookup_timeline).distinct(),
        ["url_id"],
    ).select("url_id", coalesce("timeline", "first_sweep").alias("timeline"), "turn")

    activations = (
        _with_sweeps(lookups, sweeps.union(url_sweeps))
        .groupBy("url_id", "turn")
        .agg(F.max("sweep").alias("sweep"), F.min("next_sweep").alias("next_sweep"))
        .drop("turn")
        .union(
            urls.filter(col("was_active")).select("url_id", lit(None), "first_sweep")
        )
    )
    return (
        activations.unpivot("url_id", ["sweep", "next_sweep"], "role", "turn")
        .dropna()
        .groupBy("url_id", "turn")
        .agg(bool_or(col("role") == "sweep").alias("listed"))
    )


def _with_sweeps(lookups: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Add the ``sweep`` at each row's ``turn``, if any, and the ``next_sweep`` on its timeline."""
    join_keys = ["timeline", "turn"]
    timeline_turns = (
        sweeps.withColumn("sweep", col("turn"))
        .unionByName(lookups.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(F.max("sweep").alias("sweep"))
    )
    desc_window = Window.partitionBy("timeline").orderBy(desc("turn"))
    next_sweep = F.min("sweep").over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return skew_join(
        lookups, timeline_turns.withColumn("next_sweep", next_sweep), join_keys
    )
