"""Reconstruct offer history from the search snapshots, since the store overwrites past state.

Window partitions hold at most one row per run of a single search, or per week or day. The date
range bounds their size, regardless of the number of offers per search or searches per offer.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    product,
    struct,
    when,
    xxhash64,
)

from forecourt.distributed.keyed import (
    DIGEST_COLUMN,
    skew_join,
    first_per_key,
    anti_join,
    with_digest,
)
from forecourt.functions.pairs import last_value
from forecourt.functions.times import hours_interval, week_start, full_days_between
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.records import filter_usable_records
from forecourt.operators.snapshots import Snapshots
from forecourt.schema import SOURCE_LABELS

SESSION_GAP_HOURS = 15 * 24

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def status_history(snapshots: Snapshots) -> DataFrame:
    """Return one row per *spell*: a continuous interval in which a search listed an offer.

    A spell ends at ``gone_at``, the first complete run without the offer. Incomplete runs can
    start or extend a spell but never end it.
    """
    spell_no = count_if("opens").over(_run_order_window()).cast("int")
    return (
        _mark_spell_boundaries(snapshots)
        .withColumn("spell_no", spell_no)
        .groupBy(DIGEST_COLUMN, "search_url", "url", "spell_no")
        .agg(
            F.min("run_ts").alias("listed_from"),
            F.max("run_ts").alias("last_listed"),
            count("*").alias("runs"),
            F.max("gone_at").alias("gone_at"),
        )
        .drop(DIGEST_COLUMN)
    )


def weekly_flow(snapshots: Snapshots) -> DataFrame:
    """Count runs and listed, new, relisted and delisted offers per search and week."""
    observations = _mark_spell_boundaries(snapshots)
    is_first = col("previous_ts").isNull()
    false_lit = lit(False)
    listed_event = struct(
        week_start("run_ts").alias("week_start"),
        (is_first | (week_start("previous_ts") < week_start("run_ts"))).alias("listed"),
        is_first.alias("appeared"),
        (col("opens") & ~is_first).alias("returned"),
        false_lit.alias("vanished"),
    )
    delisted_event = struct(
        week_start("gone_at").alias("week_start"),
        false_lit.alias("listed"),
        false_lit.alias("appeared"),
        false_lit.alias("returned"),
        lit(True).alias("vanished"),
    )
    events = observations.select(
        "search_url", inline(array(listed_event, delisted_event))
    ).dropna(subset="week_start")
    runs = snapshots.runs.select(
        "search_url", week_start("run_ts").alias("week_start"), lit(True).alias("runs")
    )
    measures = ("runs", "listed", "appeared", "returned", "vanished")
    return (
        events.unionByName(runs, allowMissingColumns=True)
        .groupBy("search_url", "week_start")
        .agg(*[count_if(name).alias(name) for name in measures])
    )


def lifetimes(snapshots: Snapshots) -> DataFrame:
    """Compute each offer's time on the market, which ends once all its searches delist it."""
    per_search = snapshots.sightings.groupBy("search_url", "url").agg(
        F.min("run_ts").alias("first_listed"), F.max("run_ts").alias("run_ts")
    )
    gone_at = when(count("next_sweep") == count("*"), F.max("next_sweep"))
    end_ts = coalesce("gone_at", "last_listed")
    return (
        skew_join(per_search, _next_complete_runs(snapshots), ["search_url", "run_ts"])
        .groupBy("url")
        .agg(
            F.min("first_listed").alias("first_listed"),
            F.max("run_ts").alias("last_listed"),
            count("*").alias("searches"),
            gone_at.alias("gone_at"),
        )
        .withColumn("days_listed", full_days_between(col("first_listed"), end_ts))
    )


def survival_by_brand(
    offer_lifetimes: DataFrame, offers: DataFrame, scraped: DataFrame
) -> DataFrame:
    """Compute Kaplan-Meier curves per brand from the ``lifetimes`` of offers not yet in the store.

    Stored offers are excluded because their earlier time on the market is unknown. Offers that
    are still listed are right-censored: they count as at risk for as long as they were observed.
    """
    brand = last_value(col("attributes"), SOURCE_LABELS["brand"]).alias("brand")
    usable_scrapes = filter_usable_records(scraped).select("url", "scrape_id", brand)
    brands = first_per_key(usable_scrapes, ["url"], ["scrape_id"]).dropna(
        subset="brand"
    )
    daily_counts = (
        offer_lifetimes.join(anti_join(brands, offers, ["url"]), "url")
        .groupBy("brand", "days_listed")
        .agg(count("*").alias("ended"), count("gone_at").alias("gone"))
    )
    brand_window = Window.partitionBy("brand")
    survival = product(1 - col("gone") / col("at_risk")).over(
        brand_window.orderBy("days_listed")
    )
    return (
        daily_counts.withColumn(
            "at_risk", F.sum("ended").over(brand_window.orderBy(desc("days_listed")))
        )
        .filter(col("gone") > 0)
        .select("brand", "days_listed", "at_risk", "gone", survival.alias("survival"))
    )


def approx_distinct_urls(links: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct offer counts per search.

    Rows with a null ``search_url`` cover all searches. ``links`` is scanned once; cumulative and
    market-wide counts are unions of the weekly HyperLogLog sketches.
    """
    sketch = hll_sketch_agg(xxhash64("url"), _SKETCH_PRECISION)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("search_url").orderBy("week_start")
    )
    return (
        filter_has_url(links)
        .groupBy("search_url", week_start("run_ts").alias("week_start"))
        .agg(count("*").alias("links"), sketch.alias("sketch"))
        .withColumn("search_url", explode(array("search_url", lit(None))))
        .groupBy("search_url", "week_start")
        .agg(F.sum("links").alias("links"), hll_union_agg("sketch").alias("sketch"))
        .select(
            "search_url",
            "week_start",
            "links",
            hll_sketch_estimate("sketch").alias("urls_in_week"),
            hll_sketch_estimate(cumulative_sketch).alias("urls_so_far"),
        )
    )


def links_as_sessions(links: DataFrame) -> DataFrame:
    """Convert each link to a single-event session, as input for ``merge_sessions``."""
    run_ts = col("run_ts")
    link_count = lit(1).cast("long")
    return filter_has_url(links).select(
        "url",
        run_ts.alias("first_listed"),
        run_ts.alias("last_listed"),
        link_count.alias("links"),
    )


def merge_sessions(
    sessions: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge an offer's sessions that overlap or are at most ``gap_hours`` apart.

    Sessions that start in the same ``gap_hours`` time bucket always merge, so they are
    pre-aggregated, leaving one row per bucket in each window partition.
    """
    session_aggs = [
        F.min("first_listed").alias("first_listed"),
        F.max("last_listed").alias("last_listed"),
        F.sum("links").alias("links"),
    ]
    since_epoch = col("first_listed") - lit("1970-01-01").cast("timestamp_ntz")
    time_bucket = floor(since_epoch.cast("interval hour").cast("long") / gap_hours)
    url_window = Window.partitionBy(DIGEST_COLUMN, "url").orderBy("first_listed")
    max_previous_end = F.max("last_listed").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_digest(
            sessions.groupBy("url", time_bucket.alias("period")).agg(*session_aggs),
            ["url"],
        )
        .withColumn(
            "after_gap",
            col("first_listed") - max_previous_end > hours_interval(gap_hours),
        )
        .withColumn("session", count_if("after_gap").over(url_window))
        .groupBy(DIGEST_COLUMN, "url", "session")
        .agg(*session_aggs)
        .drop(DIGEST_COLUMN, "session")
    )


def _run_order_window() -> WindowSpec:
    return Window.partitionBy(DIGEST_COLUMN, "search_url", "url").orderBy("run_ts")


def _next_complete_runs(snapshots: Snapshots) -> DataFrame:
    """Return each run with the timestamp of the next complete run of the same search."""
    later_runs_window = (
        Window.partitionBy("search_url")
        .orderBy(desc("run_ts"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_sweep = F.min(when(col("is_complete"), col("run_ts"))).over(later_runs_window)
    return snapshots.runs.select("search_url", "run_ts", next_sweep.alias("next_sweep"))


def _mark_spell_boundaries(snapshots: Snapshots) -> DataFrame:
    """Mark spell starts (``opens``) and ends (``gone_at``) for each run and listed URL."""
    observations = snapshots.sightings.select("search_url", "run_ts", "url").distinct()
    previous_ts = lag("run_ts").over(_run_order_window())
    next_ts = lead("run_ts").over(_run_order_window())
    delisted_before = lag("next_sweep").over(_run_order_window()) < col("run_ts")
    delisted_after = next_ts.isNull() | (col("next_sweep") < next_ts)
    with_next_sweep = skew_join(
        observations, _next_complete_runs(snapshots), ["search_url", "run_ts"]
    )
    return with_digest(with_next_sweep, ["search_url", "url"]).withColumns(
        {
            "previous_ts": previous_ts,
            "opens": previous_ts.isNull() | delisted_before,
            "gone_at": when(delisted_after, col("next_sweep")),
        }
    )
