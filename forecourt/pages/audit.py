"""Audit the fetch log for crawler rate limit violations and redundant fetches."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    struct,
    when,
    year,
    zeroifnull,
)

from forecourt.distributed.actions import run_concurrently
from forecourt.distributed.keyed import skew_join
from forecourt.distributed.ordered import greatest_before, total_before
from forecourt.pages.fetches import is_good
from forecourt.sources.scratch import materialize

WORKERS = 4
PAUSE_SECONDS = 2.0


def audit_fetches(
    offers: DataFrame,
    result_pages: DataFrame,
    offer_pages: DataFrame,
    workers: int = WORKERS,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Return one row of metrics per clock hour that has result page or offer page fetches.

    A *retry* directly follows a failed fetch of the same URL. An offer fetch is redundant if the
    offer is stored or was already fetched successfully. A fetch's *burst* is the fetch count in
    ``(fetched_at - pause, fetched_at]``; it is ``over_limit`` if that count exceeds ``workers``.
    """
    fetch_log = _build_fetch_log(result_pages, is_offer=False).union(
        _build_fetch_log(offer_pages, is_offer=True)
    )
    fetch_log = materialize(fetch_log, "fetch-log")
    fetch_stats, rate_stats = run_concurrently(
        offers.sparkSession,
        lambda: _compute_hourly_fetch_stats(fetch_log, offers),
        lambda: _compute_request_rate_stats(
            fetch_log, workers, timedelta(seconds=pause_seconds)
        ),
    )
    return fetch_stats.join(rate_stats, "hour_start")


def _build_fetch_log(fetches: DataFrame, is_offer: bool) -> DataFrame:
    flags = is_good().alias("is_good"), lit(is_offer).alias("is_offer")
    return fetches.select("url", "fetched_at", "fetch_id", *flags)


def _hour_start() -> Column:
    """Build the start of the hour from fields, as ``date_trunc`` uses the session time zone."""
    fields = [extract("fetched_at") for extract in (year, month, dayofmonth, hour)]
    return make_timestamp_ntz(*fields, lit(0), lit(0)).alias("hour_start")


def _compute_hourly_fetch_stats(fetch_log: DataFrame, offers: DataFrame) -> DataFrame:
    order_cols = ["fetched_at", "fetch_id"]
    fetch = struct(*order_cols, "is_good")
    known_urls = (
        fetch_log.filter(col("is_offer") & col("is_good"))
        .select("url", fetch.alias("fetch"))
        .unionByName(
            offers.select("url", lit(True).alias("is_stored")), allowMissingColumns=True
        )
        .groupBy("url")
        .agg(
            F.min("fetch").alias("first_good"), bool_or("is_stored").alias("is_stored")
        )
    )
    is_redundant = col("is_offer") & (col("is_stored") | (col("first_good") < fetch))
    return (
        skew_join(
            greatest_before(
                fetch_log, ["url", "is_offer"], order_cols, fetch, "previous"
            ),
            known_urls,
            ["url"],
        )
        .groupBy(_hour_start())
        .agg(
            count("*").alias("fetches"),
            count_if("is_good").alias("good_fetches"),
            count_if(~col("previous.is_good")).alias("retries"),
            count_if(is_redundant).alias("needless_fetches"),
        )
    )


def _compute_request_rate_stats(
    fetch_log: DataFrame, workers: int, pause: timedelta
) -> DataFrame:
    """Compute hourly burst stats from a running sum of +1 at each fetch and -1 after the pause."""
    increments = fetch_log.select("fetched_at", lit(1).alias("step"))
    deltas = (
        increments.union(fetch_log.select(col("fetched_at") + pause, lit(-1)))
        .groupBy("fetched_at")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("fetches"))
    )
    burst_size = col("before") + col("step")
    return (
        total_before(deltas, [], ["fetched_at"], col("step"), "before")
        .filter(col("fetches") > 0)
        .groupBy(_hour_start())
        .agg(
            F.max(burst_size).alias("peak_burst"),
            zeroifnull(F.sum(when(burst_size > workers, col("fetches")))).alias(
                "over_limit"
            ),
        )
    )
