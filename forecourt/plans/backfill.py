"""Backfill missing store values by re-parsing stored pages with a different site layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from forecourt.distributed.actions import run_concurrently
from forecourt.distributed.keyed import skew_join
from forecourt.distributed.sieve import bloom_prefilter, bloom_prefilter_complement
from forecourt.operators.inventory import filter_has_url
from forecourt.operators.merge import apply_status_updates
from forecourt.operators.records import promote_attributes
from forecourt.pages.fetches import latest_good_pages
from forecourt.pages.layout import SiteLayout
from forecourt.pages.offers import FIELDS, parse_offer_pages
from forecourt.plans.result import JobResult, collect_metrics
from forecourt.schema import SOURCE_LABELS, UNKNOWN_LOCATION
from forecourt.sources.scratch import materialize
from forecourt.sources.store import OfferStore

FILLED_VALUES = "filled_values"


def backfill_store(
    store: OfferStore, offer_pages: DataFrame, layout: SiteLayout
) -> JobResult:
    """Fill missing text values from each offer's latest good page, leaving other values unchanged.

    A value is missing if it is null, empty or the unknown location. Only pages of offers with
    missing values are parsed. Returns one row per URL and label with the new ``value``, its
    ``fetch_id`` and the number of ``filled_rows``. No version is written if nothing is filled.
    """
    version = store.current()
    offers = store.unjudged(version)
    status_updates = store.verdicts(version)
    missing_counts = struct(
        *[count_if(_is_missing(name)).alias(name) for name in SOURCE_LABELS]
    )
    incomplete_offers = filter_has_url(offers).filter(
        greatest(*map(_is_missing, SOURCE_LABELS))
    )
    missing_by_url = materialize(
        incomplete_offers.groupBy("url").agg(missing_counts.alias("gaps")), "gaps"
    )
    pages = parse_offer_pages(
        latest_good_pages(offer_pages, missing_by_url), layout
    ).drop(*FIELDS)
    fill_struct = struct(
        *[_backfill_value(name).alias(name) for name in SOURCE_LABELS]
    ).alias("fills")
    candidates = (
        promote_attributes(pages)
        .join(missing_by_url, "url")
        .select("url", "fetch_id", "gaps", fill_struct)
    )
    has_fill_value = coalesce(*[f"fills.{name}" for name in SOURCE_LABELS]).isNotNull()
    backfills = materialize(candidates.filter(has_fill_value), "repairs")

    filled_values = _unpivot_filled_values(backfills)
    metrics = collect_metrics(
        filled_values.agg(zeroifnull(F.sum("filled_rows")).alias(FILLED_VALUES))
    )
    if not metrics[FILLED_VALUES]:
        return JobResult("backfill", filled_values, metrics)
    # Rows with no status update or backfill are copied without a shuffle.
    affected_urls = status_updates.select("url").union(backfills.select("url"))
    updated_offers = apply_status_updates(
        bloom_prefilter(offers, affected_urls, ["url"]), status_updates
    )
    backfilled_offers = skew_join(
        updated_offers, backfills.select("url", "fills"), ["url"]
    ).withColumns(
        {
            name: coalesce(when(_is_missing(name), col("fills")[name]), name)
            for name in SOURCE_LABELS
        }
    )
    backfilled_offers = backfilled_offers.drop("fills").unionByName(
        bloom_prefilter_complement(offers, affected_urls, ["url"])
    )
    with store.draft() as draft:
        filled_values, _ = run_concurrently(
            store.spark,
            lambda: draft.write(FILLED_VALUES, filled_values),
            lambda: store.write_offers(draft, backfilled_offers),
        )
    return JobResult("backfill", filled_values, metrics, written_to=draft.path)


def _is_missing(name: str) -> Column:
    placeholders = ["", UNKNOWN_LOCATION] if name == "location" else [""]
    return col(name).isNull() | col(name).isin(placeholders)


def _backfill_value(name: str) -> Column:
    return when((col("gaps")[name] > 0) & ~_is_missing(name), col(name))


def _unpivot_filled_values(backfills: DataFrame) -> DataFrame:
    entries = [
        struct(
            lit(label).alias("label"),
            col("fills")[name].alias("value"),
            "fetch_id",
            col("gaps")[name].alias("filled_rows"),
        )
        for name, label in SOURCE_LABELS.items()
    ]
    return backfills.select("url", inline(array(*entries))).filter(
        col("value").isNotNull()
    )
