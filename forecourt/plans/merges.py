"""Jobs that insert, refresh or deactivate offers, or upsert only the latest snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from forecourt.distributed.actions import run_concurrently
from forecourt.operators import merge
from forecourt.operators.records import offers_from_records, get_rejected_records
from forecourt.operators.snapshots import Snapshots
from forecourt.plans.ledger import record_status_updates
from forecourt.plans.result import JobResult, collect_metrics
from forecourt.sources.scratch import materialize
from forecourt.sources.store import OfferStore


def convert_records(scraped: DataFrame) -> JobResult:
    """Convert scraped records to offer rows, and report those that failed or have no URL."""
    offers = offers_from_records(scraped)
    rejected = get_rejected_records(scraped)
    status_counts = [
        count_if(col("status") == status).alias(status)
        for status in ("failed", "no_url")
    ]
    metrics = collect_metrics(rejected.agg(*status_counts))
    return JobResult("convert records", offers, metrics, {"rejected": rejected})


def add_new_offers(store: OfferStore, scraped: DataFrame) -> JobResult:
    """Append scraped offers whose URL is not in the store, and return only the inserted rows."""
    offers = store.read()
    inserts = materialize(merge.select_records_to_insert(scraped, offers), "added")
    metrics = {"added_rows": inserts.count()}
    if not metrics["added_rows"]:
        return JobResult("add offers", inserts, metrics)
    with store.draft() as draft:
        store.write_offers(draft, merge.append_offers(offers, inserts))
    return JobResult("add offers", inserts, metrics, written_to=draft.path)


def update_existing(store: OfferStore, links: DataFrame) -> JobResult:
    """Mark stored offers in ``links`` active and refresh ``last_seen``; ``updated`` flags them."""
    status_updates = materialize(merge.build_active_updates(links), "verdicts")
    updated_offers = merge.apply_status_updates(
        store.read(), status_updates, flag="updated"
    )
    with store.draft() as draft:
        record_status_updates(draft, status_updates)
        saved_offers = store.write_offers(draft, updated_offers, extra=["updated"])
    metrics = {"updated_rows": saved_offers.filter("updated").count()}
    return JobResult("refresh offers", saved_offers, metrics, written_to=draft.path)


def mark_inactive(store: OfferStore, links: DataFrame) -> JobResult:
    """Deactivate offers missing from their search's latest complete run; ``marked`` flags them."""
    offers = store.read()
    snapshots = Snapshots.from_feed(links).materialized()
    status_updates = materialize(
        merge.build_inactive_updates(offers, snapshots), "verdicts"
    )
    metrics = {"missed_urls": status_updates.count()}
    updated_offers = merge.apply_status_updates(offers, status_updates, flag="marked")
    if not metrics["missed_urls"]:
        return JobResult("deactivate offers", updated_offers, metrics)
    with store.draft() as draft:
        record_status_updates(draft, status_updates)
        saved_offers = store.write_offers(draft, updated_offers, extra=["marked"])
    return JobResult("deactivate offers", saved_offers, metrics, written_to=draft.path)


def apply_latest_batch(
    store: OfferStore, links: DataFrame, scraped: DataFrame
) -> JobResult:
    """Upsert every search's latest run in one batch; offers listed by any of them stay active."""
    offers = store.read()
    batch = Snapshots.from_feed(links).materialized().latest()
    outcomes = materialize(merge.compute_batch_outcomes(offers, batch), "outcomes")
    inserts = materialize(merge.build_batch_inserts(outcomes, scraped), "added")
    upserted_offers = merge.append_offers(
        merge.apply_status_updates(offers, outcomes), inserts
    )
    with store.draft() as draft:
        saved_offers, metrics, _ = run_concurrently(
            store.spark,
            lambda: store.write_offers(draft, upserted_offers),
            lambda: _compute_batch_metrics(outcomes, inserts.count()),
            lambda: record_status_updates(draft, outcomes),
        )
    return JobResult("latest batch", saved_offers, metrics, written_to=draft.path)


def _compute_batch_metrics(outcomes: DataFrame, inserted_count: int) -> dict[str, int]:
    is_active = col("is_active")
    link_count, unstored_count, refreshed_count, inactive_count = outcomes.agg(
        zeroifnull(F.sum("links")),
        count_if(col("stored_rows") == 0),
        zeroifnull(F.sum(when(is_active, col("stored_rows")))),
        count_if(~is_active),
    ).first()
    return {
        "total_found": link_count,
        "new_offers": inserted_count,
        "failed_urls": unstored_count - inserted_count,
        "updated_offers": refreshed_count + inserted_count,
        "inactive_offers": inactive_count,
    }
