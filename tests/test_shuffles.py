"""Tests for total shuffle size across all steps of a job. Offers, URLs and text are synthetic."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from forecourt import schema
from forecourt.operators.lookalikes import find_unmarked_reposts
from forecourt.operators.reconcile import Reconciliation
from forecourt.operators.snapshots import Snapshots
from forecourt.plans.backfill import backfill_store
from forecourt.plans.maintenance import clean_store
from forecourt.plans.merges import apply_latest_batch
from forecourt.streaming.store import StoreReconciler
from tests.samples import make_attributes_with_title
from tests.support import (
    make_car,
    day,
    exchanged_bytes,
    create_df,
    make_search_link,
    make_offer,
    make_scraped_offer,
    create_seeded_store,
    values,
)

LONG_TEXT = "x" * 50_000
URLS = [f"u{n}" for n in range(60)]
TOTAL_TEXT_BYTES = len(URLS) * len(LONG_TEXT)


@pytest.fixture
def shuffled(settings, monkeypatch):
    """Return a function that sums shuffle bytes for given DataFrames and all prior Parquet writes."""
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffle_sizes.append(exchanged_bytes(writer._df))
        original_write(writer, *args, **kwargs)

    def get_total_shuffle_bytes(*dfs: DataFrame) -> int:
        return sum(shuffle_sizes) + sum(map(exchanged_bytes, dfs))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return get_total_shuffle_bytes


@pytest.fixture
def wide_offers() -> list[dict]:
    return [make_offer(n, url, description=LONG_TEXT) for n, url in enumerate(URLS)]


def feed(spark, links, records=()):
    return create_df(spark, links, schema.SEARCH_LINKS), create_df(
        spark, records, schema.SCRAPED_OFFERS
    )


def test_repost_detection_does_not_shuffle_full_rows_per_fingerprint_and_mileage(
    spark, shuffled
):
    cars = [
        make_car(
            n, 100, location=f"town {n // 2}", first_seen=day(n), search_url=LONG_TEXT
        )
        for n in range(len(URLS))
    ]
    reposts_df = find_unmarked_reposts(create_df(spark, cars))
    assert shuffled(reposts_df) < 10 * TOTAL_TEXT_BYTES
    assert dict(values(reposts_df, "url", "previous_url")) == dict(
        zip(URLS[1::2], URLS[::2])
    )


def make_wide_records() -> list[dict]:
    return [
        make_scraped_offer(n, url, "s", 1, make_attributes_with_title(LONG_TEXT))
        for n, url in enumerate(URLS)
    ]


def test_micro_batches_shuffle_only_duplicate_records(spark, tmp_path, shuffled):
    store = create_seeded_store(spark, tmp_path, [])
    records = make_wide_records()
    reconciler = StoreReconciler(store, feed(spark, [], records + records[:2])[1])
    for batch_id, urls in enumerate((URLS[:30], URLS[29:])):
        reconciler.publish_batch(
            feed(spark, [make_search_link("s", 1, url) for url in urls])[0], batch_id
        )
    assert shuffled() < TOTAL_TEXT_BYTES / 2
    assert values(store.read(), "url") == sorted([*URLS, "u29"], key=repr)


def test_run_counters_do_not_shuffle_record_text(spark, shuffled):
    links_df, records_df = feed(
        spark, [make_search_link("s", 1, url) for url in URLS], make_wide_records()
    )
    reconciliation = Reconciliation.from_records(
        create_df(spark, []), Snapshots.from_feed(links_df), records_df
    )
    counters_df = reconciliation.counters()
    assert shuffled(counters_df) < TOTAL_TEXT_BYTES / 4
    assert values(counters_df, "new_offers") == [len(URLS)]


def test_latest_batch_does_not_shuffle_older_links_or_their_records(
    spark, tmp_path, shuffled
):
    links = [
        *(make_search_link("s", 1, url + LONG_TEXT) for url in URLS),
        make_search_link("s", 2, "u0"),
    ]
    store = create_seeded_store(spark, tmp_path, [])
    result_df = apply_latest_batch(store, *feed(spark, links, make_wide_records())).rows
    assert shuffled() < TOTAL_TEXT_BYTES / 4
    assert values(result_df, "url") == ["u0"]
