"""Streaming jobs produce the same result regardless of batching, late data or failures."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt import schema
from forecourt.plans.maintenance import clean_store
from forecourt.pricing.model import PriceModel
from forecourt.sources import versions
from forecourt.sources.store import OfferStore
from forecourt.streaming.feeds import replay_table, watch_folder
from forecourt.streaming.links import FetchQueue, ListingSessions, SearchActivity
from forecourt.streaming.pages import OfferDetails
from forecourt.streaming.records import DealAlerts, RecordIngestion, SegmentPrices
from forecourt.streaming.store import StoreReconciler
from tests.plain.store import replay_feed
from tests.samples import build_market, generate_overlapping_history, generate_cars
from tests.support import (
    create_arrow_table,
    offer_to_attributes,
    assert_rows_equal,
    make_car,
    day,
    create_df,
    make_search_link,
    make_offer,
    collect_rows,
    count_rows_written,
    make_scraped_offer,
    create_seeded_store,
    values,
)


class Inbox:
    """A file stream source for tests, where each delivered file becomes one micro-batch."""

    def __init__(self, spark, input_dir, input_schema):
        input_dir.mkdir(parents=True)
        self._folder = input_dir
        self._columns = input_schema
        self.stream = watch_folder(
            spark, str(input_dir), input_schema, files_per_batch=1
        )

    def deliver(self, rows: list[dict]) -> "Inbox":
        file_index = len(list(self._folder.iterdir()))
        staging_path = self._folder / f".{file_index}.parquet"
        pq.write_table(create_arrow_table(rows, self._columns), staging_path)
        staging_path.rename(self._folder / f"{file_index}.parquet")
        return self


def link_feed() -> list[dict]:
    return [
        row | {"run_ts": day(9 * row["run_ts"].day)}
        for row in generate_overlapping_history(8)[1]
    ]


def record_feed() -> list[dict]:
    rng = random.Random(9)
    records = [
        make_scraped_offer(
            i,
            rng.choice([f"u{i % 70}"] * 9 + [None]),
            "s",
            i % 4,
            offer_to_attributes(row),
        )
        for i, row in enumerate(
            [*generate_cars(150, seed=10), *[make_car(0, "brak")] * 15]
        )
    ]
    records += [make_scraped_offer(900 + i, f"u{i}", "s", 9, None) for i in range(5)]
    return rng.sample(records + records[::2], k=len(records) + len(records[::2]))


def page_feed() -> list[dict]:
    rng = random.Random(11)
    return [
        {
            "fetch_id": i,
            "url": rng.choice("abcdefg"),
            "fetched_at": day(rng.randrange(3)),
            "http_status": rng.choice([200, 200, 500, None]),
            "html": f'<h1 class="offer-title">{i}</h1>',
        }
        for i in rng.sample(range(40), k=40)
    ]


def alerts(spark, location):
    return DealAlerts(
        spark,
        location,
        lambda: PriceModel.train(build_market(spark, generate_cars(200))),
    )


def queue(spark, location):
    return FetchQueue(
        spark, location, create_df(spark, [make_offer(1, "a"), make_offer(2, None)])
    )


def crash_after(method):
    """``method``, followed by a made-up crash."""

    def wrapper(*args):
        method(*args)
        raise RuntimeError("made-up crash")

    return wrapper


def run_with_crashes(make_job, inbox: Inbox, rows: list[dict]):
    """Run four batches, restarting just before the second is published and just after the third."""
    make_job().catch_up(inbox.deliver(rows[0::4]).stream)
    for batch_index, method_name in ((1, "write_batch"), (2, "publish_batch")):
        job = make_job()
        previous_version = job.versions.current().number
        setattr(job, method_name, crash_after(getattr(job, method_name)))
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up(inbox.deliver(rows[batch_index::4]).stream)
        assert (job.versions.current().number == previous_version) == (
            method_name == "write_batch"
        )
        make_job().catch_up(inbox.stream)
    return make_job().catch_up(inbox.deliver(rows[3::4]).stream)


@pytest.mark.parametrize(
    ("make_job", "feed", "columns"),
    [
        (queue, link_feed, schema.SEARCH_LINKS),
        (SearchActivity, link_feed, schema.SEARCH_LINKS),
        (ListingSessions, link_feed, schema.SEARCH_LINKS),
        (RecordIngestion, record_feed, schema.SCRAPED_OFFERS),
        (SegmentPrices, record_feed, schema.SCRAPED_OFFERS),
        (alerts, record_feed, schema.SCRAPED_OFFERS),
        (OfferDetails, page_feed, schema.FETCHES),
    ],
)
def test_result_is_independent_of_crashes_and_batching(
    spark, tmp_path, monkeypatch, make_job, feed, columns
):
    monkeypatch.setattr(versions, "MERGE_AFTER", 2)
    single_batch_inbox = Inbox(spark, tmp_path / "whole", columns).deliver(feed())
    expected = collect_rows(
        make_job(spark, f"{tmp_path}/calm").catch_up(single_batch_inbox.stream)
    )
    inbox = Inbox(spark, tmp_path / "parts", columns)
    result_df = run_with_crashes(
        lambda: make_job(spark, f"{tmp_path}/rough"), inbox, feed()
    )
    assert len(expected) > 3
    assert_rows_equal(
        result_df.select("url") if make_job is queue else result_df, expected
    )


class TestStoreReconciler:
    def test_result_is_independent_of_crashes_and_link_order(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versions, "MERGE_AFTER", 3)
        offers, links, records = generate_overlapping_history(12)
        store = create_seeded_store(spark, tmp_path, offers)
        scraped_df = create_df(spark, records, schema.SCRAPED_OFFERS)
        inbox = Inbox(spark, tmp_path / "links", schema.SEARCH_LINKS)
        run_with_crashes(lambda: StoreReconciler(store, scraped_df), inbox, links)
        published_df = OfferStore(spark, store.versions.location).read()
        assert_rows_equal(
            published_df.drop("attributes"), replay_feed(offers, links, records)[0]
        )

    def test_late_pages_revert_deactivations(self, spark, tmp_path):
        store = create_seeded_store(
            spark, tmp_path, [make_offer(i, url) for i, url in enumerate("abc")]
        )
        job = StoreReconciler(store, create_df(spark, [], schema.SCRAPED_OFFERS))
        inbox = Inbox(spark, tmp_path / "links", schema.SEARCH_LINKS)
        for link in (
            make_search_link("s", 1, "a"),
            make_search_link("s", 1, "b"),
            make_search_link("s", 1, None, page_ok=False),
        ):
            job.catch_up(inbox.deliver([link]).stream)
        active_urls = [
            values(store.read(version).filter("is_active"), "url")
            for version in (1, 2, 3)
        ]
        assert active_urls == [["a"], ["a", "b"], ["a", "b", "c"]]
        assert store.read().filter("url = 'c'").first().last_seen == day(-1)

    def test_store_retains_rows_after_seed_file_is_deleted(self, spark, tmp_path):
        store = create_seeded_store(spark, tmp_path, [make_offer(1, "a")])
        inbox = Inbox(spark, tmp_path / "links", schema.SEARCH_LINKS).deliver(
            [make_search_link("s", 1, "a")]
        )
        StoreReconciler(store, create_df(spark, [], schema.SCRAPED_OFFERS)).catch_up(
            inbox.stream
        )
        (tmp_path / "seed.parquet").unlink()
        assert values(OfferStore(spark, store.versions.location).read(), "row_id") == [
            1
        ]

    def test_preserves_cleanup_between_batches(self, spark, tmp_path):
        store = create_seeded_store(
            spark, tmp_path, [make_offer(1, "a"), make_offer(2, "a")]
        )
        records = [
            make_scraped_offer(1, "new", "s", 1, offer_to_attributes(make_car(0, 1)))
        ]
        job = StoreReconciler(store, create_df(spark, records, schema.SCRAPED_OFFERS))
        inbox = Inbox(spark, tmp_path / "links", schema.SEARCH_LINKS)
        assert (
            job.catch_up(
                inbox.deliver([make_search_link("s", 1, "new")] * 2).stream
            ).count()
            == 4
        )
        clean_store(store)
        result_df = job.catch_up(inbox.deliver([make_search_link("s", 2, "a")]).stream)
        assert values(result_df, "url", "is_active") == [("a", True), ("new", False)]


def test_running_query_processes_new_files(spark, tmp_path):
    job = queue(spark, f"{tmp_path}/out")
    inbox = Inbox(spark, tmp_path / "links", schema.SEARCH_LINKS)
    query = job.start(inbox.stream, every="1 second")
    try:
        for listed_urls, expected_urls in (("ab", ["b"]), ("bc", ["b", "c"])):
            inbox.deliver([make_search_link("s", 1, url) for url in listed_urls])
            query.processAllAvailable()
            assert values(job.result(), "url") == expected_urls
    finally:
        query.stop()


def test_late_link_merges_two_sessions(spark, tmp_path):
    job = ListingSessions(spark, f"{tmp_path}/out")
    inbox = Inbox(spark, tmp_path / "links", schema.SEARCH_LINKS)
    assert (
        job.catch_up(
            inbox.deliver(
                [make_search_link("s", 0, "a"), make_search_link("s", 30, "a")]
            ).stream
        ).count()
        == 2
    )
    merged_df = job.catch_up(
        inbox.deliver([make_search_link("t", 15, "a", late_days=400)]).stream
    )
    assert values(merged_df, "first_listed", "last_listed", "links") == [
        (day(0), day(30), 3)
    ]


def test_newer_invalid_record_retracts_previous_price(spark, tmp_path):
    job = SegmentPrices(spark, f"{tmp_path}/out")
    inbox = Inbox(spark, tmp_path / "records", schema.SCRAPED_OFFERS)
    inbox.deliver(
        [
            make_scraped_offer(p, f"u{p}", "s", 1, offer_to_attributes(make_car(0, p)))
            for p in (10, 20, 30, 40)
        ]
    )
    job.catch_up(inbox.stream)
    newer, older = (
        make_scraped_offer(p + 1, f"u{p}", "s", d, offer_to_attributes(make_car(0, 0)))
        for p, d in ((10, 2), (40, 0))
    )
    (segment,) = job.catch_up(inbox.deliver([newer, older]).stream).collect()
    assert tuple(segment) == ("Alfa_One", 3, 30, 20, 40)
    assert count_rows_written(job.versions.current()) == {
        "newest": 2,
        "price_counts": 1,
        "segments": 1,
    }


def test_alerts_reuse_model_after_restart(spark, tmp_path):
    initial_job = alerts(spark, str(tmp_path))
    restarted_job = DealAlerts(
        spark, str(tmp_path), lambda: pytest.fail("the model was refitted")
    )
    assert restarted_job.model.fit == initial_job.model.fit


def test_quarantines_rejected_records_and_failed_fetches(spark, tmp_path):
    ingestion_job = RecordIngestion(spark, f"{tmp_path}/a")
    details_job = OfferDetails(spark, f"{tmp_path}/b")
    ingestion_job.catch_up(
        Inbox(spark, tmp_path / "c", schema.SCRAPED_OFFERS)
        .deliver(record_feed())
        .stream
    )
    assert set(values(ingestion_job.table("accepted"), "status")) == {"ok"}
    assert set(values(ingestion_job.table("quarantine"), "status")) == {
        "failed",
        "no_url",
    }
    details_job.catch_up(
        Inbox(spark, tmp_path / "d", schema.FETCHES).deliver(page_feed()).stream
    )
    assert details_job.table("bad_fetches").count() == sum(
        fetch["http_status"] != 200 for fetch in page_feed()
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_streams_all_rows_in_multiple_batches(spark, tmp_path, files):
    links_df = create_df(spark, link_feed(), schema.SEARCH_LINKS)
    links_df.repartition(files).write.parquet(f"{tmp_path}/in")
    job = SearchActivity(spark, f"{tmp_path}/out")
    weekly_activity_df = job.catch_up(
        replay_table(spark, f"{tmp_path}/in", schema.SEARCH_LINKS)
    )
    assert sum(values(weekly_activity_df, "links")) == sum(
        row["url"] is not None for row in link_feed()
    )
    assert job.versions.current().number == 3
