"""Tests for listing intervals, lifetimes, search overlap and reposts. VINs and plates are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from forecourt import schema
from forecourt.operators import history, reposts
from forecourt.operators.lookalikes import RepostRules, find_unmarked_reposts
from forecourt.operators.overlap import search_overlap
from forecourt.operators.snapshots import Snapshots
from forecourt.queries.history import match_unmarked_reposts
from tests.plain.prices import group_by_keys
from tests.support import (
    make_car,
    day,
    create_df,
    make_search_link,
    make_offer,
    make_attributes,
    collect_rows,
    values,
    write_dataset,
)


def create_links_df(spark, links):
    return create_df(spark, links, schema.SEARCH_LINKS)


def test_only_complete_run_closes_listing_interval(spark):
    links = [
        *(make_search_link("s", run_day, "a") for run_day in (1, 3, 3, 6)),
        make_search_link("s", 2, None, page_ok=False),
        make_search_link("s", 4, None),
        make_search_link("s", 5, "b"),
        make_search_link("s", 7, None, page_ok=False),
    ]
    snapshots = Snapshots.from_feed(create_links_df(spark, links))
    intervals_df = history.status_history(snapshots)
    assert values(
        intervals_df, "url", "spell_no", "listed_from", "last_listed", "runs", "gone_at"
    ) == [
        ("a", 1, day(1), day(3), 2, day(4)),
        ("a", 2, day(6), day(6), 1, None),
        ("b", 1, day(5), day(5), 1, day(6)),
    ]
    lifetimes_df = history.lifetimes(snapshots)
    assert values(lifetimes_df, "url", "gone_at", "days_listed") == [
        ("a", None, 5),
        ("b", day(6), 1),
    ]


def test_gap_of_exactly_fifteen_days_continues_session(spark):
    links = [make_search_link("s", run_day, "a") for run_day in (0, 15, 15, 30.00001)]
    sessions_df = history.merge_sessions(
        history.links_as_sessions(create_links_df(spark, links))
    )
    assert values(sessions_df, "links", "first_listed") == [
        (1, day(30.00001)),
        (3, day(0)),
    ]


@pytest.mark.parametrize("searches_per_block", [1, 4, 128])
def test_search_overlap_is_exact_for_any_block_size(spark, searches_per_block):
    rng = random.Random(7)
    url_sets = {
        f"s{i}": {*rng.sample("abcdefghijklmnop", 3), f"hot{i % 2}"} for i in range(24)
    }
    links = [
        make_search_link(s, run, url)
        for s in url_sets
        for url in [*url_sets[s], None]
        for run in (1, 2)
    ]
    overlap_df = search_overlap(create_links_df(spark, links), searches_per_block)
    assert {
        row[:2]: (row.shared_urls, row.jaccard) for row in overlap_df.collect()
    } == {
        (a, b): (
            len(url_sets[a] & url_sets[b]),
            len(url_sets[a] & url_sets[b]) / len(url_sets[a] | url_sets[b]),
        )
        for a, b in combinations(sorted(url_sets), 2)
        if url_sets[a] & url_sets[b]
    }


class TestMarkedReposts:
    ROWS = [
        make_car(
            1,
            100,
            url="d",
            first_seen=day(0),
            attributes=make_attributes(("VIN", " test1 ")),
        ),
        make_car(
            2,
            0,
            url="b",
            first_seen=day(1),
            attributes=make_attributes(("VIN", "TEST1"), ("VIN", "TEST2")),
        ),
        make_car(
            3,
            90,
            url="c",
            first_seen=day(3.5),
            attributes=make_attributes(("Numer rejestracyjny", "P1")),
        ),
        make_car(
            4,
            70,
            url="c",
            is_active=False,
            attributes=make_attributes(("VIN", "TEST2")),
        ),
        make_car(
            5,
            45,
            url="e",
            first_seen=day(3.5),
            attributes=make_attributes(("Numer rejestracyjny", "p1")),
        ),
        make_offer(
            6,
            "other label",
            attributes=make_attributes(("VIN", "P1"), ("VIN", "brak"), ("VIN", "ż3")),
        ),
        make_offer(
            7,
            "placeholder",
            attributes=make_attributes(
                ("VIN", "brak"), ("vin", "TEST1"), ("VIN", "Ż3")
            ),
        ),
        make_offer(
            8, None, attributes=make_attributes(("VIN", "P1"), ("VIN", "TEST1"))
        ),
    ]

    @pytest.mark.parametrize("remainder_edges", [0, 100])
    def test_groups_urls_transitively_by_vehicle_id(self, spark, remainder_edges):
        groups_df = reposts.group_reposts(create_df(spark, self.ROWS), remainder_edges)
        assert values(groups_df, "url", "car_url", "url_count", "car_first_seen") == [
            *[(url, "b", 4, day(-9)) for url in "bcde"],
            *[(url, url, 1, day(-9)) for url in ("other label", "placeholder")],
        ]

    def test_price_changes_skip_unpriced_urls(self, spark, many_partitions):
        changes_df = reposts.compute_repost_price_changes(create_df(spark, self.ROWS))
        assert values(
            changes_df, "url", "previous_url", "price_factor", "days_between"
        ) == [
            ("c", "d", 0.9, 3),
            ("e", "c", 0.5, 0),
        ]


class TestUnmarkedReposts:
    def test_matching_rules_accept_and_reject_candidates(self, spark):
        cases = {
            "plain repost": {},
            "details left out": {"fuel": None, "price_raw": "brak", "brand": " ALFA"},
            "town left out": {"location": schema.UNKNOWN_LOCATION, "model": "Rare"},
            "power left out": {"power_raw": None},
            "power and year left out": {"power_raw": None, "year_raw": None},
            "plate against number": {
                "attributes": make_attributes(("Numer rejestracyjny", "P1"))
            },
            "another number": {"attributes": make_attributes(("VIN", "TEST2"))},
            "the same number": {
                "attributes": make_attributes(("VIN", "TEST1 the same number"))
            },
            "driven far": {"mileage_raw": "99 000 km"},
            "much later": {"first_seen": day(300)},
            "at the same time": {"first_seen": day(-9)},
            "twice the price": {"price_raw": "200"},
            "other fuel": {"fuel": "Diesel"},
            "other engine": {"power_raw": "121 KM"},
        }
        rows = []
        for case_name, overrides in cases.items():
            original_fields = {
                "location": case_name,
                "attributes": make_attributes(("VIN", f"TEST1 {case_name}")),
            }
            rows.append(
                make_car(len(rows), 100, model=overrides.get("model", "One"))
                | original_fields
            )
            repost_fields = {
                "url": case_name,
                "first_seen": day(20),
                "mileage_raw": "91 200 km",
            }
            rows.append(
                make_car(len(rows), 95, location=case_name) | repost_fields | overrides
            )
        matches_df = find_unmarked_reposts(create_df(spark, rows))
        assert values(
            matches_df, "url", "previous_url", "days_between", "mileage_gain"
        ) == [
            ("another number", "u12", 29, 1200),
            ("details left out", "u2", 29, 1200),
            ("plain repost", "u0", 29, 1200),
            ("plate against number", "u10", 29, 1200),
            ("power left out", "u6", 29, 1200),
            ("town left out", "u4", 29, 1200),
        ]
        assert values(matches_df.filter("marks_differ"), "url") == ["another number"]

    def test_matches_repost_despite_intervening_offers(self, spark, tmp_path):
        intervening_overrides = [
            {"gearbox": "Automatyczna"},
            {"price_raw": "300"},
            {"body": "SUV"},
        ]
        rows = [
            make_car(0, 100),
            *(
                make_car(n, 100, first_seen=day(n)) | overrides
                for n, overrides in enumerate(intervening_overrides, 1)
            ),
            make_car(9, 95, first_seen=day(20)),
        ]
        matches_df = match_unmarked_reposts(spark, write_dataset(tmp_path, offers=rows))
        assert values(matches_df, "url", "previous_url") == [("u9", "u0")]

    def test_precision_and_recall_with_masked_vehicle_ids(self, spark, data_root):
        offers_df = spark.read.parquet(str(data_root / "sf0.1" / "offers.parquet"))
        vin_urls_df = (
            reposts.extract_vehicle_ids(offers_df)
            .filter("label = 'VIN'")
            .select("url")
            .distinct()
        )
        ground_truth = collect_rows(
            reposts.group_reposts(offers_df).join(vin_urls_df, "url")
        )
        car_by_url = {row["url"]: row["car_url"] for row in ground_truth}
        masked_df = offers_df.join(vin_urls_df, "url").withColumn(
            "attributes", lit(None).cast(schema.PAIRS)
        )
        matches = find_unmarked_reposts(masked_df).collect()
        true_positives = sum(
            car_by_url[row.url] == car_by_url[row.previous_url] for row in matches
        )
        repost_count = len(ground_truth) - len(group_by_keys(ground_truth, "car_url"))
        assert true_positives / len(matches) > 0.9
        assert true_positives / repost_count > 0.8

    def test_false_positives_are_rare(self, spark, data_root):
        """Mileage cannot drop by 10,000 km, so every match under that rule is a false positive."""
        offers_df = spark.read.parquet(str(data_root / "sf0.1" / "offers.parquet"))
        control_rules = RepostRules(least_mileage_gain=-12, most_mileage_gain=-9)
        assert (
            find_unmarked_reposts(offers_df, control_rules).count()
            < 0.05 * find_unmarked_reposts(offers_df).count()
        )
