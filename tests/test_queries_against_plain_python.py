"""Check queries that cannot be expressed in SQL against plain Python reference implementations."""

import sys
from bisect import bisect_right
from datetime import datetime, timedelta

import numpy as np
import pytest

from forecourt.queries import history, models, pages, prices, store, streams, updates
from forecourt.queries.catalog import all_queries
from forecourt.schema import SOURCE_LABELS
from tests.plain import pages as plain_pages
from tests.plain import prices as plain
from tests.plain import sheets as plain_sheets
from tests.plain import store as plain_store
from tests.plain.prices import column, group_by_keys
from tests.support import assert_rows_equal, collect_rows, table, with_schema_check


@pytest.fixture(autouse=True)
def checked_columns(monkeypatch):
    for name, query in all_queries().items():
        monkeypatch.setattr(
            sys.modules[query.__module__], name, with_schema_check(query)
        )


@pytest.fixture(scope="module")
def market(data_dir):
    return plain.Market(plain.filter_active_offers(table(data_dir, "offers")))


@pytest.fixture(scope="module")
def model(market):
    return plain.Model(market.training)


@pytest.fixture(scope="module")
def rated(market, model):
    def sort_key(row):
        return (
            -round(row["value_score"], 9),
            row["url"] is None,
            row["url"],
            row["row_id"],
        )

    return sorted(model.rate(market.training), key=sort_key)


@pytest.fixture(scope="module")
def replayed(data_dir):
    tables = [
        table(data_dir, name) for name in ("offers", "search_links", "scraped_offers")
    ]
    return plain_store.replay_feed(*tables)


@pytest.fixture(scope="module")
def crawls(data_dir):
    return plain_pages.build_crawls(data_dir)


@pytest.fixture(scope="module")
def updated(data_dir):
    return plain_pages.update(data_dir)


class TestFeed:

    def test_reconcile_stats(self, spark, data_dir, replayed):
        assert_rows_equal(updates.reconcile_stats(spark, data_dir), replayed[1])

    def test_fetch_queue(self, spark, data_dir):
        stored_urls = {row["url"] for row in table(data_dir, "offers")} | {None}
        links = group_by_keys(
            table(data_dir, "search_links"), "url", "search_url", "run_ts"
        )
        queue = streams.stream_new_links(spark, data_dir).collect()
        assert sorted(row.url for row in queue) == sorted(
            {key[0] for key in links} - stored_urls
        )
        assert all(tuple(row) in links for row in queue)

    def test_approx_distinct_urls(self, spark, data_dir):
        links = [
            row
            | {
                "search_url": search_url,
                "week": (ts := row["run_ts"]).date() - timedelta(ts.weekday()),
            }
            for row in table(data_dir, "search_links")
            for search_url in (row["search_url"], None)
            if row["url"] is not None
        ]
        links_by_search = group_by_keys(links, "search_url")
        estimates = history.approx_distinct_urls(spark, data_dir).collect()
        assert len(estimates) == len(group_by_keys(links, "search_url", "week"))
        for (
            search_url,
            week,
            link_count,
            weekly_estimate,
            cumulative_estimate,
        ) in estimates:
            weekly_urls = [
                row["url"] for row in links_by_search[search_url] if row["week"] == week
            ]
            cumulative_urls = {
                row["url"] for row in links_by_search[search_url] if row["week"] <= week
            }
            assert link_count == len(weekly_urls)
            assert (weekly_estimate, cumulative_estimate) == pytest.approx(
                (len(set(weekly_urls)), len(cumulative_urls)), rel=0.03
            )


class TestSheets:
    def test_load_offer_sheets(self, spark, data_dir):
        expected = plain_sheets.offers(table(data_dir, "offer_sheets"))
        assert_rows_equal(store.load_offer_sheets(spark, data_dir), expected)

    def test_merge_offer_sheets(self, spark, data_dir):
        stored_offers = [
            row | {"sheet_id": None, "record_no": None}
            for row in table(data_dir, "offers")
        ]
        all_offers = stored_offers + plain_sheets.offers(
            table(data_dir, "offer_sheets")
        )
        assert_rows_equal(
            store.merge_offer_sheets(spark, data_dir),
            plain_store.deduplicate_offers(all_offers),
        )


class TestOfferPages:
    @pytest.fixture
    def fetches(self, data_dir):
        return plain_pages.filter_successful_fetches(table(data_dir, "offer_pages"))

    def test_stream_extracts_latest_offer_details(self, spark, data_dir, fetches):
        expected = [
            f | plain_pages.parse_offer_record(f["html"])
            for f in plain_pages.latest(fetches).values()
        ]
        assert_rows_equal(streams.stream_extract_offers(spark, data_dir), expected)

    def test_fetch_audit(self, spark, data_dir):
        known_urls = {row["url"] for row in table(data_dir, "offers")}
        audited_fetches = []
        for table_name in ("result_pages", "offer_pages"):
            last_fetch_succeeded = {}
            fetch_log = table(data_dir, table_name)
            for fetch in sorted(
                fetch_log, key=lambda f: (f["fetched_at"], f["fetch_id"])
            ):
                url, ts = fetch["url"], fetch["fetched_at"]
                is_successful = bool(plain_pages.filter_successful_fetches([fetch]))
                is_redundant = table_name == "offer_pages" and url in known_urls
                audited_fetches.append(
                    (
                        ts,
                        is_successful,
                        not last_fetch_succeeded.get(url, True),
                        is_redundant,
                    )
                )
                last_fetch_succeeded[url] = is_successful
                known_urls.update(
                    [url] * (is_successful and table_name == "offer_pages")
                )
        timestamps = sorted(ts for ts, *_ in audited_fetches)
        metrics_by_hour = {}
        for ts, *flags in audited_fetches:
            burst_size = bisect_right(timestamps, ts) - bisect_right(
                timestamps, ts - timedelta(seconds=2)
            )
            hour = ts.replace(minute=0, second=0, microsecond=0)
            metrics_by_hour.setdefault(hour, []).append(
                [1, *flags, burst_size, burst_size > 4]
            )
        assert sorted(
            map(tuple, pages.audit_fetches(spark, data_dir).collect())
        ) == sorted(
            (
                hour,
                *np.sum(rows, axis=0)[:4],
                np.max(rows, axis=0)[4],
                np.sum(rows, axis=0)[5],
            )
            for hour, rows in metrics_by_hour.items()
        )


class TestRatings:
    def test_ratings_are_sorted_by_score_descending(self, spark, data_dir, rated):
        result_df = models.rate_offers(spark, data_dir)
        assert_rows_equal(result_df, rated, tolerance=1e-7)
        scores = [row.value_score for row in result_df.collect()]
        assert scores == sorted(scores, reverse=True)

    def test_metrics(self, spark, data_dir, market):
        assert_rows_equal(models.fit_price_model(spark, data_dir), [market.metrics()])

    def test_export(self, spark, data_dir, rated):
        decimal_places = {"value_score": 1, "price_ratio": 3, "predicted_ratio": 3}
        integer_columns = (
            "price",
            "predicted_price",
            "savings_pln",
            "mileage_per_year",
        )
        result_df = models.price_deals(spark, data_dir)
        assert_rows_equal(result_df.drop(*decimal_places, *integer_columns), rated)
        for actual, expected in zip(collect_rows(result_df), rated, strict=True):
            expected = expected | {
                "savings_pln": expected["predicted_price"] - expected["price"]
            }
            for name, places in (
                decimal_places | dict.fromkeys(integer_columns, 0)
            ).items():
                assert actual[name] in {
                    round(expected[name] + epsilon, places) for epsilon in (-1e-7, 1e-7)
                }

    def test_rate_new_offers(self, spark, data_dir, model):
        batch_market = plain.Market(
            plain.from_records(table(data_dir, "scraped_offers"))
        )
        assert_rows_equal(
            models.rate_new_offers(spark, data_dir),
            model.rate(batch_market.targets),
            1e-7,
        )

    def test_top_deals(self, spark, data_dir, rated):
        expected = []
        for rank, row in enumerate(rated[:15], 1):
            label = f"{row['brand']} {row['model']}"
            display_fields = {
                "car_label": label if len(label) <= 20 else f"{label:.17}...",
                "price_text": f"{round(row['price']):,}",
                "expected_text": f"{round(row['predicted_price']):,}",
                "score_text": f"{row['value_score'] / 100:+.1%}",
            }
            expected.append(
                row | display_fields | {"deal_rank": rank, "year": int(row["year"])}
            )
        assert_rows_equal(models.top_deals(spark, data_dir), expected)
        assert_rows_equal(models.best_deal(spark, data_dir), expected[:1])

    def test_best_deal_per_search(self, spark, data_dir, rated):
        search_groups = [
            rows
            for search_url, rows in group_by_keys(rated, "search_url").items()
            if search_url is not None
        ]
        expected = [rows[0] | {"rated_offers": len(rows)} for rows in search_groups]
        assert_rows_equal(
            models.best_deal_per_search(spark, data_dir), expected, tolerance=1e-7
        )

    def test_deal_distribution(self, spark, data_dir, rated):
        assert_rows_equal(
            models.deal_distribution(spark, data_dir), self._shares(rated)
        )

    def test_deal_remark_agreement(self, spark, data_dir, rated):
        remark_groups = [
            rows
            for remark, rows in group_by_keys(rated, "price_details").items()
            if remark is not None
        ]
        expected = [share for rows in remark_groups for share in self._shares(rows)]
        assert_rows_equal(models.deal_remark_agreement(spark, data_dir), expected)

    def test_deal_outcomes(self, spark, data_dir, rated):
        lifetimes_by_url = {
            row["url"]: row
            for row in collect_rows(history.listing_lifetimes(spark, data_dir))
        }
        joined_rows = [
            row | lifetimes_by_url[row["url"]]
            for row in rated
            if row["url"] in lifetimes_by_url
        ]
        expected = []
        for rows in group_by_keys(joined_rows, "deal_category").values():
            days_listed = [row["days_listed"] for row in rows if row["gone_at"]]
            counts = {
                "offer_count": len(rows),
                "gone": len(days_listed),
                "gone_share": len(days_listed) / len(rows),
            }
            expected.append(
                rows[0]
                | counts
                | {"mean_days": np.mean(days_listed) if days_listed else None}
            )
        assert_rows_equal(models.deal_outcomes(spark, data_dir), expected)

    def test_explain_deal_scores(self, spark, data_dir, model, rated):
        feature_groups = {
            "wear": ["mileage", "age", "mileage_per_year"],
            "engine": ["engine_capacity", "power"],
        }
        feature_groups |= {name: [name] for name in plain.CATEGORICAL_FEATURES}
        effects = model.scores(rated) * model.weights
        group_effects = {
            f"{g}_effect": effects @ np.isin(model.names, names)
            for g, names in feature_groups.items()
        }
        expected = [
            row
            | {"base_ratio": model.base}
            | {name: group_effects[name][i] for name in group_effects}
            for i, row in enumerate(rated)
        ]
        assert_rows_equal(models.explain_deal_scores(spark, data_dir), expected)

    def test_refresh_and_rate(self, spark, data_dir, replayed):
        rows = plain.rate_stored_offers(plain_store.deduplicate_offers(replayed[0]))
        expected = [row | {"is_new": row["row_id"] is None} for row in rows]
        assert_rows_equal(
            models.refresh_and_rate(spark, data_dir), expected, tolerance=1e-7
        )

    def test_new_deals_from_pages(self, spark, data_dir, updated):
        rows = plain.rate_stored_offers(plain_store.deduplicate_offers(updated[0]))
        expected = [
            row for row in rows if row["row_id"] is None and row["value_score"] >= 8
        ]
        assert_rows_equal(
            models.new_deals_from_pages(spark, data_dir), expected, tolerance=1e-7
        )

    def test_stream_deal_alerts(self, spark, data_dir, market, model):
        records = market.price(plain.from_records(table(data_dir, "scraped_offers")))
        expected = [
            row
            for row in model.rate(plain.filter_with_price_ratio(records))
            if row["value_score"] >= 8
        ]
        assert_rows_equal(
            streams.stream_deal_alerts(spark, data_dir), expected, tolerance=1e-7
        )

    @staticmethod
    def _shares(rated_rows):
        return [
            rows[0]
            | {"offer_count": len(rows), "share_pct": 100 * len(rows) / len(rated_rows)}
            for rows in group_by_keys(rated_rows, "deal_category").values()
        ]


class TestModelVariants:
    def test_one_model_per_brand(self, spark, data_dir):
        offers_by_brand = group_by_keys(
            plain.valid(plain.filter_active_offers(table(data_dir, "offers"))), "brand"
        )
        markets = {
            brand: plain.Market(rows)
            for brand, rows in offers_by_brand.items()
            if brand is not None
        }
        expected = [
            m.metrics() | {"brand": b}
            for b, m in markets.items()
            if len(m.training) >= 30
        ]
        assert_rows_equal(
            models.price_models_per_brand(spark, data_dir), expected, tolerance=1e-7
        )

    def test_backtest(self, spark, data_dir):
        dated_offers = [
            row
            for row in plain.filter_active_offers(table(data_dir, "offers"))
            if row["first_seen"]
        ]
        train_market = plain.Market(
            [row for row in dated_offers if row["first_seen"] < datetime(2025, 7, 1)]
        )
        test_rows = train_market.price(
            [row for row in dated_offers if row["first_seen"] >= datetime(2025, 7, 1)]
        )
        test_rows = [
            row | {"month": row["first_seen"].date().replace(day=1)}
            for row in test_rows
        ]
        expected = []
        for month, rows in group_by_keys(
            plain.filter_with_price_ratio(test_rows), "month"
        ).items():
            ratios = column(rows, "price_ratio")
            errors = plain.Model(train_market.training).predict(rows) - ratios
            expected.append(
                {"month_start": month, "test_rows": len(rows), "bias": errors.mean()}
                | plain.compute_error_metrics(errors)
                | {"baseline_rmse": plain.compute_error_metrics(1 - ratios)["rmse"]}
            )
        assert_rows_equal(models.price_model_backtest(spark, data_dir), expected)

    def test_cross_validation(self, spark, data_dir, market):
        expected = []
        for penalty in (0.0001, 0.001, 0.01, 0.1, 1.0):
            errors = []
            for fold in range(5):
                test_rows = [
                    row for row in market.training if row["row_id"] % 5 == fold
                ]
                train_rows = [
                    row for row in market.training if row["row_id"] % 5 != fold
                ]
                predictions = plain.Model(train_rows, penalty).predict(test_rows)
                errors.extend(predictions - column(test_rows, "price_ratio"))
            metrics = plain.compute_error_metrics(np.array(errors))
            expected.append({"penalty": penalty, "test_rows": len(errors)} | metrics)
        assert_rows_equal(models.tune_price_model(spark, data_dir), expected)

    def test_nonlinear_model_outperforms_linear_on_holdout(self, spark, data_root):
        data_dir = str(data_root / "sf0.1")
        rows = plain.Market(
            plain.filter_active_offers(table(data_dir, "offers"))
        ).training
        test_rows = [row for row in rows if row["row_id"] % 5 == 0]
        linear_predictions = plain.Model(
            [row for row in rows if row["row_id"] % 5]
        ).predict(test_rows)
        result_df = models.nonlinear_price_model(spark, data_dir)
        assert_rows_equal(result_df.drop("predicted_ratio"), test_rows)
        nonlinear_mae = np.mean(
            [abs(r.predicted_ratio - r.price_ratio) for r in result_df.collect()]
        )
        assert (
            nonlinear_mae
            < 0.9 * np.abs(linear_predictions - column(test_rows, "price_ratio")).mean()
        )

    def test_robust_fit_minimizes_huber_loss(self, spark, data_dir, market, model):
        def compute_huber_loss(errors):
            abs_errors = np.abs(errors)
            return np.where(
                abs_errors <= 0.15, abs_errors**2 / 2, 0.15 * (abs_errors - 0.075)
            ).sum()

        ratios = column(market.training, "price_ratio")
        design_matrix = np.column_stack(
            [np.ones(len(ratios)), model.scores(market.training)]
        )
        pseudoinverse = np.linalg.pinv(design_matrix, 1e-9)
        expected = model.predict(market.training)
        for _ in range(500):
            expected -= design_matrix @ (
                pseudoinverse @ np.clip(expected - ratios, -0.15, 0.15)
            )
        rows_by_id = {
            row["row_id"]: row
            for row in collect_rows(models.robust_price_model(spark, data_dir))
        }
        actual = column(
            [rows_by_id[row["row_id"]] for row in market.training], "predicted_ratio"
        )
        assert design_matrix @ (pseudoinverse @ actual) == pytest.approx(
            actual, abs=1e-9
        )
        assert compute_huber_loss(actual - ratios) <= 1.0002 * compute_huber_loss(
            expected - ratios
        )


class TestPriceStatistics:
    @pytest.fixture
    def valid(self, data_dir):
        return plain.valid(plain.filter_active_offers(table(data_dir, "offers")))

    def test_iterative_outlier_trimming(self, spark, data_dir, valid):
        assert_rows_equal(
            prices.segment_outlier_trim(spark, data_dir), plain.trim_segments(valid)
        )

    def test_approx_iqr_bounds(self, spark, data_dir, valid):
        asking_prices = column(valid, "price")
        count, q1, q3, lower, upper, inlier_count = prices.approx_iqr_bounds(
            spark, data_dir
        ).first()
        assert self._is_near(q1, asking_prices, 0.25, 0.001) and self._is_near(
            q3, asking_prices, 0.75, 0.001
        )
        assert (count, lower, upper) == (
            len(asking_prices),
            max(0, q1 - (q3 - q1)),
            q3 + (q3 - q1),
        )
        assert (
            inlier_count == ((asking_prices >= lower) & (asking_prices <= upper)).sum()
        )

    def test_approx_price_guide(self, spark, data_dir, valid):
        offers = [
            row | {"year": int(row["year"])}
            for row in valid
            if row["brand_model"] is not None
        ]
        groups = {
            k: rows
            for k, rows in group_by_keys(offers, "brand_model", "year").items()
            if len(rows) > 2
        }
        guide = prices.approx_price_guide(spark, data_dir).collect()
        assert {row[:2]: row.offer_count for row in guide} == {
            k: len(v) for k, v in groups.items()
        }
        for row in guide:
            asking_prices = column(groups[row[:2]], "price")
            assert all(
                self._is_near(row[f"p{p}"], asking_prices, p / 100, 0.01)
                for p in (10, 50, 90)
            )

    def test_comparable_offers_are_exact_nearest_neighbours(
        self, spark, data_dir, market
    ):
        features = np.column_stack(
            [column(market.training, c) for c in ("age", "mileage", "power")]
        )
        row_vector_pairs = zip(
            market.training, features / features.std(axis=0), strict=True
        )
        rows_with_vectors = [
            row | {"point": vector} for row, vector in row_vector_pairs
        ]
        neighbours_by_id = group_by_keys(
            collect_rows(prices.comparable_offers(spark, data_dir)), "row_id"
        )
        for rows in group_by_keys(rows_with_vectors, "brand_model").values():
            vectors = np.array([r["point"] for r in rows])
            urls = np.array([r["url"] for r in rows])
            index_by_id = {row["row_id"]: i for i, row in enumerate(rows)}
            for i, row in enumerate(rows):
                distances = np.linalg.norm(vectors - row["point"], axis=1)
                distances[i if row["url"] is None else urls == row["url"]] = np.inf
                expected_distances = [d for d in np.sort(distances)[:5] if d < np.inf]
                neighbours = sorted(
                    neighbours_by_id[row["row_id"]],
                    key=lambda neighbour: neighbour["neighbour_rank"],
                )
                neighbour_indices = [
                    index_by_id[neighbour["other_row_id"]] for neighbour in neighbours
                ]
                assert (
                    len(set(neighbour_indices))
                    == len(neighbour_indices)
                    == len(expected_distances)
                )
                assert np.allclose(
                    [column(neighbours, "distance"), distances[neighbour_indices]],
                    expected_distances,
                )
                neighbour_prices = [
                    neighbour["other_price"] for neighbour in neighbours
                ]
                assert neighbour_prices == [rows[j]["price"] for j in neighbour_indices]

    def test_stream_segment_prices(self, spark, data_dir):
        records = plain.from_records(table(data_dir, "scraped_offers"))
        latest_by_url = {
            r["url"]: r
            for r in sorted(records, key=lambda r: (r["run_ts"], r["scrape_id"]))
        }
        expected = [
            {
                "brand_model": segment,
                "offer_count": len(asking_prices),
                "mean_price": asking_prices.mean(),
            }
            | {"min_price": asking_prices.min(), "max_price": asking_prices.max()}
            for segment, rows in group_by_keys(
                plain.valid(latest_by_url.values()), "brand_model"
            ).items()
            if segment is not None and len(asking_prices := column(rows, "price")) >= 3
        ]
        assert_rows_equal(streams.stream_segment_prices(spark, data_dir), expected)

    @staticmethod
    def _is_near(estimate, asking_prices, probability, relative_error):
        count = len(asking_prices)
        ranks = (
            np.floor((probability - relative_error) * count),
            np.ceil((probability + relative_error) * count) + 1,
        )
        lower, upper = np.sort(asking_prices)[
            np.clip(ranks, 1, len(asking_prices)).astype(int) - 1
        ]
        return lower <= estimate <= upper
