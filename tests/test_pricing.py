"""Tests for the market, price models and pricing jobs on small synthetic stores."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from forecourt import schema
from forecourt.errors import NoUsableOffersError
from forecourt.plans import modelling, pricing
from forecourt.pricing import encoding
from forecourt.pricing.brands import BrandModels
from forecourt.pricing.curved import CurvedPriceModel
from forecourt.pricing.features import valid_offers
from forecourt.pricing.market import compute_pricing_funnel
from forecourt.pricing.model import PRICE_DESIGN, PriceModel, deal_category
from forecourt.pricing.regression import LeastSquares
from forecourt.pricing.robust import fit_huber
from forecourt.pricing.trimming import trim_segments
from forecourt.pricing.validation import backtest, cross_validate
from forecourt.sources.exports import CsvExport
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.store import OfferStore
from forecourt.sources.versions import VersionedFolder
from tests.plain import prices as plain
from tests.samples import build_market, generate_cars
from tests.support import (
    assert_rows_equal,
    make_car,
    create_df,
    create_seeded_store,
    values,
)

# The trailing fake phone number makes this parse as a 15-digit mileage.
MALFORMED_MILEAGE = "174 000 km, tel. 600 700 800"


@pytest.fixture(scope="module")
def cars():
    return [
        *generate_cars(300),
        make_car(300, 40_000, brand="Only untrained", gearbox="CVT"),
    ]


@pytest.fixture(scope="module")
def strangers():
    """Return offers with categorical levels, or combinations of levels, unseen in training."""
    overrides = [
        {"brand": "Unseen"},
        {"fuel": "Prąd"},
        {"gearbox": None},
        {"gearbox": "CVT"},
    ]
    return [row | overrides[i % 4] for i, row in enumerate(generate_cars(60, seed=6))]


class TestMarket:
    def test_funnel_counts_rows_by_first_failed_check(self, spark):
        rows = [
            *[make_car(i, price) for i, price in enumerate([100, 101, 102, 103])],
            make_car(4, 0, is_active=None),
            make_car(5, "brak", year_raw=None),
            make_car(6, 100, year_raw="1980", power_raw=""),
            make_car(7, 100, year_raw="2026"),
            make_car(8, 100, engine_capacity_raw="cm3"),
            make_car(9, 100, power_raw=None, currency="EUR"),
            make_car(10, 100, currency="pln"),
            make_car(11, 900),
            make_car(12, 101, model=None),
            make_car(13, 102, model="one", mileage_raw=None),
        ]
        assert dict(
            values(
                compute_pricing_funnel(create_df(spark, rows)), "outcome", "offer_count"
            )
        ) == {
            "rated": 4,
            "not_active": 1,
            "bad_price": 1,
            "bad_year": 2,
            "bad_engine": 1,
            "bad_power": 1,
            "other_currency": 1,
            "price_outlier": 1,
            "no_segment": 2,
        }

    def test_averages_round_half_to_even_and_zero_average_has_no_ratio(self, spark):
        prices = {"down": "2,5", "up": "3,5", "zero": "0,4"}
        market = build_market(
            spark,
            [make_car(0, price, model=name) for name, price in prices.items()] * 3,
        )
        assert values(market.segments, "avg_price") == [0, 2, 4]
        assert market.training.count() == 6

    def test_boundary_scores_map_to_better_category(self, spark):
        scores = [15, 14.99, 8, -5, -15, -15.01, None]
        categories_df = spark.range(1).select(
            *[deal_category(lit(s).cast("double")) for s in scores]
        )
        assert list(categories_df.first()) == [
            *(
                "Excellent Deal",
                "Good Deal",
                "Good Deal",
                "Fair Price",
                "Slightly Overpriced",
            ),
            *("Overpriced", "Overpriced"),
        ]

    @pytest.mark.parametrize("max_prices_per_task", [0, 10, 1000])
    def test_single_task_and_distributed_trimming_match_reference(
        self, spark, max_prices_per_task
    ):
        prices = {
            "tail": [round(100 * 1.15**i) for i in range(22)],
            "two": [1, 99],
            "flat": [5] * 4,
        }
        rows = [
            make_car(0, price, model=name)
            for name in prices
            for price in [*prices[name], 120]
        ]
        trimmed_df = trim_segments(
            valid_offers(create_df(spark, rows)), max_prices_per_task
        )
        assert_rows_equal(trimmed_df, plain.trim_segments(plain.valid(rows)))


class TestRegression:
    @pytest.mark.parametrize("penalty", [0.0, 0.1])
    def test_fit_matches_minimum_norm_solution(self, spark, cars, strangers, penalty):
        expected_market = plain.Market(cars)
        train_rows = [row for row in expected_market.training if row["row_id"] % 2]
        expected = plain.Model(train_rows, penalty).predict(plain.valid(strangers))
        targets_df = build_market(spark, cars).targets.withColumn(
            "fold", col("row_id") % 2
        )
        solver = LeastSquares(targets_df, PRICE_DESIGN, fold="fold")
        fit = solver.solve(penalty, leave_out=0)
        predictions_df = PRICE_DESIGN.predict(
            valid_offers(create_df(spark, strangers)), fit, "ratio"
        )
        assert [row.ratio for row in predictions_df.collect()] == pytest.approx(
            expected, abs=1e-6
        )

    def test_ratings_are_numerically_stable_with_mileage_outlier(
        self, spark, many_partitions, cars, strangers
    ):
        dirty_rows = [cars[0] | {"mileage_raw": MALFORMED_MILEAGE}, *cars[1:]]
        market = build_market(spark, dirty_rows)
        train_rows = plain.Market(dirty_rows).training
        assert max(row["mileage"] for row in train_rows) > 1e14
        model = PriceModel.train(market)
        reference_model = plain.Model(train_rows)
        expected = reference_model.rate(train_rows)
        for row in expected:
            row.update(
                actual_ratio=row["price_ratio"],
                ratio_difference=-row["value_score"] / 100,
            )
        columns = ("url", "predicted_ratio", "actual_ratio", "ratio_difference")
        assert_rows_equal(model.rate(market.training).select(*columns), expected, 1e-6)
        assert_rows_equal(
            model.explain(market.training).select(*columns[:2]), expected, 1e-6
        )

        # A direct SVD is itself inaccurate on unseen levels, since it mixes the near-singular numeric
        # direction with the one-hot columns' null space. Whitening the numeric columns prevents that.
        test_rows = plain.Market(strangers).targets
        train_features = reference_model.scores(train_rows)
        test_features = reference_model.scores(test_rows)
        whitening = np.linalg.inv(np.linalg.qr(train_features[:, :5], mode="r"))
        for matrix in (train_features, test_features):
            matrix[:, :5] = matrix[:, :5] @ whitening
        centered_target = plain.column(train_rows, "price_ratio") - reference_model.base
        weights = np.linalg.lstsq(train_features, centered_target, 1e-9)[0]
        rated_df = pricing.rate_batch(
            model, create_df(spark, strangers), ["row_id"]
        ).orderBy("row_id")
        actual = [row.predicted_ratio for row in rated_df.collect()]
        assert actual == pytest.approx(
            reference_model.base + test_features @ weights, abs=1e-6
        )

    def test_fit_is_accurate_with_high_cardinality_feature(self, spark):
        """Compare with a reference that demeans by level, as a dense fit would be too slow."""
        rows = [
            row | {"body": f"b{row['row_id'] % 3500}"} for row in generate_cars(9000)
        ]
        rows[0]["mileage_raw"] = MALFORMED_MILEAGE
        train_rows = plain.Market(rows).training
        other_features = plain.Model([row | {"body": ""} for row in train_rows]).scores(
            train_rows
        )
        matrix = np.column_stack(
            [other_features, plain.column(train_rows, "price_ratio")]
        )
        _, level_ids = np.unique(
            [row["body"] for row in train_rows], return_inverse=True
        )
        level_means = np.column_stack(
            [np.bincount(level_ids, c) / np.bincount(level_ids) for c in matrix.T]
        )
        demeaned = matrix - level_means[level_ids]
        residuals = (
            demeaned[:, -1]
            - demeaned[:, :-1]
            @ np.linalg.lstsq(demeaned[:, :-1], demeaned[:, -1], 1e-11)[0]
        )

        market = build_market(spark, rows)
        model = PriceModel.train(market)
        assert model.fit.feature_count > 3000
        actual = (
            model.rate(market.training)
            .orderBy("row_id")
            .select("predicted_ratio")
            .collect()
        )
        assert [row[0] for row in actual] == pytest.approx(
            matrix[:, -1] - residuals, abs=1e-6
        )

    @pytest.mark.parametrize("count", [3, 5, 9])
    def test_fewer_rows_than_features(self, spark, strangers, count):
        rows = [row | {"brand": "Alfa", "model": "One"} for row in generate_cars(count)]
        expected = plain.Model(plain.Market(rows).training).rate(
            plain.Market(strangers).targets
        )
        rated_df = pricing.rate_batch(
            PriceModel.train(build_market(spark, rows)),
            create_df(spark, strangers),
            ["url"],
        )
        assert_rows_equal(
            rated_df.select("url", "predicted_ratio", "deal_category"), expected, 1e-6
        )

    def test_r2_is_null_for_identical_offers(self, spark, tmp_path):
        market = build_market(
            spark, [make_car(i, "100,3", mileage_raw="100") for i in range(7)]
        )
        metrics = modelling.train_model(market, str(tmp_path)).rows.first()
        assert (metrics.n_samples, metrics.n_features, metrics.r2) == (7, 9, None)
        assert metrics.rmse == pytest.approx(0)

    def test_cross_validation_skips_fold_containing_all_rows(self, spark):
        metrics_df = cross_validate(
            build_market(spark, [make_car(5 * i, 100 + i) for i in range(4)]).training
        )
        assert values(metrics_df, "test_rows", "rmse") == [(0, None)] * 5

    def test_huber_fit_is_robust_to_placeholder_prices(self, spark, cars):
        train_df = build_market(spark, cars).training
        is_corrupted = col("row_id") % 8 == 0
        corrupted_df = train_df.withColumn(
            "price_ratio", when(is_corrupted, 0).otherwise(col("price_ratio"))
        )

        def compute_abs_bias(fit):
            bias_df = PRICE_DESIGN.predict(train_df, fit, "p").select(
                avg(expr("p - price_ratio"))
            )
            return abs(bias_df.first()[0])

        huber_result = fit_huber(corrupted_df)
        assert huber_result.converged
        assert (
            compute_abs_bias(huber_result.fit)
            < compute_abs_bias(LeastSquares(corrupted_df, PRICE_DESIGN).solve()) / 3
        )

    def test_backtest_is_empty_without_offers_before_cutoff(self, spark, cars):
        assert backtest(create_df(spark, cars), date(2020, 1, 1)).isEmpty()


class TestSavedModels:
    def test_price_model_save_load_round_trip(self, spark, tmp_path, cars, strangers):
        trained = PriceModel.train(build_market(spark, cars))
        trained.save(str(tmp_path))
        loaded = PriceModel.load(spark, str(tmp_path))
        assert (loaded.fit, loaded.bounds) == (trained.fit, trained.bounds)
        market = plain.Market(cars)
        assert loaded.fit.feature_count == market.metrics()["n_features"]
        expected = plain.Model(market.training).rate(
            plain.filter_with_price_ratio(market.price(strangers))
        )
        assert_rows_equal(
            loaded.rate_frozen(create_df(spark, strangers)).select(
                "url", "value_score"
            ),
            expected,
        )

    def test_unseen_levels_have_no_one_hot_index(self, spark, tmp_path, cars):
        modelling.fit_encoding(build_market(spark, cars).kept, str(tmp_path))
        levels_df = VersionedFolder(spark, tmp_path).current().read("levels")
        batch_df = create_df(
            spark,
            [make_car(1, 1, brand="Unseen", fuel=None, gearbox=None, body="null")],
        )
        row = encoding.encode_categories(batch_df, levels_df).first()
        slots = row.brand_slot, row.fuel_slot, row.gearbox_slot, row.body_slot
        assert slots == (None, 9, None, 14)
        assert row.slot_count == 15

    def test_saved_scaling_applies_to_new_batches(self, spark, tmp_path):
        market = build_market(
            spark,
            [make_car(i, 100, power_raw=str(p)) for i, p in enumerate([90, 110] * 2)],
        )
        modelling.fit_scaling(market.training, str(tmp_path))
        scaling_df = VersionedFolder(spark, tmp_path).current().read("scaling")
        batch_df = valid_offers(
            create_df(spark, [make_car(9, 1, power_raw="130", year_raw="2000")])
        )
        row = encoding.scale_features(batch_df, scaling_df).first()
        assert (row.power_z, row.age_z) == (3, 0)

    @pytest.mark.parametrize(
        ("mileage", "tolerance"), [("174 000", 1e-7), (MALFORMED_MILEAGE, 1e-3)]
    )
    def test_each_brand_is_rated_by_its_own_model(
        self, spark, tmp_path, cars, mileage, tolerance
    ):
        cars = [cars[0] | {"mileage_raw": mileage}, *cars[1:]]
        offers_df = create_df(spark, cars)
        BrandModels.train(valid_offers(offers_df)).save(tmp_path)
        brand_groups = [
            rows
            for rows in plain.group_by_keys(cars, "brand").values()
            if len(rows) >= 30
        ]
        expected = [
            row for rows in brand_groups for row in plain.rate_stored_offers(rows)
        ]
        rated_df = BrandModels.load(spark, tmp_path).rate(offers_df)
        assert_rows_equal(rated_df.select("url", "value_score"), expected, tolerance)

    def test_nonlinear_model_predictions_are_bounded(self, spark, tmp_path, cars):
        result = modelling.train_curved_model(build_market(spark, cars), str(tmp_path))
        assert result.figures["curved_mae"] < result.figures["linear_mae"]
        outliers = [
            make_car(
                1,
                1,
                mileage_raw="9" * 40,
                power_raw="9" * 40,
                brand=None,
                fuel="Unseen",
            )
        ]
        predictions_df = CurvedPriceModel.load(spark, tmp_path).predict(
            valid_offers(create_df(spark, outliers))
        )
        assert 0 < predictions_df.first().predicted_ratio < np.inf
        clamped_model = replace(CurvedPriceModel.load(spark, tmp_path), max_ratio=2.0)
        assert clamped_model.predict(
            valid_offers(create_df(spark, outliers))
        ).first().predicted_ratio in (0.5, 2)


class TestJobs:
    def test_pricing_export_is_sorted_by_score_and_matches_reports(
        self, spark, tmp_path, cars
    ):
        result = pricing.price_store(
            create_seeded_store(spark, tmp_path, cars), f"{tmp_path}/out", top=4
        )
        exported = CsvExport.latest(spark, f"{tmp_path}/out").read().collect()
        assert [row.value_score for row in exported] == sorted(
            (r.value_score for r in exported), reverse=True
        )
        top_deals = result.reports["top_deals"].collect()
        assert [row.url for row in top_deals] == [r.url for r in exported[:4]]
        assert result.reports["best_deal"].first().url == exported[0].url
        assert sum(values(result.reports["distribution"], "offer_count")) == len(
            exported
        )
        assert (
            result.figures["n_samples"]
            == result.figures["total_offers"]
            == len(exported)
        )

    def test_reports_are_saved_with_export(self, spark, tmp_path, cars):
        with scratch_scope(spark):
            pricing.price_store(
                create_seeded_store(spark, tmp_path, cars), f"{tmp_path}/out"
            )
        export = CsvExport.latest(spark, f"{tmp_path}/out")
        assert export.report("metrics").first().n_samples == export.read().count()
        assert export.report("top_deals").first().url == export.read().first().url

    def test_pricing_skips_columns_missing_from_store(self, spark, tmp_path, cars):
        create_df(spark, cars).drop("gearbox").write.parquet(f"{tmp_path}/plain")
        result = pricing.price_store(
            OfferStore(spark, tmp_path / "plain"), f"{tmp_path}/out"
        )
        assert "gearbox" not in result.rows.columns and "body" in result.rows.columns

    def test_pricing_writes_nothing_without_active_offers(self, spark, tmp_path):
        store = create_seeded_store(
            spark, tmp_path, [make_car(1, 100, is_active=False)]
        )
        result = pricing.price_store(store, f"{tmp_path}/out")
        assert result.rows.isEmpty() and len(result.rows.columns) == 26
        assert not (tmp_path / "out").exists()

    @pytest.mark.parametrize("price", [0, 100], ids=["nothing valid", "no segment"])
    def test_pricing_raises_without_training_rows(self, spark, tmp_path, price):
        with pytest.raises(NoUsableOffersError, match="no training row"):
            pricing.price_store(
                create_seeded_store(spark, tmp_path, [make_car(1, price)]),
                f"{tmp_path}/out",
            )

    def test_rate_batch_raises_without_valid_offers(self, spark, cars):
        model = PriceModel.train(build_market(spark, cars))
        with pytest.raises(NoUsableOffersError, match="no valid offer"):
            pricing.rate_batch(
                model, create_df(spark, [make_car(1, 100, currency="EUR")])
            )
