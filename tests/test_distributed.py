import math
import random
import threading
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, md5, nullif, spark_partition_id, when

from forecourt.distributed import keyed, ordered, sieve
from forecourt.distributed.actions import run_concurrently
from forecourt.distributed.components import connected_components
from forecourt.distributed.neighbours import nearest_neighbours
from forecourt.distributed.quantiles import (
    exact_quantiles,
    quantiles_by_group,
    value_counts,
)
from forecourt.schema import DOUBLE, LONG, TEXT, struct_type
from tests.plain.prices import group_by_keys
from tests.support import (
    exchanged_bytes,
    get_executed_plan,
    create_df,
    collect_rows,
    values,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def create_skewed_df(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(0, 60_000, numPartitions=12).select(key.alias("key"), "id")


class TestHotKeys:
    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_join_to_aggregate_splits_skewed_partitions(self, spark, settings, how):
        settings(
            {
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
                "spark.sql.shuffle.partitions": "64",
            }
        )
        df = create_skewed_df(spark).withColumn(
            "payload", md5(col("id").cast("string"))
        )
        joined_df = keyed.skew_join(df, df.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_executed_plan(joined_df)

    def test_first_per_key_reduces_rows_before_shuffle(self, spark):
        plan = get_executed_plan(
            keyed.first_per_key(create_skewed_df(spark), ["key"], ["id"])
        )
        assert "Partial" in plan[plan.index("Exchange hashpartitioning") :]

    def test_null_join_keys_never_match(self, spark):
        left_df = create_df(
            spark,
            [{"key": key} for key in ("a", "a", "b", "", None)],
            struct_type(key=TEXT),
        )
        right_df = left_df.filter("key is null or key = 'a'")
        assert values(keyed.semi_join(left_df, right_df, ["key"]), "key") == ["a", "a"]
        assert values(keyed.anti_join(left_df, right_df, ["key"]), "key") == [
            "",
            "b",
            None,
        ]

    def test_row_replication_is_distributed_across_tasks(self, spark):
        count_rows = [
            {"key": str(count), "count": count} for count in (None, 0, 1, 1000, 20_001)
        ]
        df = create_df(spark, count_rows, struct_type(key=TEXT, count=LONG))
        replicated_df = keyed.replicate_rows_with_index(df, "count", "number", "key")
        rows_by_count = group_by_keys(
            collect_rows(replicated_df.withColumn("task", spark_partition_id())),
            "count",
        )
        assert {
            count: sorted(row["number"] for row in rows_by_count[count])
            for count in rows_by_count
        } == {count: list(range(1, count + 1)) for count in (1, 1000, 20_001)}
        assert len(group_by_keys(rows_by_count[20_001], "task")) > 3


class TestSideBySide:
    def test_steps_run_concurrently_and_inherit_job_description(self, spark):
        sc = spark.sparkContext
        barrier = threading.Barrier(3, timeout=60)

        def run_step(row_count: int):
            barrier.wait()
            return spark.range(row_count).count(), sc.getLocalProperty(
                "spark.job.description"
            )

        sc.setJobDescription("weekly")
        results = run_concurrently(
            spark, *[partial(run_step, row_count) for row_count in (3, 1, 2)]
        )
        sc.setJobDescription(None)
        assert results == [(3, "weekly"), (1, "weekly"), (2, "weekly")]

    def test_error_is_raised_after_other_steps_finish(self, spark):
        counts = []
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark, lambda: 1 / 0, lambda: counts.append(spark.range(9).count())
            )
        assert counts == [9]


class TestOrderedScans:
    @pytest.fixture
    def given(self):
        rng = random.Random(1)
        return [
            {
                "key": rng.choice(["hot"] * 12 + [None] * 4 + list("abcd")),
                "time": time,
                "value": rng.choice([None, rng.randrange(-50, 50)]),
            }
            for time in range(400)
        ]

    @pytest.mark.parametrize(
        ("scan", "plain"),
        [
            (ordered.total_before, sum),
            (ordered.greatest_before, lambda preceding: max(preceding, default=None)),
            (ordered.least_before, lambda preceding: min(preceding, default=None)),
        ],
    )
    @pytest.mark.parametrize("keys", [["key"], []])
    def test_running_aggregates_span_partitions(self, spark, given, scan, plain, keys):
        df = create_df(spark, given, struct_type(key=TEXT, time=LONG, value=LONG))
        result_rows = collect_rows(scan(df, keys, ["time"], col("value"), "before"))
        assert len(result_rows) == len(given)
        for row in result_rows:
            preceding = [
                other["value"]
                for other in given[: row["time"]]
                if all(other[k] == row[k] for k in keys)
            ]
            assert row["before"] == plain(
                [value for value in preceding if value is not None]
            )


class TestQuantiles:
    SAMPLES = {
        "single": [7.0],
        "pair": [1.0, 2.0],
        "constant": [5.0] * 9,
        "signed": np.random.default_rng(1).normal(0, 1e6, 1001).tolist(),
        "adjacent doubles": [1e6 + i * math.ulp(1e6) for i in range(50)]
        + [1e6 + 1, 1e6 + 900],
        "extreme": [0.0, 1e-300, 2e-300, 3.0, 1e300, 1.5e300],
        "one hot value": [41300.0] * 400
        + [41299.99] * 133
        + list(map(float, range(0, 90000, 333))),
    }
    PROBABILITIES = {"least": 0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1}

    @pytest.mark.parametrize("name", SAMPLES)
    def test_global_quantiles_match_numpy(self, spark, name):
        sample = self.SAMPLES[name]
        probabilities = list(self.PROBABILITIES.values())
        df = create_df(
            spark, [{"x": x} for x in [*sample, None]], struct_type(x=DOUBLE)
        )
        count, quantiles = exact_quantiles(df, "x", probabilities)
        assert count == len(sample)
        assert quantiles == pytest.approx(
            np.quantile(sample, probabilities), rel=1e-15, abs=0
        )

    def test_all_null_input_returns_null_quantiles(self, spark):
        assert exact_quantiles(
            create_df(spark, [{"x": None}], struct_type(x=DOUBLE)), "x", [0.5]
        ) == (0, [None])

    def test_grouped_quantiles_match_numpy(self, spark):
        input_rows = [
            {"name": name, "x": x}
            for name, sample in self.SAMPLES.items()
            for x in sample
        ]
        counts_df = value_counts(
            create_df(spark, input_rows, struct_type(name=TEXT, x=DOUBLE)),
            ["name"],
            "x",
        )
        result_rows = quantiles_by_group(
            counts_df, ["name"], "x", self.PROBABILITIES
        ).collect()
        assert len(result_rows) == len(self.SAMPLES)
        for name, *quantiles in result_rows:
            expected = np.quantile(
                self.SAMPLES[name], list(self.PROBABILITIES.values())
            )
            assert quantiles == pytest.approx(expected, rel=1e-15, abs=0)


@pytest.mark.parametrize("remainder_edges", [0, 40, 10_000])
def test_connected_components_of_chain_star_and_ring(spark, remainder_edges):
    node_ids = [f"n{i}" for i in range(420)]
    random.Random(2).shuffle(node_ids)
    chain = node_ids[:300]
    star = node_ids[300:400]
    ring = node_ids[400:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star] * 2,
        *zip(ring, ring[1:] + ring[:1], strict=True),
        ("alone", "alone"),
    ]
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in edges], struct_type(a=TEXT, b=TEXT)
    )
    components = group_by_keys(
        collect_rows(connected_components(edges_df, remainder_edges)), "component"
    )
    members = {
        label: sorted(row["node"] for row in rows) for label, rows in components.items()
    }
    assert sorted(members.values()) == sorted(map(sorted, (chain, star, ring)))
    assert all(label == nodes[0] for label, nodes in members.items())


@pytest.mark.parametrize("tile_points", [8, 60, 5000])
def test_nearest_neighbours_are_exact_for_any_tile_size(spark, tile_points):
    rng = random.Random(3)

    def sample_point():
        return float(rng.randrange(6)), rng.lognormvariate(0, 1)

    points = [
        *[
            ("big", rng.choice([None, f"f{i % 150}"]), *sample_point())
            for i in range(500)
        ],
        *[("big", f"crowd{i}", 2.0, 1.0) for i in range(80)],
        *[("big", "copies", 3.0, 1.0)] * 80,
        *[("big", "cluster", 40.0, i / 100) for i in range(30)],
        *[("one family", "only", *sample_point()) for _ in range(20)],
        *[("tiny", None, *sample_point()) for _ in range(3)],
    ]
    point_schema = struct_type(id=LONG, segment=TEXT, url=TEXT, x=DOUBLE, y=DOUBLE)
    input_rows = [
        dict(zip(point_schema.names, (i, *row), strict=True))
        for i, row in enumerate(points)
    ]
    points_df = create_df(spark, input_rows, point_schema)
    result_df = nearest_neighbours(
        points_df, "id", "segment", ["x", "y"], "url", 5, tile_points
    )
    neighbours_by_id = group_by_keys(
        collect_rows(result_df.orderBy("neighbour_rank")), "id"
    )
    for i, (segment, url, *point) in enumerate(points):
        candidate_distances = {
            j: math.dist(point, other[2:])
            for j, other in enumerate(points)
            if j != i and other[0] == segment and (url is None or other[1] != url)
        }
        expected = pytest.approx(sorted(candidate_distances.values())[:5])
        assert [row["distance"] for row in neighbours_by_id[i]] == expected
        assert [
            candidate_distances.pop(row["neighbour"]) for row in neighbours_by_id[i]
        ] == expected


@pytest.mark.parametrize(("words", "most_sifted"), [("900000", 101), ("2", 5001)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, settings, words, most_sifted
):
    settings({sieve.BLOOM_WORDS_CONFIG_KEY: words})
    df = spark.range(5001).select(nullif("id", lit(5000)).alias("key"))
    lookup_df = df.filter(col("key").isNull() | (col("key") % 50 == 0))
    candidates = set(values(sieve.bloom_prefilter(df, lookup_df, ["key"]), "key"))
    rejected = set(
        values(sieve.bloom_prefilter_complement(df, lookup_df, ["key"]), "key")
    )
    assert (
        len(candidates) <= most_sifted
        and len(candidates) + len(rejected) == len(candidates | rejected) == 5001
    )
    assert values(sieve.bloom_semi_join(df, lookup_df, ["key"]), "key") == values(
        lookup_df, "key"
    )


def test_bloom_filter_broadcast_size_is_bounded(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    filtered_df = sieve.bloom_prefilter(spark.range(3), spark.range(300_000), ["id"])
    assert exchanged_bytes(filtered_df, "BroadcastExchange") < 9 * 2**20
