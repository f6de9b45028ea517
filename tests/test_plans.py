"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from forecourt import schema
from forecourt.operators.integrity import find_duplicate_urls, drop_known_duplicates
from forecourt.queries.catalog import all_queries
from forecourt.sources.scratch import materialize
from tests.support import (
    day,
    exchanged_bytes,
    get_executed_plan,
    create_df,
    make_offer,
    with_schema_check,
)


@pytest.fixture
def plan_of(spark, data_root, many_partitions, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    return lambda name: get_executed_plan(
        all_queries()[name](spark, str(data_root / "sf0.001"))
    )


def get_scanned_columns(plan: str) -> set[str]:
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {
        name
        for read_schema in read_schemas
        for name in re.findall(r"(\w+):", read_schema)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("offer_stats", {"is_active", "search_url"}),
        ("verify_summary", {"url"}),
        ("new_links", {"search_url", "run_ts", "page_no", "link_no", "url"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert get_scanned_columns(plan_of(name)) == columns


def test_validation_pushes_down_filters_and_parses_each_field_once(plan_of):
    plan = plan_of("valid_offers")
    assert "EqualTo(currency,PLN)" in plan and "EqualTo(is_active,true)" in plan
    assert plan.count("replace(price_raw") == 1
    assert "Exchange" not in plan and "description" not in get_scanned_columns(plan)


def test_top_deals_avoid_global_sort(plan_of):
    plan = plan_of("top_deals")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        *(
            "attribute_profile",
            "comparable_offers",
            "reconcile_stats",
            "search_overlap",
        ),
    ],
)
def test_every_stage_uses_only_equi_joins(spark, data_root, written_plans, name):
    query = with_schema_check(all_queries()[name])
    plans = written_plans(query(spark, str(data_root / "sf0.001")))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)


@pytest.fixture
def no_broadcasts(settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def test_deduplication_shuffles_only_rows_with_duplicate_urls(spark, no_broadcasts):
    offers_df = create_df(
        spark,
        [make_offer(n, f"u{n % 495}", description="x" * 5000) for n in range(500)],
    )
    deduplicated_df = drop_known_duplicates(
        offers_df, materialize(find_duplicate_urls(offers_df), "repeated")
    )
    assert (
        exchanged_bytes(deduplicated_df) < 11 * 5000 and deduplicated_df.count() == 495
    )
