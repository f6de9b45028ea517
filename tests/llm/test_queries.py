"""Tests for the corpus reports and pipeline on the stored test datasets."""

import zlib

import duckdb
import pytest

import corpus_pipeline
from forecourt.llm import queries, sql
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    edge_case_rows,
    load_document_rows,
)
from tests.support import assert_rows_equal, table


@pytest.mark.parametrize(
    ("query", "statement", "columns"),
    [
        (
            queries.exact_copies,
            sql.EXACT_DUPLICATES_SQL,
            "keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
        ),
        (
            queries.near_copies,
            sql.NEAR_DUPLICATES_SQL,
            "n_shingles:bigint,component_id:bigint,kept:boolean",
        ),
        (
            queries.benchmark_overlap,
            sql.BENCHMARK_OVERLAP_SQL,
            "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean",
        ),
    ],
    ids=["exact", "near", "benchmark"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement, columns):
    folder = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        relation = connection.sql(statement)
        expected = [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]
    result = query(spark, str(folder))
    assert result.schema.simpleString() == f"struct<doc_id:bigint,{columns}>"
    assert_rows_equal(result, expected)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    rows = queries.language_model_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in rows
    )
    above_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(above_baseline) > 0.9 * len(above_baseline)


def test_each_pipeline_stage_removes_its_target_documents(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.01")
    quality = {row["doc_id"]: row["quality"] for row in table(folder, "labels")}
    stored_rows = load_document_rows(data_root, "sf0.01")
    first, second = [
        text for n, text in stored_rows if quality.get(n) and len(text) > 3000
    ][:2]
    clean, other = (" ".join(reversed(text.split(" "))) for text in (first, second))
    # Synthetic documents: a clean one, then one for each filtering stage to remove.
    injected_docs = {
        5000: clean,
        5001: clean.upper().replace(" ", "!! "),
        5002: clean.replace(" ", "\t", 1),
        5003: clean + " and a few more words",
        5004: other + " " + table(folder, "benchmark")[0]["text"],
    }
    original = docs = documents(
        spark, [*stored_rows, *injected_docs.items(), *edge_case_rows()]
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for stage_number, (name, stage) in enumerate(filter_stages, 1):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        retained = assert_columns_pass_through(docs, original)
        assert injected_docs.keys() - dict(retained).keys() == set(
            range(5001, 5001 + stage_number)
        )
    assert len(retained) == len(set(retained)) > 0.7 * len(stored_rows)
    assert {row.doc_id for row in pack(spark, docs, folder).collect()} == set(
        dict(retained)
    )
