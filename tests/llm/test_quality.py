"""Tests for the nearest-neighbour quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    term_frequencies,
)
from tests.llm.corpus import (
    assert_columns_pass_through,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import table

ROWS = [
    (n, generate_text(n, 50) if n % 4 else generate_text(n, 50).replace(" ", "$$$ "))
    for n in range(120)
]


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, quality int")


def test_predicts_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    true_labels = {row["doc_id"]: row["quality"] for row in table(folder, "labels")}
    scored = queries.quality_scores(spark, folder).filter("held_out").collect()
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in scored
            if true_labels.get(row.doc_id) == label
        ]
        assert len(correct) > 90 and np.mean(correct) > 0.95


def test_scores_are_weighted_average_of_nearest_neighbour_labels(spark):
    docs = documents(spark, ROWS)
    labels = create_labels_df(spark, [(n, n % 3 % 2) for n in range(100)])
    model = fit_quality_model(docs, labels, max_examples=60, neighbours=5, sharpness=3)
    assert len(model.labels) == 60
    scores = dict(score_quality(docs, model).collect())
    for doc_id, text in ROWS:
        vector = term_frequencies(pa.array([text]))[0] @ model.projection
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:5]
        expected = np.average(model.labels[nearest], weights=similarities[nearest] ** 3)
        assert scores[doc_id] == pytest.approx(expected)


def test_handles_edge_case_rows_and_labels(spark):
    docs = documents(spark, [*ROWS, *edge_case_rows()])
    edge_case_labels = [
        (None, 1),
        (901, 1),
        (904, 1),
        (904, 1),
        (903, None),
        (1, 0),
        (10**6, 0),
    ]
    labels = create_labels_df(
        spark, [(n, int(n % 4 > 0)) for n in range(80)] + edge_case_labels
    )
    model = fit_quality_model(docs, labels)
    retained = assert_columns_pass_through(drop_low_quality(docs, model), docs)
    assert {row for row in ROWS if row in retained} == {
        row for row in ROWS if row[0] % 4
    }
    assert retained.count(edge_case_rows()[6]) == 3 and {
        edge_case_rows()[0],
        edge_case_rows()[-1],
    } < set(retained)
    assert all(text and text.strip() for _, text in retained)


def test_empty_labels_or_documents(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    empty_labels = create_labels_df(spark, [])
    assert dict(
        score_quality(docs, fit_quality_model(docs, empty_labels)).collect()
    ) == {1: 0.5, 2: 0}
    empty_docs = documents(spark, [])
    assert (
        score_quality(empty_docs, fit_quality_model(empty_docs, empty_labels)).collect()
        == []
    )
