"""Tests for the log-bilinear language model and document scoring."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm.bilinear import Architecture, LogBilinear
from forecourt.llm.scoring import TrainingConfig, score_documents
from tests.llm.corpus import documents, id_order, edge_case_rows, generate_text

SMALL_ARCHITECTURE = Architecture(branching=4, dimensions=8)


def make_cyclic_corpus() -> tuple[np.ndarray, np.ndarray]:
    return (np.arange(60_000) * 5 % 16).astype(np.uint16), np.arange(0, 60_001, 1000)


@pytest.fixture(scope="module")
def trained() -> LogBilinear:
    model = LogBilinear(
        SMALL_ARCHITECTURE, np.arange(1.0, 17), SMALL_ARCHITECTURE.initial_state()
    )
    for seed in range(4):
        model.train(*make_cyclic_corpus(), np.random.default_rng(seed))
    return model


def test_model_learns_to_predict_next_token(trained):
    assert trained.log_probabilities(*make_cyclic_corpus()).mean() > math.log(0.8)


@pytest.mark.parametrize("context", [[], [3], [3, 8, 13, 2]])
def test_probabilities_sum_to_one(trained, context):
    sequences = np.array([[*context, symbol] for symbol in range(16)], np.uint16)
    offsets = np.arange(0, sequences.size + 1, sequences.shape[1])
    last_log_probs = trained.log_probabilities(sequences.ravel(), offsets)[
        offsets[1:] - 1
    ]
    assert np.exp(last_log_probs).sum() == pytest.approx(1, abs=1e-5)


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def test_counts_are_exact_and_untrained_model_matches_smoothed_unigram(
    spark, many_partitions
):
    rows = [
        *edge_case_rows(),
        *[(n, generate_text(n, 60) + f" only{n}") for n in range(40)],
    ]
    held_out_mask = [
        doc_id is not None and doc_id >= 0 and doc_id % 4 == 1 for doc_id, _ in rows
    ]
    train_texts = [
        text
        for (_, text), held_out in zip(rows, held_out_mask, strict=True)
        if not held_out
    ]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    # Unseen words get a 0.5 pseudocount: once in the baseline, once per word ending in the model.
    denominators = [
        counts.total() + 0.5 * (len(counts) + num_unseen) for num_unseen in (1, 4)
    ]
    expected = []
    for (doc_id, text), held_out in zip(rows, held_out_mask, strict=True):
        freqs = [counts[token] for token in tokenize(text)]
        scores = [
            sum(math.log10((count + 0.5) / denom) for count in freqs)
            for denom in denominators
        ]
        expected.append(
            (
                doc_id,
                held_out,
                len(freqs),
                np.count_nonzero(freqs),
                counts.total(),
                *scores,
            )
        )

    docs = documents(spark, rows)
    is_held_out = col("doc_id") % 4 == 1
    result = score_documents(
        docs,
        is_held_out,
        SMALL_ARCHITECTURE,
        TrainingConfig(epochs=0),
        broadcast_tokens=100,
    )
    actual = result.collect()
    for scored_rows in (actual, expected):
        scored_rows.sort(key=lambda row: (id_order(row[0]), row[5]))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-11
    )
    assert [row[6] for row in actual] == pytest.approx(
        [row[6] for row in expected], rel=1e-5
    )


def test_word_order_affects_held_out_scores(spark):
    words = [f"w{n}" for n in range(40)]
    train_rows = [(n, " ".join(words * 8)) for n in range(150)]
    docs = documents(
        spark, [*train_rows, (-1, " ".join(words)), (-2, " ".join(words[::-1]))]
    )
    reversed_doc, ordered_doc = (
        score_documents(docs, col("doc_id") < 0).orderBy("doc_id").take(2)
    )
    assert reversed_doc.base_score == pytest.approx(ordered_doc.base_score)
    assert reversed_doc.score < ordered_doc.base_score < ordered_doc.score / 2 - 20


def test_empty_training_set(spark):
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), lit(True), SMALL_ARCHITECTURE
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0) and row.score == pytest.approx(
        -3 * math.log10(16)
    )
    assert (
        score_documents(
            documents(spark, []), training=TrainingConfig(merges=1)
        ).collect()
        == []
    )
