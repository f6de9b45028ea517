"""Tests for decontamination against a brute-force reference. All benchmark items are synthetic."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from forecourt.llm import decontamination
from forecourt.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    assert_columns_pass_through,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
)

QUESTION = "Which of these nine or ten made-up words is żółty, and why?"
ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper().replace("ŻÓŁ", "żół")),
    (9, "tiny item"),
    (None, generate_text(905, 30)),
    (3, None),
    (4, "?!"),
    (5, " ".join(generate_text(907, 60_000).split()[59_000:59_020])),
]
ROWS = [
    *edge_case_rows(),
    (1, f"Before. {QUESTION} After."),
    (2, "which OF these; nine or_ten made up words IS"),
    (3, "which of these nine or ten made up words"),
    (4, "is a tiny"),
    (5, "item, TINY ITEM tiny item and a tinyitem"),
]


def make_benchmark(spark, items=ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force() -> Counter:
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index, results = defaultdict(set), Counter()
    for item_id, item_tokens in ((item_id, tokenize(text)) for item_id, text in ITEMS):
        for start in range(max(len(item_tokens) - 9, bool(item_tokens))):
            ngram_index[item_tokens[start : start + 10]].add(item_id)
    for doc_id, doc_tokens in ((doc_id, tokenize(text)) for doc_id, text in ROWS):
        hit_positions, item_ids = set(), set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc_tokens) - width + 1):
                if matched_ids := ngram_index.get(doc_tokens[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids - {None}
        results[
            doc_id,
            len(doc_tokens),
            len(hit_positions),
            tuple(sorted(map(str, item_ids))),
        ] += 1
    return results


@pytest.mark.parametrize(
    "broadcast_bytes", [10**6, 1500], ids=["one pass", "several passes"]
)
def test_contamination_matches_brute_force(spark, broadcast_bytes):
    result = find_contamination(
        documents(spark, ROWS), make_benchmark(spark), 10, broadcast_bytes
    )
    assert (
        to_multiset(result, "doc_id", "n_words", "n_hit", "item_ids") == brute_force()
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    hash_fn = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda *a: hash_fn(*a) & np.uint64(63)
    )
    result = find_contamination(
        documents(spark, ROWS, partitions=1), make_benchmark(spark)
    )
    assert (
        to_multiset(result, "doc_id", "n_words", "n_hit", "item_ids") == brute_force()
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(spark, ROWS)
    retained = assert_columns_pass_through(
        decontaminate(docs, make_benchmark(spark)), docs
    )
    assert {row[0] for row in Counter(ROWS) - Counter(retained)} == {
        1,
        2,
        5,
        905,
        2**62,
    }
    cleaned = assert_columns_pass_through(
        decontaminate(docs, make_benchmark(spark), "spans"), docs
    )
    assert len(cleaned) == len(ROWS) and not Counter(retained) - Counter(cleaned)
    assert {(1, "Before. ? After."), (2, ""), (5, "item,  and a tinyitem")} < set(
        cleaned
    )


def test_empty_corpus_or_benchmark(spark):
    assert decontaminate(documents(spark, []), make_benchmark(spark)).collect() == []
    assert decontaminate(
        documents(spark, ROWS), make_benchmark(spark, [])
    ).count() == len(ROWS)
