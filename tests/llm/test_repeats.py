"""Tests for repeated-substring removal and its index against brute-force references."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import repeats
from forecourt.llm.arrays import lengths_to_offsets
from forecourt.llm.runindex import RunLengthIndex
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    load_document_rows,
)


def brute_force_repeats(rows, length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        retained = bytes(
            byte for byte, masked in zip(text, mask, strict=True) if not masked
        )
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results[doc_id, len(text), len(text) - len(retained), spans, retained] += 1
    return results


def build_index(strings: list[str]) -> RunLengthIndex:
    data = np.frombuffer("".join(strings).encode(), np.uint8)
    return RunLengthIndex(
        data, lengths_to_offsets(np.array([len(text) for text in strings]))
    )


@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), min_size=1, max_size=5))
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    suffixes = list(enumerate(text[i:] for text in strings for i in range(len(text))))
    expected = [
        max(
            (len(commonprefix([suffix, other])) for j, other in suffixes if j != i),
            default=0,
        )
        for i, suffix in suffixes
    ]
    assert build_index(strings).matching_statistics().tolist() == expected


def test_duplicate_texts_add_few_index_runs():
    text = "".join(random.Random(1).choices("abcdefgh", k=500))
    single_runs, repeated_runs = (
        len(build_index([text] * copies).run_starts) for copies in (1, 50)
    )
    assert repeated_runs <= single_runs + 50


def test_stored_and_edge_case_rows_match_brute_force_at_default_length(
    spark, data_root
):
    passage = "".join(random.Random(2).choices("abcdefgh", k=400))
    boundary_rows = [
        (800, f"<{passage}>"),
        (801, passage),
        (802, passage[:399]),
        (803, passage[:1]),
    ]
    rows = [
        *load_document_rows(data_root),
        *edge_case_rows(),
        *boundary_rows,
        (804, "y" * 400),
        (805, "z" * 401),
    ]
    assert to_multiset(
        repeats.remove_repeated_substrings(documents(spark, rows))
    ) == brute_force_repeats(rows, 400)


@pytest.mark.parametrize("length", [7, 90])
def test_skewed_anchors_are_split_further(spark, many_partitions, monkeypatch, length):
    monkeypatch.setattr(repeats, "_ANCHOR_BYTES", 6 * length)
    monkeypatch.setattr(repeats, "_BLOCK_BYTES", 9000)
    monkeypatch.setattr(repeats, "_SLAB_BYTES", 100)
    passage = generate_text(3, 25)
    rows = [
        (n, generate_text(n % 70, 14) + passage[: 120 + n % 40] + generate_text(n, 14))
        for n in range(100)
    ]
    assert to_multiset(
        repeats.remove_repeated_substrings(documents(spark, rows), length)
    ) == brute_force_repeats(rows, length)


def test_empty_input(spark):
    assert repeats.remove_repeated_substrings(documents(spark, [])).collect() == []
