"""Test the array helpers and word splitter against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import (
    iter_chunks,
    merge_spans,
    mix64,
    window_hashes,
    sliding_window_min,
)
from forecourt.llm.words import SPACES_AND_PUNCTUATION, Words

thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
texts_strategy = st.lists(st.text("aAb \n\t.,\x00ż🚗0", max_size=40), max_size=6)


@thorough_settings
@given(texts_strategy)
def test_word_splitting_matches_regex(texts):
    words = Words(pa.array(["sliced off", *texts])[1:], SPACES_AND_PUNCTUATION)
    expected = [
        re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower()) for text in texts
    ]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spellings().to_pylist() == sum(expected, [])


@thorough_settings
@given(texts_strategy)
def test_word_hashes_are_consistent_and_do_not_collide(texts):
    long_words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 9,
        "a" * 17,
    ]
    words = Words(pa.array([*texts, *texts, *long_words]), fold_case=False)
    spellings = words.spellings().to_pylist()
    hashes = words.hashes.tolist()
    assert (
        len(set(spellings))
        == len(set(hashes))
        == len(set(zip(spellings, hashes, strict=True)))
    )


@thorough_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12))
def test_sliding_window_min_and_hashes(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_window_min(np.array(values), width).tolist() == list(
        map(min, windows)
    )
    hashes = window_hashes(mix64(np.array(values)), width).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merges_overlapping_and_adjacent_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    coverage = "".join(
        "x" if any(a <= i < a + n for a, n in spans) else " " for i in range(50)
    )
    merged = zip(*merge_spans(starts, starts + lengths), strict=True)
    assert list(merged) == [match.span() for match in re.finditer("x+", coverage)]


def test_chunking_preserves_rows_and_order():
    texts = ["x" * size for size in (0, 5000, 10, 0, 900, 900, 900)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch([texts], ["text"])], 2000)
    ]
    assert sum(chunks, []) == texts and len(chunks) > 2
