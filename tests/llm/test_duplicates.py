"""Tests for exact and near-duplicate removal against brute-force references."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import minhash
from forecourt.llm.exact import drop_exact_duplicates, find_exact_duplicates
from forecourt.llm.shingles import min_max_signatures, shingle_sets
from forecourt.sources.scratch import materialize
from tests.llm.corpus import (
    assert_columns_pass_through,
    to_multiset,
    documents,
    id_order,
    edge_case_rows,
    generate_text,
)
from tests.support import exchanged_bytes


class TestExact:
    ROWS = [
        *edge_case_rows(),
        *[(1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, "a b"), (5, "ba"), (6, "  ab ")],
        *[
            (10 + n, f"{generate_text(1, 40)} {suffix}")
            for n, suffix in enumerate("xyxz")
        ],
        *[(100 + n, "a very common text") for n in range(200)],
    ]

    def groups(self) -> list[list[tuple]]:
        """Return the expected duplicate groups, each with its retained row first."""
        groups = defaultdict(list)
        for row in sorted(
            self.ROWS, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
        ):
            groups[re.sub("[ \t-\r]", "", row[1] or "")].append(row)
        return list(groups.values())

    def test_finds_duplicate_groups(self, spark, many_partitions):
        result = find_exact_duplicates(documents(spark, self.ROWS))
        assert to_multiset(
            result, "doc_id", "keep_id", "group_size", "kept"
        ) == Counter(
            (row[0], group[0][0], len(group), row == group[0])
            for group in self.groups()
            for row in group
        )

    @pytest.mark.parametrize("words", ["900000", "1"])
    def test_keeps_one_row_per_group_regardless_of_filter_saturation(
        self, spark, settings, words
    ):
        settings({"spark.forecourt.sieveWords": words})
        docs = documents(spark, self.ROWS)
        retained = assert_columns_pass_through(drop_exact_duplicates(docs), docs)
        assert Counter(retained) == Counter(group[0] for group in self.groups())

    def test_unique_texts_are_not_shuffled(self, spark, settings):
        settings({"spark.sql.adaptive.enabled": "false"})
        rows = [(n, generate_text(n % 99, 2000)) for n in range(100)]
        deduped = drop_exact_duplicates(
            materialize(documents(spark, rows), "documents")
        )
        assert exchanged_bytes(deduped) < 3 * len(rows[0][1])
        assert to_multiset(deduped, "doc_id", "text") == Counter(rows[:99])

    def test_empty_input(self, spark):
        assert drop_exact_duplicates(documents(spark, [])).collect() == []


def shingles_of(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def pick_representatives(rows) -> dict:
    shingles = {row: shingles_of(row[1]) for row in rows}
    groups = {row: {row} for row in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {
        row: min(group, key=lambda row: id_order(row[0]))
        for row, group in groups.items()
    }


def changed(text: str, words: int, rng: random.Random) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), words):
        tokens[index] = f"new{rng.random()}"
    return " ".join(tokens)


class TestNear:
    def assert_components(self, spark, rows):
        representatives = pick_representatives(rows)
        result = minhash.find_near_duplicates(documents(spark, rows))
        assert to_multiset(
            result, "doc_id", "n_shingles", "component_id", "kept"
        ) == Counter(
            (
                row[0],
                len(shingles_of(row[1])),
                representatives[row][0],
                representatives[row] == row,
            )
            for row in rows
        )

    def test_signatures_give_unbiased_jaccard_estimate(self):
        word_lists = [[f"{n}w{i}" for i in range(8)] for n in range(400)]
        texts = pa.array(
            [" ".join(part) for words in word_lists for part in (words[:6], words[2:])]
        )
        signatures = min_max_signatures(*shingle_sets(texts, 1), 240)
        estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
        assert estimates.mean() == pytest.approx(0.5, abs=0.005)
        assert np.var(estimates) < 0.5 * 0.5 / 240

    def test_transitive_matches_thresholds_and_skewed_buckets(
        self, spark, many_partitions
    ):
        rng = random.Random(5)
        passage = generate_text(5, 60)
        template = generate_text(6, 100)
        chain = [generate_text(7, 100)]
        while len(chain) < 25:
            chain.append(changed(chain[-1], 2, rng))
        numbered_words = [f"w{n}" for n in range(204)]
        texts = [
            *chain,
            *(f"{passage} {generate_text(100 + n, 6 + n % 30)}" for n in range(90)),
            *(changed(template, 1 + n % 4, rng) for n in range(120)),
            *(" ".join(numbered_words[:size]) for size in (204, 154, 116)),
            *(
                "one two",
                "ONE\ttwo",
                "one two three",
                "a b c d e f g",
                "a b c d e f g h",
            ),
        ]
        rng.shuffle(texts)
        self.assert_components(spark, list(enumerate(texts)))

    def test_finds_edges_missed_by_first_pivots(self, spark, monkeypatch):
        """Build texts from a few shared blocks so many pairs are similar and no shingle is rare."""
        monkeypatch.setattr(minhash, "_PIVOT_GROWTH", 4)
        rng = random.Random(8)
        blocks = [generate_text(200 + n, 30) for n in range(13)]
        texts = [" ".join(sorted(rng.sample(blocks, 8))) for _ in range(70)]
        self.assert_components(spark, list(enumerate(texts)))

    def test_keeps_one_row_per_group_for_edge_cases(self, spark):
        rows = [*edge_case_rows(), (3, edge_case_rows()[-1][1] + " and more")]
        docs = documents(spark, rows)
        retained = assert_columns_pass_through(minhash.drop_near_duplicates(docs), docs)
        assert Counter(retained) == Counter(set(pick_representatives(rows).values()))

    def test_empty_input(self, spark):
        assert minhash.drop_near_duplicates(documents(spark, [])).collect() == []
