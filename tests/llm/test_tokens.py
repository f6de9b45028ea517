"""Tests for tokenization, token shards and sequence packing, using the tokenizer as reference."""

import random
import sys
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from forecourt.llm import pfor, tokens
from forecourt.llm.packing import (
    assemble_sequences,
    pack_documents,
    shortest_pack_first,
)
from forecourt.llm.shards import ShardReader, read_token_shards, write_token_shards
from tests.llm.corpus import (
    documents,
    id_order,
    edge_case_rows,
    generate_text,
    load_document_rows,
)
from tests.support import exchanged_bytes

thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def path():
    return tokens.resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens.select_encoder(tokenizer)


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_batch(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def unpack_token_ids(ids: bytes) -> tuple:
    return tuple(np.frombuffer(ids, tokens.TOKEN_ID_DTYPE).tolist())


class TestEncoder:
    AWKWARD = [*"aZéÉßÿ×µİΣς's 1.≮́ \x85\x1c\n\x00🚗", "'ll", "<|endoftext|>"]

    @thorough_settings
    @given(
        texts=st.lists(
            st.lists(st.sampled_from(AWKWARD)).map("".join) | st.text(), max_size=4
        )
    )
    def test_cached_encoder_matches_tokenizer(self, tokenizer, encoder, texts):
        assert isinstance(encoder, tokens.CachedWordEncoder)
        assert encode_batch(encoder, texts) == [
            encode_text(tokenizer, text) for text in texts
        ]

    def test_matches_tokenizer_when_cache_overflows(self, tokenizer, monkeypatch):
        monkeypatch.setattr(tokens, "_CACHED_WORDS", 16)
        monkeypatch.setattr(tokens, "_CACHED_IDS", 900)
        encoder = tokens.CachedWordEncoder(tokenizer)
        for text in (generate_text(seed, 150) for seed in range(12)):
            assert encode_batch(encoder, [text]) == [encode_text(tokenizer, text)]

    def test_cache_misses_avoid_per_word_python_calls(self, tokenizer):
        rng, calls = random.Random(1), []
        text = " ".join(
            "".join(rng.choices("abdeÉinorß", k=9)) + "," for _ in range(5000)
        )
        encoder = tokens.CachedWordEncoder(tokenizer)
        encode_batch(encoder, ["warm up,"])
        sys.setprofile(lambda *event: calls.append(None))
        try:
            actual = encode_batch(encoder, [text])
        finally:
            sys.setprofile(None)
        assert actual == [encode_text(tokenizer, text)]
        assert len(calls) < 5000

    def test_supports_whitespace_preserving_tokenizer(self):
        tokenizer = Tokenizer.from_file(
            tokens.resolve_tokenizer_path("byte_bpe_50k.json")
        )
        text = "Two  spaces\n\nand lines "
        assert encode_batch(tokens.select_encoder(tokenizer), [text]) == [
            encode_text(tokenizer, text)
        ]


class TestBlocks:
    @thorough_settings
    @given(
        st.lists(st.integers(0, 2**32 - 1), min_size=1),
        st.integers(0, 100),
        st.randoms(),
    )
    def test_encode_decode_round_trip(self, pool, percentile, rng):
        numpy_rng = np.random.default_rng(rng.randrange(1000))
        values = np.array(pool, np.uint32)[
            numpy_rng.zipf(2, 3 * pfor.BLOCK_SIZE) % len(pool)
        ]
        data, offsets = pfor.encode_blocks(values, percentile)
        assert np.array_equal(pfor.decode_blocks(data, offsets[:-1]), values)
        assert np.array_equal(
            pfor.decode_blocks(data, offsets[2:3]), values[2 * pfor.BLOCK_SIZE :]
        )

    def test_outliers_do_not_increase_bit_width(self):
        values = 1_000_000 + np.arange(pfor.BLOCK_SIZE) % 8
        values[[5, 99]] = 2**31
        data, _ = pfor.encode_blocks(values, 95)
        assert len(data) == 7 + 3 * 16 + 2 * 5


class TestShards:
    def test_round_trip_orders_by_doc_id(
        self, spark, tmp_path, many_partitions, path, tokenizer
    ):
        rows = [
            *edge_case_rows(),
            *[(n * 37 % 800, generate_text(n, 700)) for n in range(400)],
        ]
        output_dir = f"{tmp_path}/with space"
        manifest_df = write_token_shards(
            documents(spark, rows), output_dir, path, 1, shard_tokens=20_000
        )
        # Simulate a partial shard left behind by a lost executor.
        (tmp_path / "with space" / "000000-0000-lost.tokens").write_bytes(
            b"half a shard"
        )
        actual = read_token_shards(spark, output_dir).orderBy("start").collect()
        expected = [
            (doc_id, (*encode_text(tokenizer, text), 1)) for doc_id, text in rows
        ]
        assert Counter(
            (row.doc_id, unpack_token_ids(row.ids)) for row in actual
        ) == Counter(expected)
        assert [row.doc_id for row in actual] == sorted(
            (row[0] for row in rows), key=id_order
        )
        assert [row.start for row in actual] == [
            0,
            *accumulate(row.n_tokens for row in actual[:-1]),
        ]

        shards = manifest_df.orderBy("start").collect()
        assert len(shards) > 7
        with pa.OSFile(f"{output_dir}/{shards[0].file}") as file:
            num_blocks = -(-shards[0].n_tokens // pfor.BLOCK_SIZE)
            assert (
                file.size()
                <= num_blocks * (7 + 16 * 16 + 8) + 17 * shards[0].n_documents + 32
            )
            token_ids = [
                token for row in actual[:9] for token in unpack_token_ids(row.ids)
            ]
            assert ShardReader(file).ids(130, 700).tolist() == token_ids[130:700]

    def test_writes_empty_input_and_rejects_overwrite(self, spark, tmp_path, path):
        write_token_shards(documents(spark, []), str(tmp_path), path, 1)
        assert read_token_shards(spark, str(tmp_path)).collect() == []
        with pytest.raises(FileExistsError):
            write_token_shards(documents(spark, []), str(tmp_path), path, 1)

    def test_rejects_truncated_shard(self):
        with pytest.raises(ValueError, match="not a complete"):
            ShardReader(pa.BufferReader(b"made-up damage"))


class TestPacking:
    @pytest.mark.parametrize("seed", range(20))
    def test_histogram_packing_matches_per_item_packing(self, seed):
        rng = random.Random(seed)
        lengths = rng.choices(rng.sample(range(1, 65), 12), k=300)
        packs = []
        for length in sorted(lengths, reverse=True):
            packs.sort()
            packs += (
                [packs.pop(0) + length]
                if packs and packs[0] + length <= 64
                else [length]
            )
        plan = shortest_pack_first(Counter(lengths), 64)
        patterns = [pattern for pattern, count in plan for _ in range(count)]
        contents = [list(Counter(dict(pattern)).elements()) for pattern in patterns]
        assert sorted(map(sum, contents)) == sorted(packs)
        assert sorted(sum(contents, [])) == sorted(lengths)

    @pytest.mark.usefixtures("many_partitions")
    def test_packs_each_token_exactly_once(self, spark, data_root, path, tokenizer):
        rows = [
            *edge_case_rows(),
            *load_document_rows(data_root),
            *[(700 + n, "one length") for n in range(99)],
        ]
        packed_df = pack_documents(documents(spark, rows), path, 2, capacity=500)
        chunks = packed_df.orderBy("sequence_id", "offset").collect()
        tokenized_docs = [
            (doc_id, (*encode_text(tokenizer, text), 2)) for doc_id, text in rows
        ]
        chunk_counts = Counter(
            (c.doc_id, c.start, c.doc_tokens, unpack_token_ids(c.ids)) for c in chunks
        )
        assert chunk_counts == Counter(
            (doc_id, start, len(ids), ids[start : start + 500])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), 500)
        )
        sequences = defaultdict(tuple)
        for chunk in chunks:
            assert chunk.offset == len(sequences[chunk.sequence_id])
            assert chunk.length == len(unpack_token_ids(chunk.ids))
            sequences[chunk.sequence_id] += unpack_token_ids(chunk.ids)
        assert list(sequences) == list(range(len(sequences)))
        assert sum(map(len, sequences.values())) > 0.99 * 500 * len(sequences)
        for row in assemble_sequences(packed_df, 500, pad_id=7).collect():
            ids = sequences[row.sequence_id]
            padding = 0 if len(ids).bit_count() == 1 else 500 - len(ids)
            assert len(ids) <= 500 and unpack_token_ids(row.ids) == ids + (7,) * padding

    def test_measures_avoid_shuffling_token_ids(self, spark, settings, path, tokenizer):
        settings(
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )
        rows = [(n, generate_text(n, 500)) for n in range(20)]
        packed_df = pack_documents(
            documents(spark, rows), path, 2, measures={"checksum": crc32}
        )
        checksums_df = packed_df.select("doc_id", "checksum")
        ids = {
            n: np.array([*encode_text(tokenizer, text), 2], "<u4").tobytes()
            for n, text in rows
        }
        assert 0 < exchanged_bytes(checksums_df) < sum(map(len, ids.values())) / 10
        assert dict(checksums_df.collect()) == {
            n: zlib.crc32(data) for n, data in ids.items()
        }

    def test_empty_input_returns_no_rows(self, spark, path):
        assert pack_documents(documents(spark, []), path, 2).collect() == []
