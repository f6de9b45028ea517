"""Encode text as token ids using a ``tokenizers`` vocabulary file.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

import json
import os
import string
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from forecourt.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    to_values_and_offsets,
    concat_ranges,
    mix64,
)
from forecourt.llm.words import Words

TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4

# ASCII and Latin-1 Supplement letters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Shifts a word-final symbol into a Unicode private use plane.
_WORD_END_CODEPOINT_OFFSET = 0xF0000
_RUNS_PER_STRING = 8
_CACHE_SLOT_DTYPE = np.dtype([("check", "u8"), ("start", "i4"), ("count", "i4")])
_CACHED_WORDS = 2**21
_CACHED_IDS = 2**23
_SHORT_REST = 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class DocumentEncoder:
    """Tokenizes documents on executors, appending ``end_id`` but no other special tokens.

    The vocabulary file is read on the driver and broadcast, so executors need no local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"json": Path(path).read_text("utf-8")}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text within it."""
        # Workers reuse broadcast values across tasks, so the encoder's cache persists too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = select_encoder(Tokenizer.from_str(state["json"]))
        ids, bounds = state["encoder"].encode(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))


class TextEncoder:
    """Passes each text directly to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids([self._ids(text) for text in texts.to_pylist()])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class RunEncoder:
    """Batch-encodes runs of ``letters`` in a single call to the tokenizer's BPE model.

    Each run is a single pre-token, so it can skip expensive normalisation and pre-tokenization.
    A copy of the model merges the end-of-word suffix into each word's last symbol. No BPE merge
    extends past such a symbol, so concatenated runs get the same ids as separately encoded ones.
    """

    def __init__(self, tokenizer: Tokenizer):
        model = json.loads(tokenizer.to_str())["model"]
        suffix = model["end_of_word_suffix"]

        def encode_word_end(token: str) -> str:
            stem = token.removesuffix(suffix)
            return (
                stem[:-1] + chr(ord(stem[-1]) + _WORD_END_CODEPOINT_OFFSET)
                if stem != token
                else token
            )

        normalise = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        alphabet = {
            letter: pre_tokenize(normalise(letter))[0][0] for letter in _LETTERS
        }
        symbols = set("".join(alphabet.values()))
        token_map = {
            token: encode_word_end(token)
            for token in model["vocab"]
            if token != suffix and symbols.issuperset(token.removesuffix(suffix))
        }
        merges = [
            (token_map[a], token_map[b])
            for a, b in model["merges"]
            if token_map.keys() >= {a, b, a + b}
        ]
        vocabulary = {
            mapped: model["vocab"][token] for token, mapped in token_map.items()
        }
        self._tokenizer = Tokenizer(BPE(vocabulary, merges, cache_capacity=0))
        self._ends_run = np.zeros(max(model["vocab"].values()) + 1, bool)
        self._ends_run[
            [model["vocab"][token] for token in token_map if token.endswith(suffix)]
        ] = True

        is_plain_bpe = not (
            model["continuing_subword_prefix"] or model["ignore_merges"]
        )
        has_all_symbols = all(
            symbol in token_map and symbol + suffix in token_map for symbol in symbols
        )
        self.letters = _LETTERS if is_plain_bpe and has_all_symbols else ""
        non_final = [alphabet.get(chr(code), "") for code in range(256)]
        symbol_table = np.array(
            [
                *non_final,
                *(encode_word_end(text + suffix) if text else "" for text in non_final),
            ]
        )
        self._spellings = symbol_table.view(np.uint32).reshape(len(symbol_table), -1)
        self._widths = np.count_nonzero(self._spellings, axis=1)

    def encode(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets for ``runs``. Every run must be non-empty."""
        latin1_bytes = (
            to_values_and_offsets(runs)[0].tobytes().decode().encode("latin-1")
        )
        codes = np.frombuffer(latin1_bytes, np.uint8).astype(np.intp)
        bounds = lengths_to_offsets(pc.utf8_length(runs).to_numpy())
        codes[bounds[1:] - 1] += 256
        symbols = self._spellings.take(codes, axis=0).ravel()
        text = symbols[symbols != 0].astype("<u4").tobytes().decode("utf-32-le")
        chunk_starts = lengths_to_offsets(self._widths[codes])[
            bounds[:-1:_RUNS_PER_STRING]
        ].tolist()
        chunks = [
            text[start:end] for start, end in pairwise([*chunk_starts, len(text)])
        ]
        (encoded,) = self._tokenizer.encode_batch_fast([chunks], is_pretokenized=True)
        ids = np.array(encoded.ids, TOKEN_ID_DTYPE)
        return ids, np.append(0, np.flatnonzero(self._ends_run[ids]) + 1)


class CachedWordEncoder(TextEncoder):
    """Caches token ids per word, for tokenizers that drop whitespace and mark word ends.

    The cache is fixed-size and direct-mapped, keyed by each word's hash and trailing bytes.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._runs = RunEncoder(tokenizer)
        self._short_ids = lru_cache(2**12)(self._ids)
        self._slots = np.zeros(_CACHED_WORDS, _CACHE_SLOT_DTYPE)
        self._pool = np.empty(_CACHED_IDS, TOKEN_ID_DTYPE)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._used > _CACHED_IDS:
            self._slots[:], self._used = 0, 0
        words = Words(texts, fold_case=False)
        fingerprints = words.hashes ^ mix64(words.endings(8))
        slots = words.hashes.view(np.int64) & (_CACHED_WORDS - 1)
        entries = self._slots.take(slots)
        starts = entries["start"]
        counts = entries["count"]
        misses = np.flatnonzero(entries["check"] != fingerprints)
        uncached_words = words.spellings(misses).cast(pa.string()).dictionary_encode()
        word_indices = uncached_words.indices.to_numpy()
        bounds = self._store(*self._word_ids(uncached_words.dictionary))
        starts[misses], counts[misses] = (
            bounds[word_indices],
            np.diff(bounds)[word_indices],
        )
        entries["check"] = fingerprints
        self._slots[slots[misses]] = entries.take(misses)
        return (
            self._pool[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word as a leading run of letters plus a tail; either may be empty."""
        tails = pc.utf8_ltrim(words, self._runs.letters)
        # Don't split before a non-ASCII character: it may be a letter or a combining mark.
        tails = pc.if_else(pc.less(tails, "\x80"), tails, words)
        data, bounds = to_values_and_offsets(words)
        lengths = np.diff(bounds) - pc.binary_length(tails).to_numpy()
        has_run = lengths > 0
        runs = binary_column(
            data[concat_ranges(bounds[:-1], lengths)],
            lengths_to_offsets(lengths[has_run]),
        )
        run_ids, run_bounds = self._runs.encode(runs.cast(pa.string()))

        tails = tails.dictionary_encode()
        tail_ids, tail_bounds = _flatten_token_ids(
            list(map(self._rest, tails.dictionary.to_pylist()))
        )
        tail_indices = tails.indices.to_numpy()
        starts, counts = np.zeros((2, len(words), 2), np.int64)
        starts[has_run, 0], counts[has_run, 0] = run_bounds[:-1], np.diff(run_bounds)
        starts[:, 1], counts[:, 1] = (
            len(run_ids) + tail_bounds[tail_indices],
            np.diff(tail_bounds)[tail_indices],
        )
        ids = np.concatenate([run_ids, tail_ids])[
            concat_ranges(starts.ravel(), counts.ravel())
        ]
        return ids, lengths_to_offsets(counts.sum(axis=1))

    def _rest(self, text: str) -> list[int]:
        return self._short_ids(text) if len(text) <= _SHORT_REST else self._ids(text)

    def _store(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        bounds += self._used
        if bounds[-1] > len(self._pool):
            self._pool = np.resize(self._pool, bounds[-1])
        self._pool[self._used : bounds[-1]], self._used = ids, bounds[-1]
        return bounds


def select_encoder(tokenizer: Tokenizer) -> TextEncoder:
    """Return the cached encoder if it matches the tokenizer on sample texts, else the plain one."""
    plain = TextEncoder(tokenizer)
    end_of_word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not end_of_word_suffix or None in (
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    ):
        return plain
    cached = CachedWordEncoder(tokenizer)
    samples = pa.array(
        [_LETTERS, *(f"It{char}s {char}{char} a{char}" for char in string.printable)]
    )
    outputs_match = all(
        map(np.array_equal, cached.encode(samples), plain.encode(samples))
    )
    return cached if outputs_match else plain


def _flatten_token_ids(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    bounds = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter(chain.from_iterable(rows), TOKEN_ID_DTYPE, bounds[-1]), bounds
