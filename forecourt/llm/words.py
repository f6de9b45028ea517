"""Vectorised word splitting for text columns, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    to_values_and_offsets,
    concat_ranges,
    mix64,
)
from forecourt.llm.documents import WHITE_SPACE

SPACES = WHITE_SPACE.encode()
SPACES_AND_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())


class Words:
    """Splits texts into words: maximal runs of bytes other than the ASCII ``separators``.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``bounds[t]`` to
    ``bounds[t + 1]`` (exclusive). If ``fold_case`` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = SPACES, fold_case: bool = True
    ):
        alphabet = bytes(range(256)).lower() if fold_case else bytes(range(256))
        translation_table = alphabet.translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        data, self.text_starts = to_values_and_offsets(padded_texts)
        # Pad with eight spaces so that ``hashes`` can load eight bytes from the start of any word.
        self.data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        self._edges = np.flatnonzero(np.diff(self.data != ord(" "), prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` (default: all words) as a binary column."""
        words_and_gaps = binary_column(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if indices is None else indices)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        sums = mix64(self._eight_bytes(self.starts, self.ends)) + lengths.astype(
            np.uint64
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        chunk_idx = concat_ranges(1, extra_chunks)
        chunk_hashes = mix64(
            self._eight_bytes(
                self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
            )
        )
        positional_hashes = mix64(chunk_hashes + chunk_idx.astype(np.uint64))
        sums[long_word_idx] += np.add.reduceat(
            positional_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return mix64(sums)

    def endings(self, length: int) -> np.ndarray:
        """Return the last ``length`` bytes (at most 8) of each word as an integer."""
        return self._eight_bytes(np.maximum(self.starts, self.ends - length), self.ends)

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = 8 * np.maximum(8 - (ends - starts), 0)
        return uint64_view[starts] << excess_bits.astype(np.uint64)
