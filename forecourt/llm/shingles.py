"""Word shingles and their min-max hash signatures (Ji et al., 2013)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import lengths_to_offsets, concat_ranges, mix64, window_hashes
from forecourt.llm.words import Words


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words(texts)
    pad_lengths = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_lengths), 0)
    counts = np.maximum(words.counts + pad_lengths - width + 1, 0)
    starts = lengths_to_offsets(words.counts + pad_lengths)[:-1]
    shingles = window_hashes(padded, width)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
    )
    return np.delete(shingles, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Compute ``length`` values per set: its minima, then maxima, under half as many permutations.

    Two sets match at each position with probability equal to their Jaccard similarity. A
    permutation's minimum and maximum are sampled without replacement, which reduces the variance
    of the similarity estimate. Empty sets get all-zero signatures.
    """
    n_permutations = -(-length // 2)
    multipliers, increments = (
        mix64(np.arange(2 * n_permutations)).astype(np.uint32).reshape(2, -1)
    )
    hashes = (mix64(shingles) >> 32).astype(np.uint32)
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    permuted = np.empty_like(hashes)
    extrema = np.empty((2, n_permutations, len(starts)), np.uint32)
    for i, (multiplier, increment) in enumerate(
        zip(multipliers | 1, increments, strict=True)
    ):
        np.multiply(hashes, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, starts, out=extrema[0, i])
        np.maximum.reduceat(permuted, starts, out=extrema[1, i])
    signatures = np.zeros((len(is_nonempty), length), np.uint32)
    signatures[is_nonempty] = extrema.reshape(2 * n_permutations, len(starts))[
        :length
    ].T
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one 64-bit LSH key per set and band. The key also depends on the band index."""
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) << 32
    return (
        mix64(position_salts | signatures)
        .reshape(len(signatures), n_bands, -1)
        .sum(axis=2)
    )
