"""Run-length compressed Burrows-Wheeler transform (BWT) index over a block of byte strings.

The index stores only the BWT runs, with the suffix array sampled at both ends of each run
(Gagie, Navarro and Prezza, 2020). Traversing a string backwards yields its matching statistics:
for each position, the length of the longest match that starts at any other position. Within a run,
each step extends the match by one byte. At a run boundary, the new match length is derived from
the samples.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MAX_COMPARISON_WIDTH = 64


class RunLengthIndex:
    """Index of the strings ``data[bounds[i]:bounds[i + 1]]``. Matches never span two strings."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self._bounds = bounds
        n_strings = len(bounds) - 1
        # End each string with a unique sentinel that sorts before all bytes: sentinel i is row i.
        text = np.insert(
            data.astype(np.int32) + n_strings, bounds[1:], np.arange(n_strings)
        )
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        self.run_starts = np.flatnonzero(np.diff(bwt, prepend=-1))
        self.run_lengths = np.diff(self.run_starts, append=len(text))
        self.run_symbols = bwt[self.run_starts]
        first_samples = suffixes[self.run_starts]
        last_samples = suffixes[self.run_starts + self.run_lengths - 1]

        # The LF mapping (one step back in the text) maps runs to consecutive rows in symbol order.
        order = _stable_argsort(self.run_symbols.astype(np.int64))
        lengths = self.run_lengths[order]
        lcp_lengths = _common_prefix_lengths(
            text, last_samples[order[:-1]] - 1, first_samples[order[1:]] - 1
        )
        self._jump, self._above, self._below = np.zeros((3, len(order)), np.int32)
        self._jump[order] = np.cumsum(lengths) - lengths - self.run_starts[order]
        self._above[order[1:]] = self._below[order[:-1]] = lcp_lengths

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte."""
        lengths = np.diff(self._bounds)
        rows = np.argsort(-lengths)
        positions = self._bounds[1:][rows]
        active_counts = np.searchsorted(-lengths[rows], -np.arange(lengths.max()))
        steps = self._steps()
        match_lengths = np.zeros((len(rows), 2), np.int32)
        statistics = np.zeros(self._bounds[-1], np.int32)
        # Traverse all strings in lockstep, longest first, tracking matches with both adjacent rows.
        for n_active in active_counts.tolist():
            step = steps.take(rows[:n_active], axis=0)
            match_lengths = np.where(
                step[:, 1:] < 0, match_lengths[:n_active] + 1, step[:, 1:]
            )
            rows = rows[:n_active] + step[:, 0]
            positions = positions[:n_active] - 1
            statistics[positions] = np.maximum(match_lengths[:, 0], match_lengths[:, 1])
        return statistics

    def _steps(self) -> np.ndarray:
        """Expand runs into a per-row lookup table of LF offsets and run-boundary match lengths."""
        steps = np.full((self.run_lengths.sum(), 3), -1, np.int32)
        steps[:, 0] = np.repeat(self._jump, self.run_lengths)
        steps[self.run_starts, 1] = self._above
        steps[self.run_starts + self.run_lengths - 1, 2] = self._below
        return steps


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique.

    Two ranks and a position are packed into one sort key, which limits the text to 2**21 symbols.
    """
    size = len(text)
    if size > 2**21:
        raise ValueError("the text is too long for one block")
    position_bits = (size - 1).bit_length()
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min((63 - position_bits) // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    positions = np.arange(size)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= text[shift:]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    is_new_rank = np.zeros(size, bool)
    while True:
        keys <<= position_bits
        keys |= positions
        keys.sort()
        np.bitwise_and(keys, (1 << position_bits) - 1, out=order)
        keys >>= position_bits
        if np.not_equal(keys[1:], keys[:-1], out=is_new_rank[1:]).all():
            return order
        ranks[order] = np.cumsum(is_new_rank, dtype=np.int32)
        keys[:] = ranks
        keys <<= position_bits
        keys[: size - prefix_length] |= ranks[prefix_length:]
        prefix_length *= 2


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    return np.sort(values << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length per pair of distinct positions; -1 is the last position."""
    left, right = left % len(text), right % len(text)
    padded = np.pad(text, (0, _MAX_COMPARISON_WIDTH))
    lengths = np.zeros(len(left), np.int32)
    pending = np.arange(len(left))
    offset = 0
    width = 8
    while len(pending):
        windows = sliding_window_view(padded, width)
        mismatches = windows[left[pending] + offset] != windows[right[pending] + offset]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[pending] = offset + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset = offset + width
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return lengths
