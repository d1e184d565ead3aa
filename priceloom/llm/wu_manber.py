"""Multi-pattern search over sequences of word ids.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). A cursor hashes the last block of
words in its current window. A shift table gives the distance it can advance without missing a match.
When the shift is zero, the candidate patterns in the block's hash bucket are verified word by word.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from priceloom.llm.words import expand_ranges

BLOCK_WORDS = 3

# The text is split into lanes with one cursor each, so numpy can advance all cursors in one vectorized step.
_LANE_WORDS = 128


def _hash(rows: np.ndarray, bits: int) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (
            (hashes >> 32) ^ hashes ^ column.astype(np.uint64)
        ) * 0x9E3779B97F4A7C15
    return (hashes >> (64 - bits)).astype(np.int64)


def _bucket_keys(rows: np.ndarray, bits: int) -> np.ndarray:
    """Pack the last block's hash (the bucket) into the high bits and the prefix hash (its sort key) into the low bits."""
    return _hash(rows[:, -BLOCK_WORDS:], bits) << 32 | _hash(rows[:, :-BLOCK_WORDS], 32)


@dataclass(frozen=True)
class Matcher:
    """Wu-Manber lookup tables for distinct, equal-length `patterns`, one pattern per row."""

    patterns: np.ndarray
    bits: int
    shifts: np.ndarray
    bucket_keys: np.ndarray
    bucket_patterns: np.ndarray

    @classmethod
    def build(cls, patterns: np.ndarray) -> "Matcher":
        """Build a matcher, sizing the shift table so that most entries keep the maximum shift."""
        length = patterns.shape[1]
        block_size = min(BLOCK_WORDS, length)
        bits = min((16 * patterns.size).bit_length(), 24)
        shifts = np.full(2**bits, min(length - block_size + 1, 255), np.uint8)
        for end in range(block_size, length + 1):
            shifts[_hash(patterns[:, end - block_size : end], bits)] = min(
                length - end, 255
            )
        keys = _bucket_keys(patterns, bits)
        order = np.argsort(keys).astype(np.int32)
        return cls(patterns, bits, shifts, keys[order], order)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and `patterns` row index of every match, including overlapping matches."""
        if len(words) < self.patterns.shape[1]:
            return np.empty(0, np.intp), np.empty(0, np.intp)
        windows = sliding_window_view(words, self.patterns.shape[1])
        candidates = self._stops(windows)
        keys = _bucket_keys(windows[candidates], self.bits)
        first_entry = np.searchsorted(self.bucket_keys, keys)
        candidate_idx, entries = expand_ranges(
            first_entry, np.searchsorted(self.bucket_keys, keys, "right") - first_entry
        )
        starts = candidates[candidate_idx]
        pattern_idx = self.bucket_patterns[entries]
        is_match = (windows[starts] == self.patterns[pattern_idx]).all(axis=1)
        return starts[is_match], pattern_idx[is_match]

    def _stops(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate windows that the shift table cannot rule out."""
        cursors = np.arange(0, len(windows), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(windows))
        candidates = []
        while len(cursors):
            shifts = self.shifts[_hash(windows[cursors, -BLOCK_WORDS:], self.bits)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)
