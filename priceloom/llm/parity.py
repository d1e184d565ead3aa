"""Shingle sets and their parity sketches.

Each shingle flips the sketch bit selected by its hash. Shingles common to two sets cancel out, so the
Hamming distance between their sketches is at most the size of their symmetric difference.
The sketch is used in two forms:

- Split into segments, each represented by the XOR of its hashes. Sets that differ in d shingles differ in at
  most d segments, so by the pigeonhole principle any d + 1 segments include one on which they agree.
- Folded to a few bits per shingle, so that many candidate pairs can be pruned with a popcount.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from priceloom.llm.words import (
    WHITESPACE,
    build_byte_classes,
    expand_ranges,
    splitmix64_mix,
    split_words,
)

# The bits of a segment key that encode its size band.
BAND_MASK = 31

# Use more segments than the pigeonhole principle requires, so prefix filtering can skip a set's most frequent ones.
_SEGMENT_SLACK_FACTOR = 1.25

_FOLDED_BITS_PER_DIFFERENCE = 16
_BYTE_CLASSES = build_byte_classes(WHITESPACE)
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in `words`, and the minimum Jaccard similarity in `percent` for two texts to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie above 0 and within 100"
            )

    def bands(self, size: int) -> range:
        """Return the size bands to search for matches. Band b covers pairs whose smaller set has up to 2^b shingles."""
        min_match_size = -(-size * self.percent // 100)
        return (
            range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)
            if size
            else range(0)
        )

    def slack(self, size: int, band: int) -> int:
        """Return the maximum size of the symmetric difference between a set and a match in this band."""
        return min(size, 2**band) * (100 - self.percent) // self.percent

    def pair_slack(self, total_size: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum size of the symmetric difference of two matching sets, given the sum of their sizes."""
        return total_size * (100 - self.percent) // (100 + self.percent)

    def n_segments(self, band: int) -> int:
        """Return the number of segments per sketch in a band."""
        return math.ceil(_SEGMENT_SLACK_FACTOR * (self.slack(2**band, band) + 1))


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. A too-short text is one shingle, or none if empty."""
    for batch in split_words(texts, _BYTE_CLASSES):
        for word_hashes in batch.per_text(batch.hashes()):
            n_shingles = max(len(word_hashes) - shingle_size + 1, 1)
            shingles = word_hashes[:n_shingles]
            for offset in range(1, min(shingle_size, len(word_hashes))):
                shingles = (
                    shingles * _GOLDEN_RATIO_64
                    + word_hashes[offset : offset + n_shingles]
                )
            shingles = np.sort(splitmix64_mix(shingles))
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def segment_keys(
    shingles: np.ndarray, band: int, similarity: SimilarityConfig
) -> np.ndarray:
    """Return one key per segment of a sorted set's sketch. Sets that agree on a segment have the same key for it."""
    n_segments = similarity.n_segments(band)
    lower_bounds = np.arange(n_segments, dtype=np.uint64) * (2**64 // n_segments)
    prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
    np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
    boundary_xor = prefix_xor[
        np.append(np.searchsorted(shingles, lower_bounds), len(shingles))
    ]
    keys = (
        (boundary_xor[1:] ^ boundary_xor[:-1]) + lower_bounds * _GOLDEN_RATIO_64
    ).view(np.int64)
    return keys & ~BAND_MASK | band


def folded_sketch(shingles: np.ndarray, n_words: int) -> np.ndarray:
    """Return a set's parity sketch, folded to `n_words` 64-bit words."""
    flip_counts = np.bincount(
        (shingles % (64 * n_words)).astype(np.intp), minlength=64 * n_words
    )
    return np.packbits(flip_counts & 1).view(np.uint64)


class _Sketches:
    """The sizes and folded sketches of a block of sets."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: SimilarityConfig):
        self.similarity = similarity
        self.sizes = np.array([len(shingles) for shingles in sets])
        n_words = (
            _FOLDED_BITS_PER_DIFFERENCE
            * int(similarity.pair_slack(2 * self.sizes.max()))
            // 64
            + 1
        )
        self.bits = np.stack([folded_sketch(shingles, n_words) for shingles in sets])

    def near(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the `candidates` within the allowed Hamming distance of the set at index `query`."""
        distances = np.bitwise_count(self.bits[candidates] ^ self.bits[query]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[
            distances
            <= self.similarity.pair_slack(self.sizes[query] + self.sizes[candidates])
        ]


def cluster_block(
    sets: Sequence[np.ndarray], labels: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, list[tuple[int, int, float]]]:
    """Merge the clusters of matching sets in a block. Return each set's minimum label and the edges that merged them.

    A pair is verified only if its sketches are close enough and it isn't already connected, so a cluster
    of near duplicates needs about one verification per member.
    """
    sketches = _Sketches(sets, similarity)
    labels = labels.copy()
    edges = []
    for i, shingles in enumerate(sets):
        for j in sketches.near(
            i, i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        ).tolist():
            if labels[j] != labels[i]:
                total_size = len(shingles) + len(sets[j])
                overlap = len(np.intersect1d(shingles, sets[j], assume_unique=True))
                if total_size - 2 * overlap <= similarity.pair_slack(total_size):
                    min_label, max_label = sorted((labels[i], labels[j]))
                    labels[labels == max_label] = min_label
                    edges.append((i, j, overlap / (total_size - overlap)))
    return labels, edges


def sum_neighbour_weights(
    sets: Sequence[np.ndarray],
    weights: np.ndarray,
    pair_mask: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Sum the weights of each set's matches in a block, considering only the pairs selected by the `pair_mask` matrix.

    The block's shingles are dictionary-encoded, so a set is verified against all its candidates in one table lookup.
    """
    sketches = _Sketches(sets, similarity)
    weight_sums = np.zeros(len(sets), np.int64)
    sizes = sketches.sizes
    offsets = np.cumsum(sizes) - sizes
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    last_seen_in = np.full(len(vocabulary), -1, np.int32)
    for i in np.flatnonzero(pair_mask.any(axis=1)).tolist():
        candidates = sketches.near(i, np.flatnonzero(pair_mask[i]))
        last_seen_in[shingle_ids[offsets[i] : offsets[i] + sizes[i]]] = i
        candidate_indices, positions = expand_ranges(
            offsets[candidates], sizes[candidates]
        )
        overlaps = np.bincount(
            candidate_indices[last_seen_in[shingle_ids[positions]] == i],
            minlength=len(candidates),
        )
        total_sizes = sizes[i] + sizes[candidates]
        matches = candidates[
            total_sizes - 2 * overlaps <= similarity.pair_slack(total_sizes)
        ]
        weight_sums[i] += weights[matches].sum()
        weight_sums[matches] += weights[i]
    return weight_sums
