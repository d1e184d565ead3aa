"""Word tokenization of Arrow text batches with numpy, operating directly on the UTF-8 bytes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in batches of about this many bytes so that the working arrays fit in the CPU cache.
_BATCH_BYTES = 2**19

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

WHITESPACE = b" \t\n\v\f\r"


def build_byte_classes(separators: bytes, symbols: bytes = b"") -> bytes:
    """Build the lookup table for `split_words`. A word is a run of `symbols` or a run of bytes in neither list."""
    return bytes(
        0 if byte in separators else 2 if byte in symbols else 1 for byte in range(256)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers that diffuses every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the integer ranges [start, start + count) and return each element's range index and value."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + counts - np.cumsum(counts))[range_idx],
    )


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch's words, stored as byte ranges of `data`. Text i spans words `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64_mix(
                chunks + remaining.astype(np.uint64) * 0x9E3779B97F4A7C15
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_idx = np.flatnonzero(self.ends - self.starts > 8)
        range_idx, chunk_idx = expand_ranges(
            np.ones_like(long_idx),
            (self.ends[long_idx] - self.starts[long_idx] - 1) // 8,
        )
        word_idx = long_idx[range_idx]
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]),
        )
        return hashes

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        return np.split(values, self.bounds[1:-1])


def split_words(
    texts: pa.Array, byte_classes: bytes, lower: bool = True
) -> Iterator[TokenizedBatch]:
    """Tokenize consecutive batches of whole texts. `lower` lowercases A-Z. Space must be a separator in `byte_classes`."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    batch_start = 0
    while batch_start < len(texts):
        batch_end = int(
            np.searchsorted(
                cumulative_bytes, cumulative_bytes[batch_start] + _BATCH_BYTES
            )
        )
        batch = [
            text or b""
            for text in texts[batch_start:batch_end].cast(pa.large_binary()).to_pylist()
        ]
        data = b" ".join([b"", *batch, b" " * 8])
        data = data.lower() if lower else data
        class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_idx = np.flatnonzero(class_ids[boundaries])
        starts = boundaries[start_idx]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in batch)])
        yield TokenizedBatch(
            data,
            starts,
            boundaries[start_idx + 1],
            np.searchsorted(starts, text_starts),
        )
        batch_start = batch_end
