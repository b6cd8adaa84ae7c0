"""Vectorized helpers for splitting a few megabytes of text into words and hashing them within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
# Arrays built from this much text fit in the CPU cache, and their memory is reused.
CACHED_BYTES = 128 << 10

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_BYTES = 32
_ROLLING_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into slices of about ``slice_bytes`` to limit downstream memory use.

    Workers are reused across tasks, so unused Arrow pool memory is released after the last slice.
    """
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(find_group_bounds(offsets // slice_bytes)):
        yield texts[start:end]
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_group_bounds(labels: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal labels, followed by the final end index."""
    changes = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(labels)]])
        if len(labels)
        else np.zeros(1, np.int64)
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each range ``i`` into ``counts[i]`` integers from ``starts[i]``. Return the range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_offsets(counts)[:-1], counts
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each range of ``values`` into one binary value, which Spark transfers much faster than an array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and its bounds. Inverse of ``to_binary``."""
    if not len(packed):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    packed = packed.cast(pa.large_binary())
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    offsets = np.frombuffer(packed.buffers()[1], np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(packed.buffers()[2], np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def texts_to_bytes(
    texts: pa.Array | pa.ChunkedArray, terminator: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of all texts, each followed by ``terminator``. Nulls are treated as empty."""
    return from_binary(
        pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", terminator
        ),
        np.uint8,
    )


def to_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte sliding window at each offset of ``data`` as a little-endian uint64."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    values ^= values >> 31
    return values


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    windows = to_uint64_windows(data)
    lengths = ends - starts
    salts = mix64(np.arange(_MAX_VECTORIZED_BYTES + 1) + ((seed + 1) << 32))
    hashes = mix64(
        salts.take(lengths, mode="clip")
        ^ (windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : ends[index]], seed
        )
    return hashes


class WordSpans:
    """The words in a batch of texts, stored as byte ranges of ``data`` with a newline appended to each text.

    Text ``i`` starts at byte ``offsets[i]`` and contains the words from ``bounds[i]`` to ``bounds[i + 1]``.
    Words are split on ASCII whitespace or, given an ``alphabet`` lookup table, are runs of the bytes it allows.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, alphabet: np.ndarray | None = None
    ):
        self.data, self.offsets = texts_to_bytes(texts, b"\n")
        is_word_byte = (
            (self.data != 32) & (self.data - 9 > 4)
            if alphabet is None
            else alphabet[self.data]
        )
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends, seed)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and starting word index of every sliding window of ``size`` words within a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def covered(self, window_starts: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the words covered by any of the windows. ``window_starts`` must be distinct."""
        deltas = np.zeros(len(self.starts) + 1, np.int32)
        deltas[window_starts] += 1
        deltas[window_starts + size] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the line boundaries as byte offsets and as word indices."""
        offsets = np.concatenate([[0], np.flatnonzero(self.data == 10) + 1])
        return offsets, np.searchsorted(self.starts, offsets)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        return to_binary(self.data, np.append(self._edges, len(self.data))).take(
            2 * indices
        )

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the byte ranges removed. Ranges must be sorted, disjoint and end in whitespace."""
        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        retained = self.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        offsets = (
            self.offsets
            - sizes_to_offsets(ends - starts)[np.searchsorted(starts, self.offsets)]
        )
        return pc.binary_replace_slice(
            to_binary(retained, offsets), -1, len(retained), b""
        ).view(pa.string())


class RollingHasher:
    """Polynomial rolling hash of any word range in constant time. Seeds 0 and 1 give independent hashes."""

    def __init__(self, words: WordSpans, seed: int = 0):
        base = _ROLLING_HASH_BASES[seed]
        count = len(words.starts)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(
            words.hashes(seed) * np.cumprod(np.full(count, base, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.cumprod(np.full(count + 1, pow(base, -1, 1 << 64), np.uint64))

    def part(
        self, start: np.ndarray, end: np.ndarray, offset: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the partial hash of words ``[start, end)`` when placed ``offset`` words into a sequence."""
        return (self._sums[end] - self._sums[start]) * self._shifts[start - offset]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(self.part(start, end))
