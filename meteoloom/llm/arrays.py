"""Whole-batch text arithmetic on numpy arrays.

Tasks receive documents as Arrow batches. These helpers view a batch's UTF-8
bytes without copying them, find words, and hash words and windows with
prefix sums, so no Python loop runs over characters or words.

A polynomial hash modulo 2**64 of any slice follows from two prefix sums and
the modular inverse of the multiplier; a final mix spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a task works on at once: its arrays take some fifty times as much memory, which a worker keeps for the next task.
CHUNK_BYTES = 1 << 19
#: The same where each piece is stored or sent as a block of its own, and more blocks would cost more than memory.
BLOCK_BYTES = 1 << 21
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A") : ord("Z") + 1] += 32


def byte_set(chars: bytes, inverse: bool = False) -> np.ndarray:
    """Lookup table: true at the given byte values, or at all others."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return ~table if inverse else table


NON_SPACE = byte_set(WHITE_SPACE, inverse=True)
ALPHANUMERIC = byte_set(
    bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), inverse=True
)


class _Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)

            def powers(base: int) -> np.ndarray:
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)

            cls.up, cls.down = powers(_MULTIPLIER), powers(pow(_MULTIPLIER, -1, 1 << 64))
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_slices(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of values[start:end] for each pair; values are non-zero uint64."""
    up, down = _Powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte slice."""
    return hash_slices(_BYTE_VALUES[data], starts, ends)


class Texts:
    """UTF-8 texts of one batch end to end: ``data`` bytes, text i at ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and len(column) else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the sorted byte positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))


class Words:
    """Maximal runs of word bytes; text i holds words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Texts, word_bytes: np.ndarray, fold: bool = False):
        self.data = FOLD[texts.data] if fold else texts.data
        inside = word_bytes[self.data]
        firsts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[firsts] = inside[firsts]
        closes[:-1] &= ~inside[1:]
        lasts = firsts[1:] - 1
        closes[lasts] = inside[lasts]
        self.inside = inside
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends) | np.uint64(1)

    def windows(self, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        left = np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))
        first = np.flatnonzero(left >= size)
        return first, hash_slices(values, first, first + size)


def repeated(keys: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Mask of the keys that occur more than once (or only those after the first)."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    mask = np.zeros(len(keys), bool)
    mask[order] = same[:-1] if later_only else same[:-1] | same[1:]
    return mask


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of length n that is true inside any of the half-open spans."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values."""
    steps = np.diff(mask.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end
