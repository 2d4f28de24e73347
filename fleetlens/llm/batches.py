"""Words of many texts at once, as numpy arrays over the bytes of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at a time; one longer text is taken alone.
CHUNK_BYTES = 1 << 20

#: Bytes between words, and each byte with A-Z in lower case.
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Odd factors of the rolling hash and of the mixing steps.
_BASE, _MIX, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; different ones stay different."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


class Texts:
    """Some rows of a batch: `rows`, their folded bytes, and where each text begins and ends in them."""

    def __init__(self, rows: pa.RecordBatch, column: str):
        text = pc.fill_null(rows.column(column).cast(pa.large_string()), "")
        _, offsets, data = text.buffers()
        self.bounds = np.frombuffer(offsets, np.int64, len(text) + 1, text.offset * 8)
        first, last = (int(self.bounds[0]), int(self.bounds[-1])) if len(text) else (0, 0)
        raw = np.frombuffer(data, np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
        self.rows, self.bytes, self.bounds = rows, _LOWER[raw], self.bounds - first

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words begin and end, and how many there are before each text and in all."""
        inside = np.zeros(len(self.bytes) + 2, bool)
        inside[1:-1] = ~_SPACE[self.bytes]
        begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        # A text's edge ends a word even where the next text follows without a space.
        edges = self.bounds[(self.bounds > 0) & (self.bounds < len(self.bytes))]
        edges = edges[inside[edges] & inside[edges + 1]]
        begins[edges] = ends[edges] = True
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
        return begins, ends, np.searchsorted(begins, self.bounds)

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal ones."""
        n = len(self.bytes)
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((self.bytes + np.uint64(1)) * powers[:n], out=sums[1:])
        powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]))
        return mix((sums[ends] - sums[begins]) * powers[begins])


def texts(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The batches' rows in pieces of at most about `size` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece, begin = np.cumsum(lengths, dtype=np.int64) // size, 0
        for end in [*(np.flatnonzero(np.diff(piece)) + 1), len(lengths)]:
            if end > begin:
                yield Texts(batch.slice(begin, end - begin), column)
            begin = end


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `n` words; a shorter text is one run."""
    joined = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        joined = mix(joined * _STEP + words[k:k + len(joined)])
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            yield np.unique(joined[a:b - n + 1])
        elif b > a:
            h = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                h = mix(h * _STEP + w)
            yield h
        else:
            yield np.empty(0, np.uint64)
