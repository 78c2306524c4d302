"""Words, lines and n-grams of whole Arrow batches of texts, as numpy arrays.

Operators that must look at every word of every document work on a batch at once: the texts'
UTF-8 bytes are one array, words are pairs of offsets into it, and every span gets a 64-bit hash
from one running sum, whatever its length. Hashes are the same on every machine and in every run.
Two different spans share a hash with probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes, so a task's memory does not follow the
# size of Arrow batches. A longer text is one slice.
SLICE_BYTES = 128 << 10

_BASE = 0x9E3779B97F4A7C13
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _translated(data: np.ndarray, table: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), dtype)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_LINE_END = ~byte_set((0x0A, 0x0A))

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """The texts with A-Z in lower case; other characters stay."""
        return Texts(_translated(self.data, _LOWER, np.uint8), self.offsets)

    def spans(self, member: np.ndarray) -> "Spans":
        """Longest runs of bytes for which ``member`` is true; runs end with their text."""
        inside = _translated(self.data, member.tobytes(), bool)
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], inside[:-1]))[: len(inside)]
        after = np.concatenate((inside[1:], [False]))[: len(inside)]
        starts = np.flatnonzero(inside & (edge[:-1] | ~before))
        ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
        return Spans(self, starts, ends, np.searchsorted(self.offsets, starts, "right") - 1)

    def count(self, member: np.ndarray) -> np.ndarray:
        """Bytes of each text for which ``member`` is true."""
        total = np.concatenate(([0], np.cumsum(_translated(self.data, member.tobytes(), bool))))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Spans:
    """Spans of the bytes of ``texts``, in order; ``text`` holds the index of each one's text."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        n = len(self.texts.data)
        sums = np.zeros(n + 1, np.uint64)
        np.multiply(self.texts.data, _power_table(_BASE, n), out=sums[1:])
        np.cumsum(sums, out=sums)
        h = (sums[self.ends] - sums[self.starts]) * _power_table(_BASE_INVERSE, n + 1)[self.starts]
        return mix(h + (self.ends - self.starts).astype(np.uint64))

    def counts(self) -> np.ndarray:
        """Spans of each text."""
        return np.bincount(self.text, minlength=len(self.texts))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs.

    One vectorised sort; for 64-bit integers this is many times faster than ``np.unique``.
    """
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate((np.ones(min(len(values), 1), bool), values[1:] != values[:-1])))
    return values[first], np.diff(np.append(first, len(values)))


class Tally:
    """Counts of 64-bit keys over many arrays, in memory that follows the distinct keys."""

    def __init__(self, limit: int = 2_000_000):
        self.limit, self._keys, self._counts, self._held = limit, [], [], 0

    def add(self, keys: np.ndarray) -> None:
        keys, counts = distinct(keys)
        self._keys.append(keys)
        self._counts.append(counts)
        self._held += len(keys)
        if self._held > self.limit:
            self._merge()

    def _merge(self) -> None:
        keys, counts = np.concatenate(self._keys), np.concatenate(self._counts)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        self._keys, self._counts, self._held = [keys[first]], [np.add.reduceat(counts, first)], len(first)

    @property
    def full(self) -> bool:
        """Whether the distinct keys alone take up half of the limit, so they had better be taken out."""
        return len(self._keys) == 1 and self._held > self.limit // 2

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and counts so far; the tally is empty afterwards."""
        if not self._held:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._merge()
        result = self._keys[0], self._counts[0]
        self._keys, self._counts, self._held = [], [], 0
        return result


def ngrams(hashes: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``n`` neighbours within one text, and the index of each run's first element."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(hashes) - n + 1
    h = np.zeros(size, np.uint64)
    for i in range(n):
        h = h * np.uint64(_BASE) + hashes[i : i + size]
    at = np.flatnonzero(text[:size] == text[n - 1 :])
    return mix(h[at]), at


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Rows of a string column in slices (first row, row after the last, texts); null reads as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
