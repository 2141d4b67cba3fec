"""Vectorized word arithmetic over Arrow batches of texts.

A word is a maximal run of bytes other than ASCII blanks (space, tab to
carriage return).  Word and window hashes come from wrapping prefix sums, so
each costs a few array operations whatever its length, and equal words or word
sequences hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_KEPT: list[Callable] = []  # what kept_by_worker made


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base & _MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_pair(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``n``."""
    size = max(1 << 16, 1 << max(n, 1).bit_length())
    return _powers(base, size)[:n], _powers(pow(base, -1, 1 << 64), size)[:n]


class Hashed:
    """Prefix sums over a sequence of codes: ``span(a, b)`` hashes each
    subsequence [a, b) so that equal subsequences hash alike."""

    def __init__(self, codes: np.ndarray, base: int = _WORD_BASE):
        up, self._down = _power_pair(base, len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def span(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((self._sums[b] - self._sums[a]) * self._down[a])

    def windows(self, k: int) -> np.ndarray:
        """The hash of every ``k`` consecutive codes."""
        n = len(self._sums) - k
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[k:] - self._sums[:n]) * self._down[:n])


class Texts:
    """A slice of an Arrow batch with the words of one text column located.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of row i
    are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, batch: pa.RecordBatch, column: str):
        self.batch = batch
        self.data, self.offsets = text_bytes(batch.column(column))
        word = ~BLANKS[self.data]
        begins, closes = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(word))]
        begins[inner] |= word[inner]
        closes[inner - 1] |= word[inner - 1]
        self.is_word = word
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def word_hashes(self) -> np.ndarray:
        codes = _BYTE_CODES[self.data]
        return Hashed(codes, _BYTE_BASE).span(self.starts, self.ends)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each row's offset;
    nulls count as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def kept_by_worker(make: Callable) -> Callable:
    """``make``, with its last value kept for later tasks of a Python worker.

    Spark hands its workers on from job to job, so a large value would take memory
    beside all work that follows.  ``slices`` drops it where it isn't asked for."""
    kept = lru_cache(maxsize=1)(make)
    _KEPT.append(kept)
    return kept


def slices(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 1 << 20, keep: Callable | None = None
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text, so that work
    arrays stay small; a longer text has a slice of its own.  Of what earlier tasks
    left in this worker (``kept_by_worker``) only the value of ``keep`` stays."""
    for kept in _KEPT:
        if kept is not keep:
            kept.cache_clear()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()  # else what is free stays with this process
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            past = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes, "right"))
            past = max(past, at + 1)
            yield batch.slice(at, past - at)
            at = past


def sliding(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """``of`` (np.minimum or np.maximum) over every ``width`` neighbours."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = of(out[: len(out) - step], out[step:])
        done += step
    return out


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any of the spans [start, end)."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0
