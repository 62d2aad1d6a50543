"""Words of many texts as flat numpy arrays.

Texts arrive as Arrow string columns, whose bytes lie one after another in a
single buffer.  Splitting and hashing work on that buffer, so no Python object
is made per word.  Word classes are given by byte: every class used here treats
all non-ASCII characters alike, so bytes of UTF-8 can be tested one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Separators of the class ``[^\x20\x09-\x0D]+``: ASCII white space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Upper-case A-Z to lower case; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes hashed at a time; keeps the tables of powers in the processor's cache.
_BLOCK = 1 << 16

_rng = np.random.Generator(np.random.PCG64(20260301))
_BYTE_CODES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@dataclass(frozen=True)
class Words:
    """Words of a run of texts.

    Text ``i`` lies in ``data[bounds[i]:bounds[i + 1]]``.  ``start`` and ``end`` are
    byte positions of words; those of text ``i`` are numbers ``first[i]`` to
    ``first[i + 1] - 1``.
    """

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes; equal words have equal hashes everywhere."""
        out = np.empty(len(self.start), dtype=np.uint64)
        i = 0
        while i < len(out):
            begin = int(self.start[i])
            j = max(i + 1, int(np.searchsorted(self.end, begin + _BLOCK - 1, side="right")))
            stop = int(self.end[j - 1])
            long = stop - begin >= _BLOCK
            up = _powers(_BASE, stop - begin) if long else _UP[: stop - begin]
            sums = np.zeros(stop - begin + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[self.data[begin:stop]] * up, out=sums[1:])
            at = self.start[i:j] - begin
            out[i:j] = (sums[self.end[i:j] - begin] - sums[at]) * _DOWN[at]
            i = j
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts; null counts as empty."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(bounds) == 0:
        bounds = np.zeros(1, dtype=np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, separators: np.ndarray = SPACES, *, lower: bool = False) -> Words:
    """Split every text at the separator bytes; ``lower`` turns A-Z into a-z first."""
    data, bounds = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(data, bounds, start, np.flatnonzero(closes) + 1, np.searchsorted(start, bounds))


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python in batches of ``rows``.

    Spark's default of 10,000 rows suits short values.  As many documents, and what is
    made of them, fill a good part of an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def slices(texts: pa.Array, max_bytes: int = 1_000_000) -> Iterator[pa.Array]:
    """Cut a string column into runs of about ``max_bytes``, at least one text each.

    Working arrays are several times as large as the text, so this bounds a
    task's memory whatever the batch size is.
    """
    _, bounds = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + max_bytes, side="right")) - 1)
        yield texts.slice(i, j - i)
        i = j


def runs(first: np.ndarray, width: int) -> np.ndarray:
    """Positions where a window of ``width`` words starts and stays inside its text."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    skipped = np.concatenate(([0], np.cumsum(counts)))[:-1]
    return np.arange(int(counts.sum())) + np.repeat(first[:-1] - skipped, counts)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``; empty ranges give 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, how often it occurs in all, and whether an equal key stands before it."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    at = np.flatnonzero(new)
    count, later = np.empty(len(keys), dtype=np.int64), np.empty(len(keys), dtype=bool)
    count[order] = np.repeat(np.diff(np.append(at, len(keys))), np.diff(np.append(at, len(keys))))
    later[order] = ~new
    return count, later
