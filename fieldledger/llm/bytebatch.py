"""Numpy views of Arrow text columns: slices of bounded size, word hashes and word shingles.

The helpers work on the UTF-8 bytes of a whole batch at once, so no Python string is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldledger.sources.tables import read_table

BATCH_ROWS = 1000
SLICE_BYTES = 1 << 19
UPPER = np.arange(ord("A"), ord("Z") + 1)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
"""The separators of words split at ASCII white space."""

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def release_memory() -> None:
    """Hand freed memory back to the system; a worker that waits for its next task would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``of``, a function over a task's batches, with its memory handed back when the task ends."""

    @wraps(of)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from of(batches)
        release_memory()

    return wrapped


def read_texts(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A landed table whose rows hold whole texts; Python workers get them in batches of few rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return read_table(spark, root, name, columns)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; a null row is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into (first row, end row, bytes, row offsets) of at most ``limit`` bytes.

    A row longer than the limit comes alone and whole.
    """
    data, offsets = text_buffer(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that near values end far apart."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


class WordHasher:
    """Hashes every word of a byte buffer, ASCII case ignored.

    A word is a maximal run of bytes that ``separator`` (256 booleans) doesn't mark. Its hash comes from
    a running polynomial sum over the buffer, so the cost per byte doesn't depend on word lengths.
    """

    def __init__(self, separator: np.ndarray):
        self.separator = separator
        self.codes = scramble(np.arange(1, 257, dtype=np.uint64))
        self.codes[UPPER] = self.codes[UPPER + 32]
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            n = max(n, 2 * len(self.powers))
            inverse = pow(_BASE, -1, 1 << 64)
            factors = np.full(n, _BASE & _MASK, np.uint64)
            factors[0] = 1
            self.powers = np.multiply.accumulate(factors)
            factors[1:] = inverse
            self.inverses = np.multiply.accumulate(factors)

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word, words before each row's start) for rows given by offsets."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        self._grow(len(data) + 1)
        inside = ~self.separator[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
        ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:len(data)], out=sums[1:])
        hashes = scramble((sums[ends] - sums[starts]) * self.inverses[starts])
        return hashes, np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``width`` words, runs before each row's start).

    A row of fewer words, but not none, gives one run of all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(runs)))
    first = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    last = np.repeat(bounds[1:], runs)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    for k in range(width):
        factor = np.uint64((2 * k + 3) * _BASE & _MASK | 1)
        total += np.where(first + k < last, padded[first + k] * factor, np.uint64(0))
    return scramble(total), out_bounds
