"""Periodic runs: stretches of a text that repeat themselves, such as looped sentences or tables of one value.

A run of period q holds the same block of words twice, q words apart. So for every power of two b, each aligned block
of b words is looked for in the window where its next copy must start if the period is of about that size. All
copies of a block stand together in the suffix array of the text, and a wavelet matrix over that array gives the
first copy at or after any place. Copies less than half a block apart form a progression: they lie in one run of a
smaller period, and few of them can begin a run of their own. Every candidate period is then extended to both sides
as far as it holds, so only true runs remain.

Many documents are handled at once; ranks begin with the document, so nothing is matched across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import SPACE, WordHasher, scramble, text_slices

LEAST_WORDS = 12
SLICE_BYTES = 1 << 20
SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class WaveletMatrix:
    """Range successors in an array of different whole numbers from 0 to its length."""

    def __init__(self, values: np.ndarray):
        self.bits, self.size = max(1, int(len(values)).bit_length()), len(values)
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            on = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate(([0], np.cumsum(~on, dtype=np.int32))))
            values = np.concatenate((values[~on], values[on]))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of ``least`` or more at places ``low`` to ``high``; the array's size if there is none."""
        below, a, b = np.zeros(len(low), np.int64), low, high
        for k, zeros in enumerate(self.zeros):
            on = least >> (self.bits - 1 - k) & 1 == 1
            left, right = zeros[a], zeros[b]
            below += np.where(on, right - left, 0)
            a, b = np.where(on, zeros[-1] + a - left, left), np.where(on, zeros[-1] + b - right, right)
        none = below >= high - low
        value, a, b = np.zeros(len(low), np.int64), low, high
        for k, zeros in enumerate(self.zeros):
            left, right = zeros[a], zeros[b]
            on = below >= right - left
            below -= np.where(on, right - left, 0)
            value = value << 1 | on
            a, b = np.where(on, zeros[-1] + a - left, left), np.where(on, zeros[-1] + b - right, right)
        return np.where(none, self.size, value)


class Suffixes:
    """The suffix array of many texts, with the ranks of all their stretches of 1, 2, 4, ... words.

    Sorting goes on only where stretches still repeat within a text.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        n = len(words)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.ends = np.repeat(bounds[1:], np.diff(bounds))
        key = text << 32 | np.unique(words, return_inverse=True)[1]
        place = np.argsort(key, kind="stable")
        self.order, key, slot = place.copy(), key[place], np.arange(n)
        self.ranks, self.blocks = [], []
        rank, width = np.full(n + 1, -1, np.int32), 1
        while True:
            first = np.concatenate(([True], key[1:] != key[:-1]))[:len(key)]
            starts = np.flatnonzero(first)
            sizes = np.diff(np.append(starts, len(key)))
            own = np.repeat(slot[starts], sizes)
            rank = rank.copy()
            rank[place] = own
            self.ranks.append(rank)
            again = np.repeat(sizes, sizes) > 1
            place, slot, own, sizes = place[again], slot[again], own[again], np.repeat(sizes, sizes)[again]
            self.blocks.append((place, own, own + sizes))
            if not len(place):
                return
            after = np.minimum(place + width, n)
            key = own.astype(np.int64) << 32 | (np.where(after < self.ends[place], rank[after], -1) + 1)
            by = np.argsort(key, kind="stable")
            place, key = place[by], key[by]
            self.order[slot] = place
            width *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        shared = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            shared += (self.ranks[k][a + shared] == self.ranks[k][b + shared]).astype(np.int64) << k
        return shared

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, for ``a`` before ``b`` in one text."""
        shared = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            x, y = a - shared - (1 << k), b - shared - (1 << k)
            shared += ((x >= 0) & (self.ranks[k][np.maximum(x, 0)] == self.ranks[k][np.maximum(y, 0)])).astype(np.int64) << k
        return shared


def _candidates(texts: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of block copies that may be a period apart."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(texts.blocks) < 2 or not len(texts.blocks[1][0]):
        return places[0], periods[0]
    repeated = np.zeros(len(texts.order), bool)
    repeated[texts.blocks[1][0]] = True
    slots = np.flatnonzero(repeated[texts.order])
    index = np.searchsorted(slots, np.arange(len(texts.order) + 1))
    known = np.flatnonzero(repeated)
    matrix = WaveletMatrix(np.searchsorted(known, texts.order[slots]))
    known = np.append(known, 1 << 40)

    def copy_from(low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        return known[matrix.successor(low, high, np.searchsorted(known[:-1], place))]

    for k in range(1, len(texts.blocks)):
        width = 1 << k
        block, low, high = texts.blocks[k]
        aligned = block % width == 0
        block, low, high = block[aligned], index[low[aligned]], index[high[aligned]]
        start, end = block + (1 if k == 1 else 2 * width - 1), block + 4 * width - 2
        while len(block):
            copy = copy_from(low, high, start)
            live = copy <= end
            block, low, high, end, copy = (x[live] for x in (block, low, high, end, copy))
            if not len(block):
                break
            step = copy_from(low, high, copy + 1) - copy
            row = (2 * step <= width) & (k > 1)
            places.append(block[~row])
            periods.append((copy - block)[~row])
            start = copy + 1
            if row.any():
                a, b, by = block[row], copy[row], step[row]
                a_end, b_end = a + by + texts.ahead(a, a + by), b + by + texts.ahead(b, b + by)
                a_start, b_start = a - texts.behind(a, a + by), b - texts.behind(b, b + by)
                start[row] = b_end - width + 1
                other = a_end != b_end
                # Runs that overlap may share a period for each copy, others only where their ends agree.
                copies = np.where(other & (b_start <= a_end), (np.minimum(b_end - width, end[row]) - b) // by + 1, 0)
                nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                places += [np.repeat(a, copies), a[other], a[other]]
                periods += [np.repeat(b - a, copies) + nth * np.repeat(by, copies), (b_end - a_end)[other], (b_start - a_start)[other]]
    place, period = np.concatenate(places), np.concatenate(periods)
    fine = (period > 0) & (place + period < texts.ends[place])
    return place[fine], period[fine]


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs of ``least`` words or more in texts given as word hashes, by start and period."""
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    texts = Suffixes(words, bounds)
    place, period = _candidates(texts)
    start = place - texts.behind(place, place + period)
    end = place + period + texts.ahead(place, place + period)
    long = end - start >= np.maximum(least, 2 * period)
    start, end, period = start[long], end[long], period[long]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    first = np.concatenate(([True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])))[:len(start)]
    start, end, period = start[first], end[first], period[first]
    by = np.lexsort((period, start))
    return start[by], end[by], period[by]


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed): the runs of every text, and the text with each run cut down to its first period.

    Words are parted by ASCII white space and compared exactly. A run is a stretch of at least ``least`` words (5 or
    more) and two periods that can't be made longer; it is given by its first word, its length and its smallest
    period. Words of ``collapsed`` are joined by one space. A null or blank text has no runs and an empty ``collapsed``.
    Rows that repeat an id each give a row, a null id stays null, and an empty table gives an empty result. Other
    columns are left aside.
    """
    if least < 5:
        raise ValueError("runs of fewer than 5 words aren't looked for")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACE)
        hasher.codes = scramble(np.arange(1, 257, dtype=np.uint64))  # here case counts
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                words, bounds = hasher.words(data, offsets)
                start, end, period = find_runs(words, bounds, least)
                cuts = np.searchsorted(start, bounds)
                text_of, data = np.searchsorted(bounds, start, "right") - 1, data.tobytes()
                texts = []
                for k in range(high - low):
                    own = data[offsets[k]:offsets[k + 1]].split()
                    if cuts[k] < cuts[k + 1]:
                        depth = np.zeros(len(own) + 1, np.int64)
                        here = slice(cuts[k], cuts[k + 1])
                        np.add.at(depth, start[here] + period[here] - bounds[k], 1)
                        np.add.at(depth, end[here] - bounds[k], -1)
                        own = [own[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                    texts.append(b" ".join(own))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[text_of], end - start, period)],
                                                  names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), runs),
                     pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(found, SCHEMA)


def run_digests(found: DataFrame) -> DataFrame:
    """One row per text of ``periodic_runs``: how many runs, the longest of them, and hashes of runs and collapsed text."""
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    found = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    length, period = -F.col("longest.less"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
