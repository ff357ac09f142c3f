"""Best-fit packing of documents into sequences by length patterns fitted to the length histogram.

A pattern is a pair or triple of lengths that fills a sequence. Non-negative least squares finds how often
to repeat each pattern so that together they use up the histogram; repeats are rounded to what is there, and
what is left is packed best-fit. Planning works on counts per length, so its size doesn't grow with the data.
Pieces then take their places by their rank among those of the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import read_texts, releasing
from fieldledger.llm.tokenizing import piece_tokenizer, tokenizer_file
from fieldledger.session import materialize

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
CAPACITY = 2048
STEPS = 150


def filling_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (a, b, c) with a >= b >= c that fill a sequence with lengths that occur; c is 0 for a pair."""
    a, b = np.meshgrid(np.arange(capacity), np.arange(capacity), indexing="ij")
    c = capacity - a - b
    keep = (a >= b) & (b >= c) & (c >= 0) & present[a] & present[b]
    keep &= present[np.maximum(c, 0)] | (c == 0)
    return np.stack((a[keep], b[keep], c[keep]), axis=1)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Repeats x >= 0 that minimise the squared gap between the lengths they use and ``counts``.

    Many fits are equally close. Starting from the pairs that the counts allow leads to one with few, often
    repeated patterns, and keeps short pieces for the long ones that need them.
    """
    size = len(counts)

    def used(x: np.ndarray) -> np.ndarray:
        total = sum(np.bincount(patterns[:, k], x, size) for k in range(3))
        total[0] = 0
        return total

    norm = np.ones(len(patterns))
    for _ in range(20):
        gap = used(norm)
        norm = sum(gap[patterns[:, k]] for k in range(3))
        scale = np.linalg.norm(norm)
        norm /= scale
    pairs = patterns[:, 2] == 0
    x = y = np.where(pairs, np.minimum(counts[patterns[:, 0]], counts[patterns[:, 1]]), 0.0)
    t = 1.0
    for _ in range(steps):
        gap = counts - used(y)
        gap[0] = 0
        step = np.maximum(0, y + sum(gap[patterns[:, k]] for k in range(3)) / (1.05 * scale))
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = step, step + (t - 1) / after * (step - x), after
    return x


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, sequences) that hold the counts per length in ``left``, longest first into the tightest gap."""
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {capacity: []}
    order = [capacity]
    for length in range(capacity, 0, -1):
        need = int(left[length])
        while need:
            room = order[bisect_left(order, length)]
            own, n = rooms[room].pop() if room < capacity else ((), need)
            fits = room // length
            if need >= fits:
                used, times = min(n, need // fits), fits
            else:
                used, times = 1, need
            need -= used * times
            if room < capacity and n > used:
                rooms[room].append((own, n - used))
            if room < capacity and not rooms[room]:
                del rooms[room], order[bisect_left(order, room)]
            rest = room - times * length
            if rest not in rooms:
                rooms[rest] = []
                insort(order, rest)
            rooms[rest].append((own + (length,) * times, used))
    return [x for groups in rooms.values() for x in groups]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, sequences): how to pack ``counts[length]`` pieces of each length into few sequences."""
    left = counts.astype(np.int64).copy()
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    patterns = filling_patterns(left > 0, capacity)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 0.5).astype(np.int64)
        for pattern, times in sorted(zip(patterns[repeats > 0].tolist(), repeats[repeats > 0].tolist(), strict=True),
                                     key=lambda x: -x[1]):
            lengths = tuple(x for x in pattern if x)
            times = min(times, *(int(left[x]) // lengths.count(x) for x in lengths))
            if times:
                plan.append((lengths, times))
                for x in lengths:
                    left[x] -= times
    return plan + best_fit(left, capacity)


class Places:
    """Where the piece of a given length and rank goes."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        rows, first = [], 0
        for lengths, n in plan:
            at = 0
            for length in lengths:
                rows.append((length, n, first, at))
                at += length
            first += n
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        ends = np.cumsum(table[:, 1])
        self.starts = ends - table[:, 1]
        self.sequences, self.offsets = table[:, 2], table[:, 3]
        self.lengths = np.searchsorted(table[:, 0], np.arange(table[:, 0].max(initial=0) + 2))
        self.ends = np.concatenate((self.starts, ends[-1:]))

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of each piece."""
        slot = self.ends[self.lengths[length]] + rank
        at = np.searchsorted(self.starts, slot, "right") - 1
        return self.sequences[at] + slot - self.starts[at], self.offsets[at]


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of each document: its ids and ``end_id``, cut from the end into full sequences if longer.

    ``part`` and ``nth`` number the pieces of a length within the task that made them.
    """

    @releasing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = piece_tokenizer(definition, True), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for low in range(0, len(batch), 256):
                some = batch.slice(low, 256)
                for doc, ids in zip(some.column(0).to_pylist(), tokenizer.encode_all(some.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, end_id).astype("<u4")
                    first = len(ids) % capacity or capacity
                    for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                        start = max(0, end - capacity) if piece else 0
                        rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end]), part, seen[end - start]))
                        seen[end - start] += 1
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece long, start long, length long, ids_crc32 long, part long, nth long")


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``capacity`` tokens; one row a piece.

    A null or empty text is its end id alone. Repeated rows, and rows with a null id, are packed like any
    other. An empty table gives an empty result. Other columns are left aside.
    """
    pieces = materialize(token_pieces(docs, definition, capacity, end_id), "pieces")
    held = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in held.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    places = Places(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = held.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.of(batch.column(3).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).cast(pa.int32()), *batch.columns[2:5], pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(ranked, ["length", "part"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
            .mapInArrow(placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack the ``documents`` table into training sequences."""
    return pack_documents(read_texts(spark, root, "documents", ["doc_id", "text"]), tokenizer_file(TOKENIZER))
