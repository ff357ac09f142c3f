"""Benchmark passages in training text, found through a positional inverted index.

The index holds every word of the training text. It is stored as segments, each the postings of a few
megabytes of whole documents: sorted word hashes and the ascending positions of each. A test item's windows of
consecutive words are looked up in every segment: the positions of a window's rarest word, less its place in
the window, are intersected with those of the next rarest, until the phrase stands or no position is left.
With ``slop`` a word may stand that many places off, which finds near phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import UPPER, WordHasher, read_texts, releasing, text_slices
from fieldledger.session import materialize

WINDOW = 10
SEGMENT_BYTES = 1 << 20
ITEM_BLOCK = 20_000
"""Test items looked up at a time; more come in further blocks, each broadcast by itself."""

SEPARATOR = np.ones(256, bool)
SEPARATOR[[*range(0x30, 0x3A), *UPPER, *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def phrase_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of whole texts, one row a segment: documents, their word bounds, words and positions."""

    @releasing
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATOR)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), SEGMENT_BYTES):
                words, bounds = hasher.words(data, offsets)
                order = np.argsort(words, kind="stable")
                terms, starts = np.unique(words[order], return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[low:high].to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([x.tobytes()], pa.binary()) for x in
                       (bounds.astype(np.int64), terms, starts.astype(np.int32), order.astype(np.int32)))],
                    names=["doc_ids", "bounds", "terms", "starts", "positions"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(
        postings, "doc_ids array<long>, bounds binary, terms binary, starts binary, positions binary")


class Windows:
    """The windows of some test items: word hashes, widths and items."""

    def __init__(self, ids: list[str | None], texts: pa.Array, width: int = WINDOW):
        hasher, rows, sizes, items = WordHasher(SEPARATOR), [], [], []
        for low, _, data, offsets in text_slices(texts):
            words, bounds = hasher.words(data, offsets)
            for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                size = min(width, end - start)
                for at in range(start, end - size + 1 if size else start):
                    rows.append(np.pad(words[at:at + size], (0, width - size)))
                    sizes.append(size)
                    items.append(low + i)
        self.ids = ids
        self.words = np.array(rows, np.uint64).reshape(-1, width)
        self.sizes, self.items = np.array(sizes, np.int64), np.array(items, np.int64)


def item_blocks(items: DataFrame, item_id: str = "item_id", text: str = "text", width: int = WINDOW) -> list[Broadcast]:
    """The items' windows as broadcasts of at most ITEM_BLOCK items each."""
    context, ids, texts, blocks = items.sparkSession.sparkContext, [], [], []
    for row in items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == ITEM_BLOCK:
            blocks.append(context.broadcast(Windows(ids, pa.array(texts, pa.string()), width)))
            ids, texts = [], []
    return [*blocks, context.broadcast(Windows(ids, pa.array(texts, pa.string()), width))] if ids else blocks


class Segment:
    """One segment of the index."""

    def __init__(self, bounds: np.ndarray, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray):
        self.bounds, self.terms, self.positions = bounds, terms, positions
        self.starts = np.append(starts, len(positions)).astype(np.int64)
        self.counts = np.diff(self.starts)
        self.postings = np.repeat(np.arange(len(terms)), self.counts) << 32 | positions

    def find(self, windows: Windows, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(window, position of its first word) wherever a window occurs within one document."""
        none = np.zeros(0, np.int64)
        if not len(self.terms) or not len(windows.sizes):
            return none, none
        width = windows.words.shape[1]
        used = np.arange(width) < windows.sizes[:, None]
        term = np.minimum(np.searchsorted(self.terms, windows.words), len(self.terms) - 1)
        window = np.flatnonzero(((self.terms[term] == windows.words) | ~used).all(axis=1))
        term, used = term[window], used[window]
        count = np.where(used, self.counts[term], np.iinfo(np.int64).max)
        rarest = np.argsort(count, axis=1, kind="stable")
        row = np.arange(len(window))
        first = term[row, rarest[:, 0]]
        each = self.counts[first]
        row = np.repeat(row, each)
        at = np.repeat(self.starts[first] - np.cumsum(each) + each, each) + np.arange(len(row))
        start = self.positions[at].astype(np.int64) - rarest[row, 0]
        for k in range(1, width):
            place = rarest[row, k]
            sought = term[row, place] << 32
            wanted = np.maximum(start + place - slop, 0)
            found = self.postings[np.minimum(np.searchsorted(self.postings, sought | wanted), len(self.postings) - 1)]
            keep = ~used[row, place] | (found >= (sought | wanted)) & (found <= sought + start + place + slop)
            row, start = row[keep], start[keep]
        if slop:
            # The nearest words found may belong to a neighbouring document: look for all again within the rarest one's.
            doc = np.searchsorted(self.bounds, start + rarest[row, 0], "right") - 1
            low, end = self.bounds[doc], self.bounds[doc + 1]
            fine = np.ones(len(row), bool)
            for place in range(width):
                sought = term[row, place] << 32
                wanted = sought | np.maximum(start + place - slop, low)
                found = self.postings[np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)]
                fine &= ~used[row, place] | (found >= wanted) & (found <= sought + np.minimum(start + place + slop, end - 1))
            row, start, low, end = row[fine], start[fine], low[fine], end[fine]
            # A window that would reach out of its document is moved into it.
            size = np.minimum(windows.sizes[window[row]], end - low)
            return window[row], np.clip(start, low, end - size)
        size = windows.sizes[window[row]]
        doc = np.searchsorted(self.bounds, start, "right") - 1
        keep = (start >= 0) & (start + size <= self.bounds[np.minimum(doc + 1, len(self.bounds) - 1)])
        return window[row[keep]], start[keep]


def contaminated_documents(index: DataFrame, blocks: list[Broadcast], slop: int = 0) -> DataFrame:
    """What of each indexed document lies in windows of the test items.

    ``n_hit`` counts the words inside any occurrence, ``n_items`` the items that occur; ``items`` lists them.
    """

    @releasing
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                docs = batch.column(0)[row].values
                bounds, terms, starts, positions = (
                    np.frombuffer(batch.column(k)[row].as_buffer(), kind)
                    for k, kind in ((1, np.int64), (2, np.uint64), (3, np.int32), (4, np.int32)))
                segment = Segment(bounds, terms, starts, positions)
                depth, items = np.zeros(len(positions) + 1, np.int64), [set() for _ in docs]
                for block in blocks:
                    windows = block.value
                    window, start = segment.find(windows, slop)
                    np.add.at(depth, start, 1)
                    doc = np.searchsorted(bounds, start, "right") - 1
                    np.add.at(depth, np.minimum(start + windows.sizes[window], bounds[doc + 1]), -1)
                    for one, item in np.unique(np.stack((doc, windows.items[window]), axis=1), axis=0).tolist():
                        items[one].add(windows.ids[item])
                hit = np.concatenate(([0], np.cumsum(np.cumsum(depth[:-1]) > 0)))
                yield pa.RecordBatch.from_arrays(
                    [docs, pa.array(np.diff(bounds)), pa.array(np.diff(hit[bounds])),
                     pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))],
                    names=["doc_id", "n_words", "n_hit", "items"])

    return index.select("doc_ids", "bounds", "terms", "starts", "positions").mapInArrow(
        searched, "doc_id long, n_words long, n_hit long, items array<string>")


def find_contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = 0) -> DataFrame:
    """(doc_id, n_words, n_hit, items) of every document of (doc_id, text) against items of (item_id, text).

    A null or wordless text has no words and no hits; such items occur nowhere. Repeated documents each give a
    row; repeated items count once by id, and an item without an id marks words but isn't listed. Without
    items, or documents, the result has no hits, or no rows. Other columns are left aside.
    """
    return contaminated_documents(materialize(phrase_index(docs), "phrase-index"), item_blocks(items, width=width), slop)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table, with a checksum of the items found."""
    found = find_contamination(read_texts(spark, root, "documents", ["doc_id", "text"]),
                               read_texts(spark, root, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
