"""Language of a text by prediction by partial matching: the language whose model codes it shortest.

For each language a tree of contexts of up to three bytes counts which bytes follow them. A byte that a context
has not been followed by is coded by an escape and the next shorter context. The statistics are frozen after
training. A node then holds two numbers: what its last byte saves against the next shorter context, and what an
escape from it costs. A text's exact code length is the sum of these over its bytes.

The trees of all languages share one index of nodes, and each node lists only the languages that know it, so a further
language adds about as much as its own tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fieldledger.llm.bytebatch import UPPER, read_texts, releasing, text_slices

UNDETERMINED = "und"
ORDER = 3
BLANK = ord(" ")
LETTER = np.isin(np.arange(256), [*UPPER, *(UPPER + 32)])
TRAINING_BYTES = 2_000_000
"""About so much text of each language is learned from, drawn by a hash; of a longer text, so many characters."""
STEP = 1 << 20
"""At most so many pairs of a byte and a language are summed at once."""
CELLS = 1 << 22
"""Up to so many pairs of a node and a language are also kept as a full table, which is read faster than lists."""


def node_codes(data: np.ndarray, length: int) -> np.ndarray:
    """The node of the last ``length`` bytes at each place of ``data``, from the first with so many on.

    A node's number is a 1 followed by its bytes, so that its context is the number without its last byte.
    """
    code = np.ones(len(data) - length + 1, np.int64)
    for k in range(length):
        code = code << 8 | data[k:len(data) - length + 1 + k]
    return code


def context_tree(texts: Iterable[str], order: int = ORDER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nodes, gains, escapes) of a language, both in bits, for the contexts of up to ``order`` bytes in ``texts``.

    A context escapes with probability d / (n + d), where d different bytes followed it n times. The first node is the
    empty context; its gain is the cost of a byte without any context.
    """
    blank = " " * order
    data = np.frombuffer(f"{blank}{blank.join(texts)}{blank}".encode(), np.uint8)
    nodes, gains, escapes = [np.ones(1, np.int64)], [np.full(1, 8.0)], []
    shorter, bits = nodes[0], gains[0]
    for length in range(1, order + 2):
        node, count = np.unique(node_codes(data, length), return_counts=True)
        context, first, kinds = np.unique(node >> 8, return_index=True, return_counts=True)
        total = np.add.reduceat(count, first) + kinds
        escape = np.zeros(len(shorter))
        escape[np.searchsorted(shorter, context)] = np.log2(total / kinds)
        suffix = np.searchsorted(shorter, node & (1 << 8 * (length - 1)) - 1 | 1 << 8 * (length - 1))
        own = np.log2(np.repeat(total, kinds) / count)
        gains.append(own - bits[suffix] - np.repeat(np.log2(total / kinds), kinds))
        nodes.append(node)
        escapes.append(escape)
        shorter, bits = node, own
    escapes.append(np.zeros(len(shorter)))
    return np.concatenate(nodes), np.concatenate(gains).astype(np.float32), np.concatenate(escapes).astype(np.float32)


class LanguageModel:
    """The context trees of several languages under one index of nodes."""

    def __init__(self, trees: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]], order: int = ORDER):
        self.languages, self.order = sorted(trees), order
        node, gain, escape = (np.concatenate([trees[k][i] for k in self.languages]) for i in range(3))
        language = np.repeat(np.arange(len(trees), dtype=np.int16), [len(trees[k][0]) for k in self.languages])
        by_node = np.argsort(node, kind="stable")
        known, first = np.unique(node[by_node], return_index=True)
        self.index, self.first = pd.Index(known), np.append(first, len(node)).astype(np.int32)
        self.language, self.escape = language[by_node], escape[by_node]
        self.bits = gain[by_node] + self.escape
        self.each = self.bits[:len(trees)].astype(float)
        self.table = None
        if len(known) * len(trees) <= CELLS:
            self.table = np.zeros((len(known) + 1, len(trees)), np.float32)
            self.table[np.repeat(np.arange(len(known)), np.diff(self.first)), self.language] = self.bits
        blanks = node_codes(np.full(order, BLANK, np.uint8), order) >> 8 * np.arange(order)
        self.start = self._sum(blanks, np.zeros(order, int), 1, self.escape)

    def _sum(self, nodes: np.ndarray, rows: np.ndarray, n: int, values: np.ndarray) -> np.ndarray:
        """``values`` of the nodes in each language, summed by row."""
        at = self.index.get_indexer(nodes)
        known = at >= 0
        at, rows = at[known], rows[known]
        first, count = self.first[at], self.first[at + 1] - self.first[at]
        entry = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        place = np.repeat(rows * len(self.languages), count) + self.language[entry]
        return np.bincount(place, values[entry], n * len(self.languages)).reshape(n, len(self.languages))

    def _bits(self, nodes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        """The bits of the nodes in each language, summed by row; ``rows`` rise."""
        if self.table is None:
            return self._sum(nodes, rows, n, self.bits)
        # An unknown node has number -1, the table's last row, which is zero.
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        total = np.zeros((n, len(self.languages)))
        total[rows[starts]] = np.add.reduceat(self.table.take(self.index.get_indexer(nodes), axis=0, mode="wrap"), starts, dtype=float)
        return total

    def lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each row in each language; a row starts as if after blanks."""
        n, sizes = len(offsets) - 1, np.diff(offsets)
        row = np.repeat(np.arange(n), sizes)
        padded = np.full(len(data) + self.order * n, BLANK, np.uint8)
        place = np.arange(len(data)) + self.order * (row + 1)
        padded[place] = data
        total = sizes[:, None] * self.each
        step = max(1, STEP // len(self.languages))
        for low in range(0, len(data), step):
            here, rows = place[low:low + step], row[low:low + step]
            begin = here[0] - self.order
            codes = node_codes(padded[begin:here[-1] + 1], self.order + 1)[here - here[0]]
            for length in range(1, self.order + 2):
                top = 1 << 8 * length
                total[rows[0]:rows[-1] + 1] += self._bits(codes & top - 1 | top, rows - rows[0], rows[-1] - rows[0] + 1)
        # The nodes before a row's first byte can escape too, those of its last byte no more.
        filled = np.flatnonzero(sizes)
        total[filled] += self.start
        last = place[offsets[filled + 1] - 1]
        for length in range(1, self.order + 1):
            code = np.ones(len(last), np.int64)
            for k in range(length - 1, -1, -1):
                code = code << 8 | padded[last - k]
            total[filled] -= self._sum(code, np.arange(len(last)), len(last), self.escape)
        return total


def learn_languages(docs: DataFrame, most: int = TRAINING_BYTES) -> LanguageModel | None:
    """A model of every ``lang`` in ``docs``, each learned in a task of its own from about ``most`` bytes; none without any.

    Rows without a ``lang`` or text are passed over.
    """
    known = docs.where("lang is not null and text is not null").select(
        "lang", F.left("text", F.lit(most)).alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)).alias("draw"))
    shares = {r.lang: most / max(1, r.n) for r in known.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    if not shares:
        return None
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]

    def learned(texts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([[texts["lang"].iloc[0], *(x.tobytes() for x in context_tree(texts["text"]))]])

    rows = (known.where(F.col("draw") < share * 1_000_000).select("lang", "text").groupBy("lang")
            .applyInPandas(learned, "lang string, nodes binary, gains binary, escapes binary").collect())
    trees = {r.lang: (np.frombuffer(r.nodes, np.int64), *(np.frombuffer(x, np.float32) for x in (r.gains, r.escapes))) for r in rows}
    return LanguageModel(trees) if trees else None


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the best language if all were equally likely.

    A text that is null or has no letter, or any text without a model, is ``und`` with score 0. All rows
    and columns stay, repeats included; columns of those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @releasing
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            names, scores = [], []
            for low, high, data, offsets in text_slices(batch.column(place), 1 << 18):
                if own is None:
                    names += [UNDETERMINED] * (high - low)
                    scores += [0.0] * (high - low)
                    continue
                bits = own.lengths(data, offsets)
                gap = bits - bits.min(axis=1, keepdims=True)
                ascii_letters = np.concatenate(([0], np.cumsum(LETTER[data])))[offsets]
                for i, best in enumerate(bits.argmin(axis=1)):
                    letters = ascii_letters[i + 1] > ascii_letters[i] or any(
                        map(str.isalpha, batch.column(place)[low + i].as_py() or ""))
                    names.append(own.languages[best] if letters else UNDETERMINED)
                    scores.append(float(1 / np.exp2(-gap[i]).sum()) if letters else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predicted, schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a fixed quarter by the checksum of its id; no row without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_language_model(docs: DataFrame) -> LanguageModel | None:
    """A model of the labelled documents outside the held-out quarter; none if no row is labelled."""
    return learn_languages(docs.where(~held_out()))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every text of the ``documents`` table."""
    model = train_language_model(read_texts(spark, root, "documents", ["doc_id", "text", "lang"]))
    docs = read_texts(spark, root, "documents", ["doc_id", "text"])
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
