"""Text quality learned from trusted good documents and unlabelled text.

Bad documents are too varied to label, so the classifier is fitted to positives and unlabelled text alone. It
minimises the unbiased risk of that setting, in which the unlabelled text's risk as bad text, less the share
that its good part adds, stands for the risk on bad text; where that difference falls below zero, as it does
when the model overfits, it is pushed back up. The share of good text, the class prior, is estimated first.

A text is described by the shares of each pair of byte classes in it and of words that repeat the word before.
Shares of short texts are drawn towards the average, so that a few bytes decide little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldledger.llm.bytebatch import SPACE, UPPER, WordHasher, read_texts, text_slices
from fieldledger.llm.language import held_out

TRAINING_DOCS = 3000
"""About so many positives, and as many unlabelled documents, are learned from, drawn by a hash of the id."""
GOOD = 0.7
DRAWN_BYTES, DRAWN_WORDS = 40, 4
STEPS = 400
RATE = 0.05
UNSURE = 0.1
"""Chance that the estimated share of good text lies outside the leeway allowed for small samples."""


def shape_classes() -> np.ndarray:
    """A class for each byte: small letter, capital, digit, other letter's first or later byte, or itself."""
    table = np.zeros(256, np.int64)
    marks = [b for b in range(9, 127) if not chr(b).isalnum() and (b > 31 or b in (9, 10))]
    table[marks] = np.arange(1, len(marks) + 1)
    table[UPPER + 32], table[UPPER], table[48:58] = (len(marks) + k for k in (1, 2, 3))
    table[128:192], table[192:] = len(marks) + 4, len(marks) + 5
    return table


SHAPES = shape_classes()
N_SHAPES = int(SHAPES.max()) + 1


def shape_codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The pair code of every byte and the one before it; a row starts as if after a line break."""
    symbols = SHAPES[data]
    before = np.concatenate(([0], symbols[:-1]))
    before[offsets[:-1][np.diff(offsets) > 0]] = SHAPES[10]
    return before * N_SHAPES + symbols


def repeated_words(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words equal to the one before them, words) of each row."""
    words, bounds = hasher.words(data, offsets)
    same = np.concatenate(([0], np.cumsum(np.concatenate((words[:1] != words[:1], words[1:] == words[:-1])))))
    return np.diff(same[bounds]), np.diff(bounds)


def described(text: str, hasher: WordHasher) -> np.ndarray:
    """Counts of a text: each shape pair, repeated words, bytes, words."""
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.array([0, len(data)])
    repeats, words = repeated_words(hasher, data, offsets)
    pairs = np.bincount(shape_codes(data, offsets), minlength=N_SHAPES ** 2) if len(data) else np.zeros(N_SHAPES ** 2)
    return np.concatenate((pairs, repeats, [len(data)], words)).astype(np.float32)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS,
                            rate: float = RATE) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model that minimise the non-negative risk, by Adam on all rows."""
    rows = np.concatenate((positive, unlabelled))
    middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    positive, unlabelled = (positive - middle) / spread, (unlabelled - middle) / spread
    values = np.zeros(rows.shape[1] + 1)
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ values[:-1] + values[-1], -30, 30))) for x in (positive, unlabelled))
        as_bad = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        on_bad = [u / len(u), -prior * p / len(p)]
        if as_bad >= 0:
            push_u, push_p = on_bad[0], on_bad[1] + prior * (p - 1) / len(p)
        else:
            push_u, push_p = -on_bad[0], -on_bad[1]
        slope = np.append(push_u @ unlabelled + push_p @ positive, push_u.sum() + push_p.sum())
        slope[:-1] += 1e-4 * values[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        values -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = values[:-1] / spread
    return weights.astype(np.float32), float(values[-1] - weights @ middle)


def share_of_good(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The class prior, from the scores of positives and of unlabelled rows that the scorer hasn't seen.

    Above any score, unlabelled rows hold at least the good ones among them. So their share there, divided by that of the
    positives, is never below the prior, and meets it where no bad row scores as high. The score is taken at which
    this ratio is least, with leeway for the few rows that high scores leave.
    """
    cuts = np.sort(positive)
    good = 1 - np.arange(len(cuts)) / len(cuts)
    either = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    leeway = sum(np.sqrt(np.log(4 / UNSURE) / 2 / len(x)) for x in (positive, unlabelled))
    best = np.argmin((either + leeway) / good)
    return float(np.clip(either[best] / good[best], 0.02, 0.98))


class QualityModel:
    """Scores texts by a linear model over their shares.

    Without a ``prior`` it is estimated: a model of one half of the rows scores the other half.
    """

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None):
        if prior is None:
            first = QualityModel(positive[::2], unlabelled[::2], 0.5)
            prior = share_of_good(*(first._shares(x[1::2] if len(x) > 1 else x) @ first.weights for x in (positive, unlabelled)))
        self.prior = prior
        counts = np.concatenate((positive, unlabelled))
        totals = np.maximum(1, counts[:, -2:])
        self.middle = np.append((counts[:, :-3] / totals[:, :1]).mean(axis=0), (counts[:, -3] / totals[:, 1]).mean())
        self.weights, self.bias = fit_positive_unlabelled(self._shares(positive), self._shares(unlabelled), prior)

    def _shares(self, counts: np.ndarray) -> np.ndarray:
        pairs = (counts[:, :-3] + DRAWN_BYTES * self.middle[:-1]) / (counts[:, -2:-1] + DRAWN_BYTES)
        repeats = (counts[:, -3] + DRAWN_WORDS * self.middle[-1]) / (counts[:, -1] + DRAWN_WORDS)
        return np.column_stack((pairs, repeats)).astype(np.float32)

    def score(self, hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1)
        if len(data):
            np.cumsum(self.weights[shape_codes(data, offsets)], dtype=np.float64, out=sums[1:])
        repeats, words = repeated_words(hasher, data, offsets)
        pairs = ((np.diff(sums[offsets]) + DRAWN_BYTES * (self.weights[:-1] @ self.middle[:-1]))
                 / (np.diff(offsets) + DRAWN_BYTES))
        repeats = (repeats + DRAWN_WORDS * self.middle[-1]) / (words + DRAWN_WORDS)
        return 1 / (1 + np.exp(-np.clip(pairs + self.weights[-1] * repeats + self.bias, -30, 30)))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from (doc_id, text) and (doc_id, quality) outside the held-out quarter; none without positives.

    Labels serve for nothing else than to name the positives. Documents without a text, and an empty table, teach nothing.
    """
    docs, labels = docs.where(~held_out() & F.col("text").isNotNull()), labels.where(~held_out() & (F.col("quality") == 1))
    positives = labels.count()
    if not positives:
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = int(min(1, TRAINING_DOCS / positives) * 1_000_000)
    good = labels.where(place < share).select("doc_id")
    total = docs.count()
    positive = docs.join(good, "doc_id", "left_semi").select("text", F.lit(True).alias("good"))
    unlabelled = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000))
                            < int(min(1, TRAINING_DOCS / max(1, total)) * 1_000_000)).select("text", F.lit(False))
    rows: dict[bool, list[np.ndarray]] = {True: [], False: []}
    hasher = WordHasher(SPACE)
    for text, is_good in positive.union(unlabelled).toLocalIterator():
        rows[is_good].append(described(text, hasher))
    if not rows[True] or not rows[False]:
        return None
    return QualityModel(np.array(rows[True]), np.array(rows[False]))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, the higher the likelier good.

    A null text counts as empty and scores as the model's bias says; without a model every score is 0.5. All
    rows and columns stay; a column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    place = docs.columns.index(text)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SPACE)
        for batch in batches:
            scores = []
            for low, high, data, offsets in text_slices(batch.column(place)):
                scores.append(model.score(hasher, data, offsets) if model else np.full(high - low, 0.5))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every text of the ``documents`` table, learned from ``labels``."""
    docs = read_texts(spark, root, "documents", ["doc_id", "text"])
    scored = score_quality(docs, train_quality_model(docs, read_texts(spark, root, "labels", ["doc_id", "quality"])))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
