"""Hard negatives: rows of another label that lie near an anchor, but less near than its positives do.

Vectors become whole numbers, so every score is exact. Scanning is cut short by one-bit codes. A vector is turned by
a fixed rotation and written as a few sign patterns, each with its alignment (how far the vector reaches along the
pattern) and the length of what is left over. The inner product of an anchor with a pattern is a few popcounts; by
the Cauchy-Schwarz inequality the left-over part adds at most the product of both lengths. That gives an interval
that surely holds the score. Rows whose interval can't matter are passed over, pattern after pattern, and the rest
get their whole-number score. The interval is never a guess, so no result is lost.

Rows and anchors are cut into blocks of bounded size, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.session import materialize

SCALE = 256
"""A component x counts as floor(SCALE * x)."""
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90
"""Percent of the positive's score between which a hard negative scores."""
PATTERNS, PLANES = 4, 7
BLOCK_NUMBERS, LEAST_ROWS = 1 << 22, 400

CODED = "vec_id long, label long, asks boolean, vector array<long>, codes array<long>, fits array<double>"


class SignCodes:
    """Sign patterns of rotated vectors, and intervals for inner products with them."""

    def __init__(self, width: int):
        self.width, self.words = width, -(-width // 64)
        self.rotation = np.linalg.qr(np.random.default_rng(11).standard_normal((width, width)))[0]

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), self.words * 64), bool)
        padded[:, :self.width] = bits
        return np.packbits(padded, axis=1).view(np.uint64)

    def coded(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(patterns, for each pattern its alignment and the length left over) of every vector."""
        rest, codes, fits = vectors @ self.rotation, [], []
        for _ in range(PATTERNS):
            aligned = np.abs(rest).mean(axis=1)
            codes.append(self._packed(rest >= 0))
            rest = rest - np.where(rest >= 0, aligned[:, None], -aligned[:, None])
            fits += [aligned, np.sqrt((rest ** 2).sum(axis=1))]
        return np.hstack(codes), np.stack(fits, axis=1)

    def asking(self, vector: np.ndarray) -> tuple:
        """An anchor as bit planes, with what is needed to turn popcounts into inner products."""
        turned = vector @ self.rotation
        base, step = turned.min(), max(np.ptp(turned) / (2 ** PLANES - 1), 1e-12)
        levels = np.rint((turned - base) / step).astype(np.int64)
        planes = self._packed((levels[None, :] >> np.arange(PLANES)[:, None] & 1).astype(bool))
        return planes, base, step, levels.sum(), np.abs(turned - base - step * levels).sum(), np.sqrt((turned ** 2).sum())

    def signed_sums(self, asking: tuple, codes: np.ndarray) -> np.ndarray:
        """The anchor's components summed with the signs of each pattern, but for rounding to planes."""
        planes, base, step, total, _, _ = asking
        on = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        shared = np.zeros(len(codes), np.int64)
        for k, plane in enumerate(planes):
            shared += np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64) << k
        return base * (2 * on - self.width) + step * (2 * shared - total)


class Block:
    """Coded rows of one block, ready to be scanned for one anchor after another."""

    def __init__(self, codes: SignCodes, table: pa.Table):
        self.codes = codes
        self.ids, self.labels = (table.column(x).to_numpy() for x in ("vec_id", "label"))
        self.vectors = _matrix(table, "vector", np.int64)
        self.patterns = _matrix(table, "codes", np.int64).view(np.uint64).reshape(len(table), PATTERNS, codes.words)
        self.fits = _matrix(table, "fits", np.float64)
        largest = float(np.abs(self.vectors).max(initial=0))
        self.exact = self.vectors.astype(np.float64) if largest ** 2 * codes.width < 2 ** 52 else self.vectors

    def scores(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Whole-number inner products; doubles hold them exactly where the components are small enough."""
        small = self.exact.dtype == np.float64 and float(np.abs(vector).max()) * float(np.abs(self.exact).max()) * len(vector) < 2 ** 52
        kept = self.exact[rows] if small else self.vectors[rows]
        return (kept @ vector.astype(kept.dtype)).astype(np.int64)

    def survivors(self, rows: np.ndarray, vector: np.ndarray, matters) -> np.ndarray:
        """Those of ``rows`` that ``matters`` (lowest scores, highest scores) keeps after every pattern."""
        asking = self.codes.asking(vector.astype(np.float64))
        middle, aligned = np.zeros(len(rows)), np.zeros(len(rows))
        for k in range(PATTERNS):
            fit = self.fits[rows, 2 * k:2 * k + 2]
            middle = middle + fit[:, 0] * self.codes.signed_sums(asking, self.patterns[rows, k])
            aligned = aligned + fit[:, 0]
            reach = (asking[4] * aligned + asking[5] * fit[:, 1]) * (1 + 1e-9) + 1e-6 + 1e-12 * asking[5] * aligned * self.codes.width
            keep = matters(middle - reach, middle + reach)
            rows, middle, aligned = rows[keep], middle[keep], aligned[keep]
        return rows


def _matrix(table: pa.Table, name: str, kind: type) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(table), -1)


def _best(values: np.ndarray, n: int) -> float:
    """The ``n``-th largest value, or minus infinity if there are fewer."""
    return np.partition(values, len(values) - n)[len(values) - n] if len(values) >= n else -np.inf


def _first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def coded_vectors(vectors: DataFrame, is_anchor: F.Column, scale: int = SCALE) -> tuple[DataFrame, int]:
    """The usable rows as whole numbers with their codes, and the length of the vectors."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = (vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks"))
           .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
           .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "asks")).alias("row")).select("vec_id", "row.*"))
    width = max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("embedding")))
    codes = SignCodes(width)

    def coded(batches):
        for batch in batches:
            patterns, fits = codes.coded(_matrix(pa.Table.from_batches([batch]), "vector", np.float64))
            parts = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(kind))
                     for x, kind in ((patterns.view(np.int64), pa.int64()), (fits, pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *parts], names=[*batch.schema.names, "codes", "fits"])

    return own.select("vec_id", "label", "asks", padded.alias("vector")).mapInArrow(coded, CODED), width


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, scale: int = SCALE, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, low: int = LOW, high: int = HIGH) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for ``vectors`` (vec_id, label, embedding).

    Anchors are the rows for which ``is_anchor`` holds. An anchor's positives are the ``positives`` other rows of its
    label with the highest scores; for each of them the ``negatives`` best rows of other labels follow that score
    from ``low`` to ``high`` percent of it. Equal scores rank by vec_id. Rows with a null id, label or vector, or a null or
    non-finite component, take no part; of rows with one id the least counts. A shorter vector counts as ending in
    zeros. Scores must fit 64 bits. Other columns are left aside, and an empty table gives an empty result.
    """
    coded, width = coded_vectors(vectors, is_anchor, scale)
    own = materialize(coded, "coded-vectors")
    total, asking = own.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    cores = own.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-total * width // BLOCK_NUMBERS), min(4 * cores, total // LEAST_ROWS))
    askers = max(1, -(-asking * width // BLOCK_NUMBERS))
    codes = SignCodes(width)

    def dealt(rows: DataFrame, among: int, own_name: str, others: int, other_name: str) -> DataFrame:
        """Every row in its own block, once for each block of the other side."""
        return (rows.withColumn(own_name, F.pmod(F.xxhash64("vec_id"), F.lit(among)).cast("int"))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("part", "asker"))

    rows = own.select("vec_id", "label", "vector", "codes", "fits")

    def near_ones(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(block) and len(anchors):
            held = Block(codes, block)
            for anchor, label, vector in zip(*(anchors.column(x).to_numpy() for x in ("vec_id", "label")), _matrix(anchors, "vector", np.int64), strict=True):
                same = np.flatnonzero((held.labels == label) & (held.ids != anchor))
                kept = held.survivors(same, vector, lambda least, most: most >= _best(least, positives))
                scores = held.scores(kept, vector)
                best = _first(scores, held.ids[kept], positives)
                found.append(np.stack((np.full(len(best), anchor), held.ids[kept][best], scores[best])))
        a, b, score = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": a, "positive_id": b, "positive_score": score})

    anchors = own.where("asks").select("vec_id", "label", "vector")
    near = (dealt(rows, parts, "part", askers, "asker").cogroup(dealt(anchors, askers, "asker", parts, "part"))
            .applyInArrow(near_ones, "anchor_id long, positive_id long, positive_score long"))
    order = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", order).where(F.col("place") <= positives)
    wanted = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("wanted"))
    wanted = wanted.select("vec_id", F.col("wanted.positive_id").alias("positives"), F.col("wanted.positive_score").alias("scores"))
    anchors = materialize(anchors.join(wanted, "vec_id"), "anchors")

    def hard_ones(block: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), np.int64)]
        if len(block) and len(anchors):
            held = Block(codes, block)
            for anchor, label, vector, near_ids, near_scores in zip(
                    *(anchors.column(x).to_numpy() for x in ("vec_id", "label")), _matrix(anchors, "vector", np.int64),
                    *(anchors.column(x).to_pylist() for x in ("positives", "scores")), strict=True):
                # 100 * score lies from low to high times the positive's score
                bands = [(-(-low * x // 100), high * x // 100) for x in near_scores]

                def matters(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                    keep = np.zeros(len(least), bool)
                    for lowest, highest in dict.fromkeys(bands):
                        enough = _best(least[(least >= lowest) & (most <= highest)], negatives)
                        keep |= (most >= max(lowest, enough)) & (least <= highest)
                    return keep

                kept = held.survivors(np.flatnonzero(held.labels != label), vector, matters)
                scores = held.scores(kept, vector)
                for near_id, score, (lowest, highest) in zip(near_ids, near_scores, bands, strict=True):
                    inside = np.flatnonzero((scores >= lowest) & (scores <= highest))
                    best = inside[_first(scores[inside], held.ids[kept][inside], negatives)]
                    found.append(np.stack((np.full(len(best), anchor), np.full(len(best), near_id), held.ids[kept][best],
                                           scores[best])))
        a, b, c, score = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": a, "positive_id": b, "negative_id": c, "negative_score": score})

    hard = (dealt(rows, parts, "part", askers, "asker").cogroup(dealt(anchors, askers, "asker", parts, "part"))
            .applyInArrow(hard_ones, "anchor_id long, positive_id long, negative_id long, negative_score long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    hard = hard.withColumn("rank", rank).where(F.col("rank") <= negatives)
    scored = anchors.select(F.col("vec_id").alias("anchor_id"), F.explode(F.arrays_zip("positives", "scores")).alias("near"))
    scored = scored.select("anchor_id", F.col("near.positives").alias("positive_id"), F.col("near.scores").alias("positive_score"))
    return hard.join(scored, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
