"""Nearest neighbours by inner product through balanced posting lists.

Centroids come from splitting the largest group of a sample in two until there are enough, which keeps the
lists alike in size. Every vector is listed at its nearest centroid and, if it lies near a boundary, at others
that are hardly farther. Centroids are found by walking a graph that links each with those around it. A query takes the
lists whose centroids are at most some ratio farther than its nearest one, and is compared exactly with all their
vectors. Which ratio is enough depends on the vectors, so it is measured on a sample with known neighbours.

Stored vectors get one more component that makes their lengths equal. Queries are scaled to that length and have
0 there, so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import read_texts
from fieldledger.session import materialize

SAMPLE = 20_000
"""Vectors that the centroids are fitted to, at most about."""
ASKING = 400
"""Queries that the ratio of distances is measured with, at most."""
FOUND = 0.97
"""Share of the nearest vectors that the searched lists should hold."""
LISTED_WITHIN, MOST_LISTS = 1.1, 4
LEAST_LISTS = 8
"""So many nearest lists are searched in any case."""
NEAR_LINKS, FAR_LINKS = 24, 6
"""Links of a centroid in the graph: to its nearest ones, and to any, which keep far parts within few steps."""
BEYOND = 24
BLOCK = 4000


def balanced_centroids(sample: np.ndarray, n: int, seed: int = 7) -> np.ndarray:
    """``n`` centroids, or fewer if the sample has fewer different vectors."""
    random, groups, done = np.random.default_rng(seed), [np.arange(len(sample))], []
    while groups and len(groups) + len(done) < n:
        groups.sort(key=len)
        own = groups.pop()
        points = sample[own]
        pair = points[random.choice(len(own), 2, replace=False)] if len(own) > 1 else points
        side = np.zeros(len(own), bool)
        for _ in range(8 if len(own) > 1 else 0):
            gap = points @ (pair[1] - pair[0])
            side = gap > np.median(gap)
            if not side.any():
                break
            pair = np.stack((points[~side].mean(axis=0), points[side].mean(axis=0)))
        if side.any():
            groups += [own[~side], own[side]]
        else:
            done.append(own)
    return np.stack([sample[x].mean(axis=0) for x in [*groups, *done]])


class Centroids:
    """A graph of centroids, which finds those near a vector and the lists that it stands in."""

    def __init__(self, centroids: np.ndarray, seed: int = 7):
        n = len(centroids)
        self.centroids, self.squares = centroids.astype(np.float32), (centroids ** 2).sum(axis=1).astype(np.float32)
        itself = np.arange(n)[:, None]
        near = np.concatenate([np.argsort(self.gaps(self.centroids[low:low + 500]), axis=1, kind="stable")[:, :NEAR_LINKS + 1]
                               for low in range(0, n, 500)])
        far = np.random.default_rng(seed).integers(0, n, (n, FAR_LINKS))
        # The link to the next centroid makes every one reachable.
        self.links = np.concatenate((near, far, (itself + 1) % n), axis=1)
        self.entries = np.unique(np.linspace(0, n - 1, 16).astype(int))

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Squared distances to all centroids, less the points' own squares."""
        return self.squares - 2 * points.astype(np.float32) @ self.centroids.T

    def nearest(self, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(centroids, distances) of about the ``most`` nearest, nearest first.

        Starts at a few centroids and goes on from the nearest ones known, BEYOND more than are asked for, until
        all of them have been left by all their links.
        """
        most, m = min(most, len(self.centroids)), len(points)
        beam = min(most + BEYOND, len(self.centroids))
        points, row = points.astype(np.float32), np.arange(m)[:, None]
        ids = np.broadcast_to(self.entries, (m, len(self.entries)))
        gaps = self.squares[ids] - 2 * points @ self.centroids[self.entries].T
        seen, left = np.zeros((m, len(self.centroids)), bool), np.zeros((m, len(self.centroids)), bool)
        seen[:, self.entries] = True
        step = max(1, beam // 16)
        while True:
            order = np.argsort(gaps, axis=1, kind="stable")[:, :beam]
            ids, gaps = np.take_along_axis(ids, order, axis=1), np.take_along_axis(gaps, order, axis=1)
            waiting = ~left[row, ids] & np.isfinite(gaps)
            going = np.flatnonzero(waiting.any(axis=1))
            if not len(going):
                break
            start = np.argsort(~waiting[going], axis=1, kind="stable")[:, :step]
            start = np.take_along_axis(ids[going], start, axis=1)
            left[going[:, None], start] = True
            fresh = np.zeros((len(going), len(self.centroids)), bool)
            fresh[np.arange(len(going))[:, None], self.links[start].reshape(len(going), -1)] = True
            fresh &= ~seen[going]
            seen[going] |= fresh
            at, to = np.nonzero(fresh)
            place = np.arange(len(at)) - np.searchsorted(at, at)
            more_ids = np.zeros((m, place.max(initial=-1) + 1), ids.dtype)
            more = np.full(more_ids.shape, np.inf, np.float32)
            more_ids[going[at], place] = to
            more[going[at], place] = self.squares[to] - 2 * np.einsum("ij,ij->i", points[going[at]], self.centroids[to])
            ids, gaps = np.concatenate((ids, more_ids), axis=1), np.concatenate((gaps, more), axis=1)
        squares = (points ** 2).sum(axis=1)[:, None]
        return ids[:, :most], np.sqrt(np.maximum(0, gaps[:, :most] + squares))

    def listed(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroids, whether the vector is listed there): the nearest and others hardly farther."""
        ids, gaps = self.nearest(points, MOST_LISTS)
        keep = gaps <= LISTED_WITHIN * np.maximum(gaps[:, :1], 1e-9)
        keep[:, 0] = True
        return ids, keep

    def within(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, centroid) for each centroid at most ``ratio`` times as far from a point as its nearest one."""
        rows, found, going, most = [], [], np.arange(len(points)), 4 * LEAST_LISTS
        while len(going):
            ids, gaps = self.nearest(points[going], most)
            keep = gaps <= ratio * gaps[:, :1]
            keep[:, :LEAST_LISTS] = True
            # Where even the last one found is near enough, there may be more.
            done = ~keep[:, -1] | (ids.shape[1] == len(self.centroids))
            row, at = np.nonzero(keep & done[:, None])
            rows.append(going[row])
            found.append(ids[row, at])
            going, most = going[~done], 4 * most
        return np.concatenate([np.zeros(0, int), *rows]), np.concatenate([np.zeros(0, int), *found])


def ratio_to_search(centroids: Centroids, asking: np.ndarray, own: np.ndarray, points: np.ndarray, near: int) -> float:
    """Lists within this ratio of distances hold the share FOUND of the ``near`` best of ``points`` for ``asking``.

    ``own`` tells which pairs are a query and itself. The centroids must not be fitted to ``points``, as they
    would lie nearer to them than to other vectors.
    """
    if not len(asking) or not len(points):
        return np.inf
    ids, keep = centroids.listed(points)
    scores = np.where(own, -np.inf, asking @ points.T)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :near]
    gaps = np.sqrt(np.maximum(0, centroids.gaps(asking) + (asking ** 2).sum(axis=1)[:, None]))
    row = np.arange(len(asking))[:, None, None]
    needed = np.where(keep[best], gaps[row, ids[best]], np.inf).min(axis=2) / np.maximum(gaps.min(axis=1), 1e-9)[:, None]
    return float(np.quantile(needed, FOUND, method="higher")) * (1 + 1e-6)


def _array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding as doubles) without vectors that are null, zero, or hold null or non-finite parts.

    Vectors of another length than most can't be compared and are left out too. Repeated rows count once.
    """
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = own.where(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0))
    usual = own.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return own.where(F.size("embedding") == (usual.n if usual else 0)).distinct()


def nearest_vectors(vectors: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` found vectors with the largest inner product for each query.

    Queries are the rows of ``vectors`` (vec_id, embedding) for which ``is_query`` holds; a query isn't its own
    neighbour. Equal scores rank by vec_id. Unusable vectors take no part; of different vectors with one id, the
    best for a query counts. Other columns are left aside. Without usable vectors the result is empty.
    """
    own = materialize(usable_vectors(vectors).select("vec_id", "embedding", is_query.alias("asks")), "vectors")
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, longest = own.agg(F.count(F.lit(1)), F.max(length)).first()
    if not total:
        return own.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))

    def levelled(points: np.ndarray) -> np.ndarray:
        return np.column_stack((points, np.sqrt(np.maximum(0, longest - (points ** 2).sum(axis=1)))))

    def aimed(points: np.ndarray) -> np.ndarray:
        return np.column_stack((points * np.sqrt(longest / (points ** 2).sum(axis=1))[:, None], np.zeros(len(points))))

    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    drawn = (own.where(draw < int(min(1, 2 * SAMPLE / total) * 1_000_000) + 1).orderBy("vec_id")
             .select("vec_id", "embedding").toPandas())
    sample = levelled(np.array(drawn["embedding"].tolist() or [own.first().embedding], np.float64))
    fitted, fresh = sample[::2], sample[1::2]
    centroids = Centroids(balanced_centroids(fitted, int(np.clip(math.isqrt(total), 1, max(1, len(fitted) // 10)))))
    queries = own.where("asks").orderBy(draw, "vec_id").select("vec_id", "embedding").limit(ASKING).toPandas()
    ratio = 1.0
    if len(queries):
        itself = queries["vec_id"].to_numpy()[:, None] == drawn["vec_id"].to_numpy()[None, 1::2]
        ratio = ratio_to_search(centroids, aimed(np.array(queries["embedding"].tolist(), np.float64)), itself, fresh,
                                max(1, round(k * len(fresh) / total)))
    shared = own.sparkSession.sparkContext.broadcast(centroids)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                points, asks = _array(part.column(1)), part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                ids, keep = shared.value.listed(levelled(points))
                row, at = np.nonzero(keep)
                asker, sought = shared.value.within(aimed(points[asks]), ratio)
                for seeks, rows, found in ((False, row, ids[row, at]), (True, np.flatnonzero(asks)[asker], sought)):
                    taken = part.select([0, 1]).take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), seeks)), *taken.columns],
                                                     names=["list", "asks", "vec_id", "embedding"])

    lists = materialize(own.select("vec_id", "embedding", F.coalesce("asks", F.lit(False)).alias("asks"))
                        .mapInArrow(listed, "list long, asks boolean, vec_id long, embedding array<double>"), "lists")
    blocks = lists.groupBy("list").agg(*(F.ceil((F.count_if(F.col("asks") == asks) + 1) / BLOCK).cast("int").alias(name)
                                         for asks, name in ((False, "parts"), (True, "askers"))))
    place = F.xxhash64("vec_id")
    dealt = (lists.join(F.broadcast(blocks), "list")
             .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1))
                                           .otherwise(F.array(F.pmod(place, "parts").cast("int")))))
             .withColumn("asker", F.explode(F.when(~F.col("asks"), F.sequence(F.lit(0), F.col("askers") - 1))
                                            .otherwise(F.array(F.pmod(place, "askers").cast("int")))))
             .select("list", "part", "asker", "asks", "vec_id", "embedding"))

    def compared(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks = table.column("asks").to_numpy().astype(bool)
        ids, points = table.column("vec_id").to_numpy(), _array(table.column("embedding").combine_chunks())
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        first = np.flatnonzero(np.diff(ids[order], prepend=-1 - ids[order][:1]))
        asking, found = np.flatnonzero(asks), [np.zeros((0, 2), np.int64)]
        for low in range(0, len(asking), 256):
            some = asking[low:low + 256]
            scores = points[some] @ points[order].T
            scores[ids[some][:, None] == ids[order]] = -np.inf
            if len(first) < len(order):
                top = np.maximum.reduceat(scores, first, axis=1)
                scores[scores < np.repeat(top, np.diff(first, append=len(order)), axis=1)] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            row = np.repeat(np.arange(len(some)), best.shape[1])
            fine = np.isfinite(scores[row, best.ravel()])
            found.append(np.stack((some[row], order[best.ravel()]), axis=1)[fine])
        a, b = np.concatenate(found).T
        return pa.table({"query_id": ids[a], "vec_id": ids[b], "score": np.einsum("ij,ij->i", points[a], points[b])})

    found = (dealt.groupBy("list", "part", "asker").applyInArrow(compared, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector of the ``embeddings`` table."""
    return nearest_vectors(read_texts(spark, root, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)
