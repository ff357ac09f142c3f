"""Exact links inside families of documents that may be near copies, and the classes that the links make.

A family is searched like a graph: a set is compared with the sets that nothing has reached yet, then each set it
reached does the same. Copies of one text are all reached from the first, so a family of true copies costs about
as much as its size, and only links that connect something leave a task. Large families are cut into blocks, and
every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import SPACE, WordHasher, release_memory, releasing, scramble, shingles, text_slices
from fieldledger.llm.components import link_components
from fieldledger.session import materialize

FILTER_BITS = 1 << 26
BLOCK_DOCS, BLOCK_SHINGLES = 2000, 1 << 20
TASK_SHINGLES = 1 << 21


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct hashes of its runs of ``width`` words) of a text column; ASCII case is ignored."""
    hasher = WordHasher(SPACE)
    for low, _, data, offsets in text_slices(column):
        runs, bounds = shingles(*hasher.words(data, offsets), width)
        for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            yield low + k, np.unique(runs[start:end])


def node_of(own: np.ndarray) -> int:
    """A 64-bit hash of a whole set; documents with equal sets are one node."""
    return int(scramble(np.array([scramble(own).sum() + np.uint64(len(own))])).view(np.int64)[0])


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect all of ``n`` members that ``near`` (member, others) -> mask connects."""
    left, waiting, a, b = np.arange(n), [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(left):
        if waiting:
            own = waiting.pop()
        else:
            own, left = left[0], left[1:]
        if len(left):
            hit = near(own, left)
            if hit.any():
                reached = left[hit]
                a.append(np.full(len(reached), own))
                b.append(reached)
                waiting += reached.tolist()
                left = left[~hit]
    return np.concatenate(a), np.concatenate(b)


class Overlaps:
    """Similarity of one set with many others; sets must come in order of size."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = np.array([len(x) for x in sets]), percent
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = counts[codes] > 1
        self.row, self.codes = np.repeat(np.arange(len(sets)), self.sizes)[shared], codes[shared]
        self.starts = np.searchsorted(self.row, np.arange(len(sets) + 1))
        self.own, self.mark = self.codes, np.zeros(len(counts), bool)
        self.own_starts, self.held = self.starts, len(sets)

    def near(self, own: int, others: np.ndarray) -> np.ndarray:
        """Which of ``others`` are similar enough to the set ``own``; others only become fewer from call to call."""
        if 2 * len(others) < self.held:
            alive = np.zeros(len(self.sizes), bool)
            alive[others] = True
            keep = alive[self.row]
            self.row, self.codes, self.held = self.row[keep], self.codes[keep], len(others)
            self.starts = np.searchsorted(self.row, np.arange(len(self.sizes) + 1))
        size, hit = self.sizes[own], np.zeros(len(others), bool)
        first, last = np.searchsorted(self.sizes[others], (-(-self.percent * size // 100), size * 100 // self.percent + 1))
        if first == last:
            return hit
        low, high = self.starts[others[first]], self.starts[others[last - 1] + 1]
        mine = self.own[self.own_starts[own]:self.own_starts[own + 1]]
        self.mark[mine] = True
        sums = np.concatenate(([0], np.cumsum(self.mark[self.codes[low:high]])))
        self.mark[mine] = False
        some = others[first:last]
        overlap = sums[self.starts[some + 1] - low] - sums[self.starts[some] - low]
        hit[first:last] = 100 * overlap >= self.percent * (size + self.sizes[some] - overlap)
        return hit


def bit_filter(values: DataFrame) -> np.ndarray:
    """A bit array of fixed size that marks the values of a one-column table of 64-bit numbers."""
    place = F.pmod(F.col(values.columns[0]), F.lit(FILTER_BITS))
    pages = (values.select(place.alias("place")).groupBy(F.floor(F.col("place") / 32768).cast("int").alias("page"))
             .agg(F.bitmap_construct_agg(F.pmod("place", F.lit(32768))).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in pages:
        bits[row.page * 4096:(row.page + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def marked(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may be among those that the filter was made of."""
    at = values % FILTER_BITS
    return (bits[at >> 3] >> (at & 7) & 1).astype(bool)


def in_blocks(rows: DataFrame, group: str, blocks: F.Column, tasks: int) -> DataFrame:
    """``rows`` with ``task``, ``low`` and ``high``: small groups share tasks, and two blocks of a large one meet in one."""
    rows = rows.withColumn("blocks", blocks.cast("int")).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), F.lit(tasks))).otherwise(F.col(group))
    return (rows.withColumn("task", task).withColumn("low", F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")))
            .withColumn("high", F.greatest("own", "other")).drop("blocks", "own", "other"))


def family_members(docs: DataFrame, text: str, width: int, nodes: DataFrame, families: DataFrame) -> DataFrame:
    """(family, node, hashes): the shingle sets of the nodes in ``families`` (node, root), made from the texts again.

    ``nodes`` has a 64-bit hash of one text for each node, as ``mark``. A bit filter of them keeps other texts out.
    """
    bits = docs.sparkSession.sparkContext.broadcast(bit_filter(nodes.join(families, "node").select("mark")))

    @releasing
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            batch = batch.filter(pa.array(marked(bits.value, batch.column(1).to_numpy())))
            found, hashes = [], []
            for _, own in shingle_sets(batch.column(0), width):
                if len(own) and (node := node_of(own)) not in seen:
                    seen.add(node)
                    found.append(node)
                    hashes.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(hashes, pa.binary())], names=["node", "hashes"])

    texts = docs.select(F.col(text).cast("string").alias("text"))
    sets = texts.select("text", F.xxhash64("text")).mapInArrow(wanted, "node long, hashes binary")
    sets = sets.groupBy("node").agg(F.first("hashes").alias("hashes"))
    return sets.join(families, "node").select(F.col("root").alias("family"), "node", "hashes")


def exact_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar enough within each family of ``members`` (family, node, hashes)."""
    members = materialize(members.withColumn("size", F.octet_length("hashes") / 8), "family-sets")
    sizes = materialize(members.groupBy("family").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("shingles")), "families")
    total = sizes.agg(F.sum("shingles")).first()[0] or 0
    cores = members.sparkSession.sparkContext.defaultParallelism
    blocks = F.ceil(F.greatest(F.col("docs") / BLOCK_DOCS, F.col("shingles") / BLOCK_SHINGLES))
    several = sizes.where("docs > 1").select("family", F.when(F.col("docs") == 2, 1).otherwise(blocks).alias("parts"))
    dealt = in_blocks(members.join(several, "family").select("family", "node", "hashes", "parts"), "family", F.col("parts"),
                      max(4 * cores, int(total // TASK_SHINGLES) + 1))

    def compared(table: pa.Table) -> pa.Table:
        release_memory()
        table = table.combine_chunks()
        family, nodes = table.column("family").to_numpy(), table.column("node").to_numpy()
        hashes, a, b = table.column("hashes").chunk(0), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        sizes = np.diff(np.frombuffer(hashes.buffers()[1], np.int32)[hashes.offset:hashes.offset + len(hashes) + 1])
        order = np.lexsort((nodes, sizes, family))
        for rows in np.split(order, np.flatnonzero(np.diff(family[order])) + 1):
            if len(rows) > 1:
                sets = Overlaps([np.frombuffer(hashes[i].as_buffer(), np.uint64) for i in rows.tolist()], percent)
                low, high = spanning_links(len(rows), sets.near)
                a.append(nodes[rows[low]])
                b.append(nodes[rows[high]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return (dealt.select("task", "low", "high", "family", "node", "hashes").groupBy("task", "low", "high")
            .applyInArrow(compared, "a long, b long"))


def classes_of(sets: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``sets`` (doc_id, n_shingles, node) under links between nodes."""
    roots = link_components(links)
    smallest = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    named = smallest.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    named = materialize(named, "named-nodes")
    classes = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialize(named.join(classes, "root").select("node", "component_id"), "components")
    return (sets.select("doc_id", "n_shingles", "node").join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
