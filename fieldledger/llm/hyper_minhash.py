"""Near copies by compressed MinHash sketches, confirmed on whole shingle sets.

A document's word shingles are dealt into buckets by their hash, and each bucket keeps its smallest hash in one byte:
the number of leading zeros and the first bits behind them. Two documents agree in a bucket about as often as their
sets are similar, and a little oftener, since compressed values also agree by chance; how often depends on the sizes
and is taken off the estimate. Bands of buckets serve as keys: documents that agree in a whole band are compared by
their sketches. Those whose estimate comes near the wanted similarity form families, in which the sets themselves
are compared. Sketches only pick what is compared, so every link is exact; a link at the limit escapes all bands
about once in five million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import read_texts, release_memory, releasing, scramble
from fieldledger.llm.components import link_components
from fieldledger.llm.families import classes_of, exact_links, family_members, in_blocks, node_of, shingle_sets, spanning_links
from fieldledger.session import materialize

WIDTH, PERCENT = 5, 85
BUCKETS, BAND = 128, 5
ZERO_BITS, VALUE_BITS = 4, 4
SPREAD = 5
"""Standard errors that an estimate may fall short of the wanted similarity by."""
BLOCK_DOCS, TASK_ROWS = 4000, 100_000
SKETCH = "doc_id long, n_shingles long, node long, registers binary"

_HELPERS = scramble(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The compressed smallest hash of every bucket, for sorted 64-bit hashes (at least one).

    An empty bucket takes the value of a filled one; which one depends only on what is filled.
    """
    edges = np.searchsorted(hashes >> np.uint64(57), np.arange(BUCKETS + 1, dtype=np.uint64))
    filled = np.flatnonzero(edges[1:] > edges[:-1])
    fraction, exponent = np.frexp(((hashes[edges[filled]] << np.uint64(7)) >> np.uint64(11)).astype(np.float64) + 0.5)
    zeros = np.clip(53 - exponent, 0, (1 << ZERO_BITS) - 1)
    values = (zeros << VALUE_BITS | ((fraction - 0.5) * (2 << VALUE_BITS)).astype(np.int64)).astype(np.uint8)
    if len(filled) == BUCKETS:
        return values
    out = values[_HELPERS[:, filled].argmin(axis=1)]
    out[filled] = values
    return out


def chance_agreement(size: np.ndarray) -> np.ndarray:
    """How often buckets of two unrelated sets of about ``size`` shingles agree after compression."""
    zeros, value = np.divmod(np.arange(1 << ZERO_BITS + VALUE_BITS), 1 << VALUE_BITS)
    low = (1 + value / (1 << VALUE_BITS)) * 0.5 ** (zeros + 1)
    high = low + 0.5 ** (zeros + 1) / (1 << VALUE_BITS)
    each = np.maximum(1, np.asarray(size, np.float64) / BUCKETS)[..., None]
    low = np.where(zeros == (1 << ZERO_BITS) - 1, low - 0.5 ** (zeros + 1), low)
    return (((1 - low) ** each - (1 - np.minimum(high, 1)) ** each) ** 2).sum(axis=-1)


def estimated(agreeing: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The similarity that a share of agreeing buckets speaks for, less what agrees by chance."""
    return (agreeing - chance) / (1 - chance)


def sketches(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """(doc_id, n_shingles, node, registers, mark): each document's sketch, with hashes of its set and its text."""

    @releasing
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, kept = [], [], []
            for _, own in shingle_sets(batch.column(1), width):
                sizes.append(len(own))
                nodes.append(node_of(own) if len(own) else None)
                kept.append(registers(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(kept, pa.binary()), batch.column(2)],
                names=["doc_id", "n_shingles", "node", "registers", "mark"])

    own = F.col(text).cast("string")
    return docs.select(F.col(doc_id).cast("long"), own, F.xxhash64(own)).mapInArrow(sketched, SKETCH + ", mark long")


def distinct_sketches(own: DataFrame) -> DataFrame:
    """(node, size, registers, mark) of every distinct shingle set."""
    return own.where("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("size"), F.first("registers").alias("registers"), F.min("mark").alias("mark"))


def similar_families(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, root): nodes (node, size, registers) that estimated similarity connects share a root."""
    bands = F.array(*(F.xxhash64(F.lit(k), F.substring("registers", k * BAND + 1, BAND)) for k in range(BUCKETS // BAND)))
    keys = nodes.select("node", F.explode(bands).alias("key"))
    crowded = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = materialize(keys.join(crowded, "key"), "band-rows")
    cores = nodes.sparkSession.sparkContext.defaultParallelism
    dealt = in_blocks(rows.join(nodes, "node"), "key", F.ceil(F.col("n") / BLOCK_DOCS), max(4 * cores, rows.count() // TASK_ROWS + 1))
    wanted = percent / 100
    least = wanted - SPREAD * (wanted * (1 - wanted) / BUCKETS) ** 0.5

    def compared(table: pa.Table) -> pa.Table:
        release_memory()
        key, node, size = (table.column(x).to_numpy() for x in ("key", "node", "size"))
        sketch = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint8).reshape(-1, BUCKETS)
        order = np.lexsort((node, key))
        key, node, size, sketch = key[order], node[order], size[order], sketch[order]
        chance = chance_agreement(size)

        def near(own: int | np.ndarray, others: np.ndarray) -> np.ndarray:
            agreeing = (sketch[others] == sketch[own]).mean(axis=1)
            fits = 100 * np.minimum(size[own], size[others]) >= percent * np.maximum(size[own], size[others])
            return fits & (estimated(agreeing, np.maximum(chance[own], chance[others])) >= least)

        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(starts, len(key)))
        pairs = starts[sizes == 2]
        pairs = pairs[near(pairs, pairs + 1)]
        a, b = [pairs], [pairs + 1]
        for start, n in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            low, high = spanning_links(n, lambda own, others, start=start: near(start + own, start + others))
            a.append(start + low)
            b.append(start + high)
        ends = np.sort(np.stack((node[np.concatenate(a)], node[np.concatenate(b)])), axis=0)
        ends = np.unique(ends, axis=1)
        return pa.table({"a": ends[0], "b": ends[1]})

    links = (dealt.select("task", "low", "high", "key", "node", "size", "registers").groupBy("task", "low", "high")
             .applyInArrow(compared, "a long, b long").distinct())
    return link_components(links)


def near_copy_sketches(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                       percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): near copies share the smallest id of their group, which is kept.

    Two documents link when their distinct shingles of ``width`` words are at least ``percent`` (80 or more) percent
    similar. ASCII case is ignored. A shorter text is one shingle; a null or blank one has none, stays alone and is
    kept. Rows that repeat a text or an id each give a row; of rows with the smallest id all are kept. A row without an
    id is kept only if no row of its group has one. An empty table gives an empty result, and other columns are left aside.
    """
    own = materialize(sketches(docs, doc_id, text, width), "sketches")
    nodes = materialize(distinct_sketches(own), "sketch-nodes")
    families = materialize(similar_families(nodes.drop("mark"), percent), "sketch-families")
    members = family_members(docs, text, width, nodes, families)
    found = classes_of(own, exact_links(members, percent))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def sketched_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy groups of the ``documents`` table."""
    return near_copy_sketches(read_texts(spark, root, "documents", ["doc_id", "text"]))
