"""Near copies by exact Jaccard similarity of word shingles, grouped into classes of linked documents.

Two documents link when the shingles they share are at least ``percent`` of all shingles of both. Whatever order all
shingles are put in, such a pair shares one among its first fifth or so. So documents that share one of these
prefix shingles, and whose sizes and short sketches allow a link, are candidates. Candidates form families, and each
further order splits the families again: only documents that met under every order stay together. What is left is
compared on whole sets. The first order puts common shingles last, so that passages of many documents bring few of
them together.

Inside a task, documents of one shingle are searched like a graph, and only links that connect something leave the task.
So what is written grows with the number of documents, however large a group of copies is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import read_texts, release_memory, releasing, scramble
from fieldledger.llm.components import array_components, link_components
from fieldledger.llm.families import classes_of, exact_links, family_members, node_of, shingle_sets, spanning_links
from fieldledger.llm.hyper_minhash import BUCKETS, distinct_sketches, registers, sketches
from fieldledger.session import materialize

WIDTH = 5
PERCENT = 80
ORDERS = 2
COMMON_FROM = 10
"""A shingle counts as common from about this many documents on."""
COMMON_MOST = 1 << 20
"""Common shingles known to every task, the most frequent first. Any set of them gives the same links."""
TASK_POSTINGS, CHUNK_POSTINGS = 1 << 21, 1 << 18
SPREAD = 5
"""Standard errors by which a sketch may agree less than a link lets expect."""

DOC = np.dtype([("family", np.int64), ("node", np.int64), ("size", np.int32), ("sketch", np.uint64, BUCKETS // 64)])

Sets = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, int, np.ndarray]]]


def text_sets(width: int) -> Sets:
    """Reads (0, node, shingle hashes) from rows of texts, each set once a task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
        seen: set[int] = set()
        for batch in batches:
            for _, own in shingle_sets(batch.column(0), width):
                if len(own) and (node := node_of(own)) not in seen:
                    seen.add(node)
                    yield 0, node, own

    return read


def member_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray]]:
    """Reads (family, node, shingle hashes) from rows of family members."""
    for batch in batches:
        for family, node, hashes in zip(*(batch.column(k).to_pylist() for k in range(2)), batch.column(2), strict=True):
            yield family, node, np.frombuffer(hashes.as_buffer(), np.uint64)


def common_shingles(rows: DataFrame, read: Sets, least: int = COMMON_FROM, most: int = COMMON_MOST) -> np.ndarray:
    """Shingles of about ``least`` documents or more, in order of their hashes; at most ``most``.

    Counts leave out shingles that are single within a few million, so that few rows are shuffled. They only steer the
    order of shingles, which may be any.
    """

    @releasing
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(parts), return_counts=True)
            keep = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(values[keep].view(np.int64)), pa.array(counts[keep])], names=["shingle", "n"])

        parts, held = [], 0
        for _, _, own in read(batches):
            parts.append(own)
            held += len(own)
            if held > 4 * CHUNK_POSTINGS:
                yield counted(parts)
                parts, held = [], 0
        if parts:
            yield counted(parts)

    found = (rows.mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .where(F.col("n") >= least).orderBy(F.desc("n"), "shingle").limit(most).select("shingle").toArrow())
    return np.sort(found.column("shingle").to_numpy().astype(np.int64).view(np.uint64))


def prefix(own: np.ndarray, percent: int, order: int, last: np.ndarray) -> np.ndarray:
    """The first shingles of a set under an order, as many as a link needs to share one; those in ``last`` come last."""
    size = len(own) - -(-percent * len(own) // 100) + 1
    mixed = scramble(own ^ np.uint64(order + 1)) >> np.uint64(1)
    if len(last):
        at = np.minimum(np.searchsorted(last, own), len(last) - 1)
        mixed |= (last[at] == own).astype(np.uint64) << np.uint64(63)
    return np.partition(mixed, size - 1)[:size] if size < len(mixed) else mixed


def token_links(rows: DataFrame, read: Sets, percent: int, order: int, last: np.ndarray, total: int) -> DataFrame:
    """Links (a, b) that connect nodes of one family which share a prefix shingle and may be similar enough.

    ``total`` is about how many shingles ``rows`` hold.
    """
    buckets = int(total * (100 - percent) / 100 // TASK_POSTINGS) + 2
    agreeing = (1 + percent / 100) / 2
    most = BUCKETS * (1 - agreeing + SPREAD * (agreeing * (1 - agreeing) / BUCKETS) ** 0.5)

    @releasing
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt() -> pa.RecordBatch:
            key = scramble(np.concatenate(keys))
            doc = np.repeat(np.arange(len(docs), dtype=np.uint32), [len(x) for x in keys])
            by = np.argsort(key % np.uint64(buckets), kind="stable")
            key, doc = key[by], doc[by]
            edges = np.searchsorted(key % np.uint64(buckets), np.arange(buckets + 1, dtype=np.uint64))
            listed, parts = np.array(docs, DOC), []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                held, place = np.unique(doc[low:high], return_inverse=True)
                parts.append(((key[low:high] >> np.uint64(32)).astype(np.uint32).tobytes(), place.astype(np.uint32).tobytes(), listed[held].tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int64()), *(pa.array(x, pa.binary()) for x in zip(*parts, strict=True))],
                                              names=["bucket", "keys", "places", "docs"])

        keys, docs, held = [], [], 0
        for family, node, own in read(batches):
            keys.append(prefix(own, percent, order, last) ^ scramble(np.array([family]))[0])
            docs.append((family, node, len(own), np.packbits(registers(own) & 1).view(np.uint64)))
            held += len(keys[-1])
            if held > CHUNK_POSTINGS:
                yield dealt()
                keys, docs, held = [], [], 0
        if docs:
            yield dealt()

    def met(table: pa.Table) -> pa.Table:
        release_memory()
        docs = [np.frombuffer(x.as_buffer(), DOC) for x in table.column("docs")]
        shift = np.cumsum([0, *map(len, docs)])
        docs = np.concatenate(docs)
        _, first, same = np.unique(docs["node"], return_index=True, return_inverse=True)
        docs = docs[first]
        posting = np.concatenate([
            np.frombuffer(key.as_buffer(), np.uint32).astype(np.uint64) << np.uint64(32)
            | same[np.frombuffer(place.as_buffer(), np.uint32) + low].astype(np.uint64)
            for key, place, low in zip(table.column("keys"), table.column("places"), shift, strict=False)])
        posting.sort()
        posting = posting[np.concatenate(([True], posting[1:] != posting[:-1]))[:len(posting)]]
        key, place = (posting >> np.uint64(32)).astype(np.uint32), posting.astype(np.uint32)
        del posting, same
        starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))[:len(key)]
        sizes = np.diff(np.append(starts, len(key)))
        # Copies share many shingles; a list of documents that was there before tells nothing new.
        lists = np.add.reduceat(scramble(place), starts) if len(starts) else np.zeros(0, np.uint64)
        own = np.flatnonzero(sizes > 1)
        own = own[np.unique(lists[own], return_index=True)[1]]

        def near(a: int | np.ndarray, b: np.ndarray) -> np.ndarray:
            apart = np.bitwise_count(docs["sketch"][a] ^ docs["sketch"][b]).sum(axis=1)
            x, y = docs["size"][a].astype(np.int64), docs["size"][b].astype(np.int64)
            return (apart <= most) & (100 * np.minimum(x, y) >= percent * np.maximum(x, y)) & (docs["family"][a] == docs["family"][b])

        pairs = starts[own[sizes[own] == 2]]
        a, b = place[pairs], place[pairs + 1]
        hit = near(a, b)
        low, high = [a[hit]], [b[hit]]
        for k in own[sizes[own] > 2].tolist():
            members = place[starts[k]:starts[k] + sizes[k]]
            a, b = spanning_links(len(members), lambda x, others, members=members: near(members[x], members[others]))
            low.append(members[a])
            high.append(members[b])
        label = array_components(len(docs), np.concatenate(low), np.concatenate(high))
        moved = np.flatnonzero(label != np.arange(len(docs)))
        return pa.table({"a": docs["node"][moved], "b": docs["node"][label[moved]]})

    return (rows.mapInArrow(postings, "bucket long, keys binary, places binary, docs binary")
            .groupBy("bucket").applyInArrow(met, "a long, b long"))


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that links lead to from each document.

    A null or wordless text has no shingles and stays alone; rows with the same text, or the same id, each
    give a row. A row without an id takes its class's smallest id, if there is one. An empty table gives an empty result.
    Other columns of ``docs`` are left aside.
    """
    own = materialize(sketches(docs, doc_id, text, width), "sketches")
    nodes = materialize(distinct_sketches(own).drop("registers"), "nodes")
    texts, read = docs.select(F.col(text).cast("string")), text_sets(width)
    total = nodes.agg(F.sum("size")).first()[0] or 0
    links = token_links(texts, read, percent, 0, common_shingles(texts, read), total)
    families = materialize(link_components(links), "candidate-families")
    members = materialize(family_members(docs, text, width, nodes, families), "candidate-sets")
    for order in range(1, ORDERS):
        held = members.agg(F.sum(F.octet_length("hashes")) / 8).first()[0] or 0
        roots = link_components(token_links(members, member_sets, percent, order, np.zeros(0, np.uint64), held))
        members = members.drop("family").join(roots, "node").select(F.col("root").alias("family"), "node", "hashes")
    return classes_of(own, exact_links(members, percent))


def near_copy_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy class of every document of the ``documents`` table."""
    return near_copies(read_texts(spark, root, "documents", ["doc_id", "text"]))
