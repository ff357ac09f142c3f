"""Token-id files: documents' ids in one array a segment, with Elias-Fano coded document boundaries.

A segment is one binary value: a header, the low bits of the boundaries, their high bits in unary, the
place of each block of boundaries in them, the document ids, and the token ids in the narrowest fixed width.
Boundaries cost about two and a half bits and log2(tokens / documents) bits a document. Documents without an id come
first, and the header says how many.
Segments lie in Parquet files, so that Spark's commit protocol guards the write and any store that Spark reaches
can hold them; ``shard`` and ``segment`` give their order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import read_texts
from fieldledger.llm.tokenizing import piece_tokenizer, tokenizer_file
from fieldledger.session import output_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEGMENT_TOKENS = 1 << 20
BLOCK = 64
"""Document boundaries are read in blocks of so many; a multiple of 8, so that a block's low bits start at a byte."""

_HEAD = struct.Struct("<4sBBxxqqqqq")
_MAGIC = b"EFT3"


class Boundaries:
    """A rising sequence in Elias-Fano form, read in blocks of ``BLOCK`` values or one by one.

    Value i is its high part, the place of the i-th set bit less i, above its ``low_bits`` low bits. ``places`` has
    the place of the first set bit of every block, so that no table of all values is ever built.
    """

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.places = n, low_bits, low, high, places

    @classmethod
    def of(cls, values: np.ndarray) -> Boundaries:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, n)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros((top >> low_bits) + n + 1, np.uint8)
        high[places] = 1
        return cls(n, low_bits, np.packbits(bits.ravel(), bitorder="little"), np.packbits(high, bitorder="little"),
                   places[::BLOCK].astype("<u4"))

    def block(self, b: int) -> np.ndarray:
        """The values from number ``b * BLOCK`` on, ``BLOCK`` of them or those that are left."""
        first, end = b * BLOCK, min(self.n, (b + 1) * BLOCK)
        place = int(self.places[b])
        stop = int(self.places[b + 1]) // 8 + 1 if b + 1 < len(self.places) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[place // 8:stop], bitorder="little")) + place // 8 * 8
        high = ones[np.searchsorted(ones, place):][:end - first] - np.arange(first, end)
        low = np.unpackbits(self.low[first * self.low_bits // 8:-(-end * self.low_bits // 8)], bitorder="little")
        low = low[:(end - first) * self.low_bits].reshape(end - first, self.low_bits).astype(np.int64)
        return high << self.low_bits | low @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value."""
        return int(self.block(i // BLOCK)[i % BLOCK])


class Segment:
    """Documents' ids as one array; ``document(i)`` gives those of the i-th."""

    def __init__(self, data: bytes | memoryview):
        magic, self.width, low_bits, n, self.n_tokens, low, high, self.n_unnamed = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a token segment")
        at = _HEAD.size
        blocks = -(-n // BLOCK)
        self.bounds = Boundaries(n, low_bits, np.frombuffer(data, np.uint8, low, at),
                                 np.frombuffer(data, np.uint8, high, at + low),
                                 np.frombuffer(data, "<u4", blocks, at + low + high))
        at += low + high + 4 * blocks
        self.doc_ids = np.frombuffer(data, "<i8", n, at)
        self.tokens = np.frombuffer(data, f"<u{self.width}", self.n_tokens, at + 8 * n)

    @staticmethod
    def pack(doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
        ids = np.concatenate(tokens)
        width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
        bounds = Boundaries.of(np.cumsum([len(x) for x in tokens]))
        return b"".join((_HEAD.pack(_MAGIC, width, bounds.low_bits, bounds.n, len(ids), len(bounds.low), len(bounds.high),
                                    doc_ids.count(None)),
                         bounds.low.tobytes(), bounds.high.tobytes(), bounds.places.tobytes(), np.array([x or 0 for x in doc_ids], "<i8").tobytes(),
                         ids.astype(f"<u{width}").tobytes()))

    def document(self, i: int) -> np.ndarray:
        return self.tokens[self.bounds.select(i - 1) if i else 0:self.bounds.select(i)]


def write_token_files(docs: DataFrame, path: str, definition: str, keeps_spaces: bool = False, end_id: int = END_ID,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write every document's ids and ``end_id`` to ``path``, in ascending order of ``doc_id``.

    A null text counts as empty. Rows that repeat an id are all written, beside each other. Rows without an
    id come first. Other columns are left aside. Without documents the files hold no segment.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard = piece_tokenizer(definition, keeps_spaces), TaskContext.get().partitionId()
        ids, tokens, held, segment, first = [], [], 0, 0, 0
        end = np.array([end_id], np.uint32)

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (shard, segment, first, held, Segment.pack(ids, tokens))],
                names=["shard", "segment", "first_token", "n_tokens", "data"])

        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                for doc, own in zip(part.column(0).to_pylist(), tokenizer.encode_all(part.column(1).to_pylist()), strict=True):
                    ids.append(doc)
                    tokens.append(np.concatenate((own, end)))
                    held += len(own) + 1
                    if held >= SEGMENT_TOKENS:
                        yield packed()
                        ids, tokens, held, segment, first = [], [], 0, segment + 1, first + held
        if ids:
            yield packed()

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
     .repartitionByRange(F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"))
     .mapInArrow(encoded, "shard long, segment long, first_token long, n_tokens long, data binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the files at ``path``.

    ``start`` counts the ids of all documents before it; the checksum is over 32-bit little-endian ids.
    """
    segments = spark.read.parquet(path)
    starts, total = {}, 0
    for row in segments.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect():
        starts[row.shard] = total
        total += row.n

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, data in zip(*(batch.column(k) for k in range(3)), strict=True):
                segment, begin = Segment(data.as_buffer()), 0
                for b in range(len(segment.bounds.places)):
                    ends = segment.bounds.block(b)
                    begins = np.concatenate(([begin], ends[:-1]))
                    numbers = np.arange(b * BLOCK, b * BLOCK + len(ends))
                    tokens = segment.tokens[begin:ends[-1]].astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(segment.doc_ids[numbers], mask=numbers < segment.n_unnamed),
                         pa.array(begins + (starts[shard.as_py()] + first.as_py())),
                         pa.array(ends - begins),
                         pa.array([zlib.crc32(tokens[a:z]) for a, z in zip(begins - begin, ends - begin, strict=True)], pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])
                    begin = int(ends[-1])

    return segments.select("shard", "first_token", "data").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of the ``documents`` table as token files and list what the files hold."""
    path = output_dir(spark, "token-files")
    write_token_files(read_texts(spark, root, "documents", ["doc_id", "text"]), path, tokenizer_file(TOKENIZER))
    return read_token_files(spark, path)
