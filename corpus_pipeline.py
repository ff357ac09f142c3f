"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns those that it keeps, with the columns of
the ``documents`` table; the last one returns the packed pieces. ``run`` writes every stage's result as Parquet
and reads it again for the next, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm import language, line_spread, packing, phrase_index, shingle_join, tokenizing
from fieldledger.llm.bytebatch import read_texts
from fieldledger.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Label each document with its predicted language; documents without any language go.

    Where no labels are there to learn from, documents with a letter stay as they are.
    """
    del spark, root
    model = language.train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.identify_languages(docs, model)
    known = known.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that many sites share out of the texts; documents left without text by that go."""
    del spark, root
    cut = line_spread.drop_widespread_lines(docs)
    left = cut.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies; documents without words stay.

    Texts are told apart by a 64-bit hash, as rows may repeat an id or have none. Of rows with one text the least stays.
    """
    del spark, root
    mark = F.xxhash64("text").alias("doc_id")
    worded = docs.where(F.col("text").rlike(r"[^ \t-\r]"))
    classes = shingle_join.near_copies(worded.select(mark, "text"))
    first = materialize(classes.where("doc_id = component_id").select(F.col("doc_id").alias("mark")).distinct(), "first-copies")
    single = worded.groupBy(mark.alias("mark")).agg(F.min(F.struct(*docs.columns)).alias("row"))
    return (single.join(first, "mark", "left_semi").select("row.*")
            .union(docs.where(~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)))))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of the ``benchmark`` table; each row is judged by its own text."""
    mark = F.xxhash64("text")
    found = phrase_index.find_contamination(docs.select(mark.alias("doc_id"), "text"),
                                            read_texts(spark, root, "benchmark", ["item_id", "text"]))
    # Written first, so that Spark knows its size: as long as it is small, no text is shuffled.
    leaks = materialize(found.where("n_hit > 0").select(F.col("doc_id").alias("mark")).distinct(), "leaks")
    return docs.join(leaks, mark == leaks["mark"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences."""
    del spark, root
    return packing.pack_documents(docs, tokenizing.tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("site boilerplate", drop_site_boilerplate),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the ``documents`` table at ``root``."""
    docs = read_texts(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
