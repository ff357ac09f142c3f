"""Removal of lines that many sites share, such as notices and menus.

How many sites a line is on is estimated by a HyperLogLog sketch a line, merged in the aggregation. Only lines
whose estimate is too near the limit to tell are counted exactly. Short lines such as "And." recur on many sites
by chance, the more the larger the table is; a line stays if the frequency of its words explains how often it
stands there. A widespread line stays in the document
with the smallest id and goes from all others, so that no text is lost altogether. Everything runs as
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.session import materialize
from fieldledger.sources.tables import read_table

MOST_SITES = 9
"""A line on more sites than this is boilerplate."""
SKETCH_BITS = 10
NEAR = 0.15
"""Estimates within this share of the limit are checked; the sketches err by about 0.03."""
BEYOND_CHANCE = 50
"""A line must be so many times as frequent as lines of its length would be if their words were drawn alone."""
RUNNING_WORDS = 5
"""Words are counted in lines of at least so many, so that notices of a word or two don't explain themselves."""


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, site, own, line): each trimmed line and its hash; blank lines are left out."""
    line = F.explode(F.filter(F.transform(F.split("text", "\n"), lambda x: F.trim(x)), lambda x: x != ""))
    return docs.select("doc_id", "site", line.alias("own")).select("doc_id", "site", "own", F.xxhash64("own").alias("line"))


def widespread_lines(docs: DataFrame, most_sites: int = MOST_SITES) -> DataFrame:
    """(line, keeper, sites) of lines on more than ``most_sites`` sites; docs have (doc_id, site, text)."""
    lines = _lines(docs)
    spread = materialize(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
                                  F.min("doc_id").alias("keeper"))
        .where(F.col("sites") > most_sites * (1 - NEAR)), "line-spread")
    sure = F.col("sites") > (most_sites + 1) * (1 + NEAR)
    near = spread.where(~sure).select("line", "keeper")
    exact = (lines.join(near, "line").select("line", "keeper", "site").distinct()
             .groupBy("line", "keeper").agg(F.count("site").alias("sites")).where(F.col("sites") > most_sites))
    return spread.where(sure).select("line", "keeper", "sites").unionByName(exact)


def _words(line: str) -> F.Column:
    return F.filter(F.split(F.lower(line), r"[^\p{L}\p{M}\p{N}]+"), lambda x: x != "")


def lines_by_chance(docs: DataFrame, found: DataFrame) -> DataFrame:
    """(line) of those of ``found`` that are about as frequent in ``docs`` as their words let expect.

    Words, and lines of each length, are counted over all documents.
    """
    words = _lines(docs).select(_words("own").alias("words")).select("words", F.size("words").alias("size"))
    running = F.when(F.col("size") >= RUNNING_WORDS, F.col("words")).otherwise(F.array().cast("array<string>"))
    # One pass counts both: a line's length stands among its words, told apart by a blank.
    counts = materialize(words.select(F.explode(F.concat(running, F.array(F.concat(F.lit(" "), F.col("size").cast("string"))))).alias("word"))
                         .groupBy("word").agg(F.count(F.lit(1)).alias("uses")), "word-uses")
    is_length = F.col("word").startswith(" ")
    lengths = counts.where(is_length).select(F.trim("word").cast("int").alias("size"), F.col("uses").alias("lines"))
    counts = counts.where(~is_length)
    total = counts.agg(F.sum("uses")).first()[0] or 1
    named = (_lines(docs).join(found.select("line"), "line").groupBy("line")
             .agg(F.count(F.lit(1)).alias("times"), F.min("own").alias("own"))
             .select("line", "times", _words("own").alias("words")))
    likely = (named.select("line", "times", F.size("words").alias("size"), F.explode("words").alias("word"))
              .join(counts, "word").groupBy("line", "times", "size")
              .agg(F.count(F.lit(1)).alias("known"), F.sum(F.log(F.col("uses") / total)).alias("chance"))
              .where(F.col("known") == F.col("size")))
    return (likely.join(lengths, "size")
            .where(F.col("times") <= BEYOND_CHANCE * F.col("lines") * F.exp("chance")).select("line"))


def drop_widespread_lines(docs: DataFrame, most_sites: int = MOST_SITES, site: str = "source") -> DataFrame:
    """``docs`` with ``text`` less the lines that are on more than ``most_sites`` sites, and ``lines_removed``.

    Lines that are on so many sites by chance stay. A null text stays null, and a null site counts as none. Rows
    that repeat an id are treated alike. A row without an id keeps no widespread line. All rows and other columns
    stay as they are; a column named ``lines_removed`` is replaced.
    """
    docs = docs.drop("lines_removed")
    own = docs.select("doc_id", F.col(site).cast("string").alias("site"), "text")
    spread = materialize(widespread_lines(own, most_sites), "widespread-lines")
    shared = materialize(spread.join(lines_by_chance(own, spread), "line", "left_anti"), "shared-lines")
    names = set(docs.columns)
    doc, cut = (next(f"{name}{k}" for k in range(len(names) + 1) if f"{name}{k}" not in names) for name in ("doc", "cut"))
    found = (_lines(own).select("doc_id", "line").distinct().join(shared.select("line", "keeper"), "line")
             .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
             .groupBy(F.col("doc_id").alias(doc)).agg(F.collect_set("line").alias(cut)))
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found[doc]), "left")
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda x: ~F.array_contains(cut, F.xxhash64(F.trim(x))))
    touched = F.col(cut).isNotNull() & F.col("text").isNotNull()
    columns = [F.when(touched, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text") if c == "text"
               else docs[c] for c in docs.columns]
    removed = F.when(touched, F.size(parts) - F.size(kept)).otherwise(0).alias("lines_removed")
    return joined.select(*columns, removed)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table without lines that its sites share."""
    docs = read_table(spark, root, "documents", ["doc_id", "source", "text"])
    return drop_widespread_lines(docs).select("doc_id", "text", "lines_removed")
