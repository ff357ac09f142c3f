"""Every stage of the corpus pipeline on rows with null and repeated ids, and lines counted over all documents.

All texts are made up for these tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from fieldledger.llm import line_spread, shingle_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row0 string, doc0 string"
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "sk", "m")]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows_of(texts, ids=None):
    ids = ids or range(1, len(texts) + 1)
    return [(i, t, "xx", f"site{k}", len(t or ""), "r", "d") for k, (i, t) in enumerate(zip(ids, texts, strict=True))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    items = [(1, prose(12, "item"))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def kept(stage, spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    a, b = prose(80, 1), prose(80, 2)
    rows = rows_of([a, a, a + " end", b, b, None, None], [7, 7, None, None, None, 3, None])
    out = kept(corpus_pipeline.keep_one_of_near_copies, spark, rows, folder)
    assert len(out) == 4 and [t for _, t in out].count(b) == 1 and [t for _, t in out].count(None) == 2
    assert kept(corpus_pipeline.keep_one_of_near_copies, spark, [], folder) == []


def test_only_rows_with_a_passage_go(spark, folder):
    clean, leak = prose(40, 3), f"{prose(9, 4)} {prose(12, 'item')} {prose(9, 5)}"
    rows = rows_of([clean, leak, leak, clean, None], [1, 1, None, None, 5])
    assert kept(corpus_pipeline.drop_benchmark_passages, spark, rows, folder) == sorted([(1, clean), (None, clean), (5, None)], key=str)


def test_notices_go_and_clean_lines_stay(spark, folder):
    notice = "Subscribe to our weekly newsletter today"
    texts = [f"{prose(15, k)}\n{notice}\n{prose(12, -k)}" for k in range(1, 25)]
    rows = rows_of([*texts, None, ""], [*range(1, 24), None, 30, 31])
    out = kept(corpus_pipeline.drop_site_boilerplate, spark, rows, folder)
    assert len(out) == len(rows) and sum(notice in (t or "") for _, t in out) == 1
    assert sorted((t or "").replace(f"\n{notice}", "") for _, t in out) == sorted((t or "").replace(f"\n{notice}", "") for *_, t in [r[:2] for r in rows])


def test_unlabelled_rows_with_letters_stay(spark, folder):
    rows = [(i, t, None, "s", 0, "r", "d") for i, t in ((1, "some text"), (1, "12 34"), (None, "words"), (None, None))]
    assert kept(corpus_pipeline.keep_known_languages, spark, rows, folder) == [(1, "some text"), (None, "words")]


def test_packing_holds_every_row(spark, folder):
    rows = rows_of([prose(50, 1), prose(60, 2), None, ""], [4, 4, None, 9])
    packed = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()
    assert sorted((r.doc_id for r in packed), key=str) == [4, 4, 9, None]


def test_site_counts_are_exact_near_the_limit(spark):
    rows = [(site * 100 + line, f"site{site}", f"line number {line}") for line in range(1, 30) for site in range(line)]
    docs = spark.createDataFrame(rows, "doc_id long, site string, text string")
    found = {r.line for r in line_spread.widespread_lines(docs, 9).select("line").collect()}
    assert len(found) == 20


def test_near_copies_spread_over_many_partitions(spark):
    base = prose(60, 9).split()
    texts = [" ".join([*base[:k % 60], "x", *base[k % 60 + 1:]]) if k % 3 else " ".join(base) for k in range(63)]
    ids = [2**60 + k for k in range(62)] + [None]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string").repartition(40)
    assert {r.component_id for r in shingle_join.near_copies(docs).collect()} == {2**60}
    one = shingle_join.near_copies(spark.createDataFrame([(5, "a b c d e f")], "doc_id long, text string")).collect()
    assert [tuple(r) for r in one] == [(5, 2, 5)]
