"""Periodic runs, sketched near copies and hard negatives on small tables, against brute force.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldledger.llm import hard_negatives, hyper_minhash, periodic_runs


def runs_of(words, least=12):
    """(start, length, period) of every run, period by period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def looping_text(kinds, length):
    words = []
    while len(words) < length:
        own = [f"w{random.randrange(kinds)}" for _ in range(random.choice([1, 2, 3, 5, 8, 13, 40]))]
        if words and random.random() < 0.4:
            own = words[-random.randrange(1, len(words) + 1):]
        words += (own * random.choice([1, 2, 3, 9]))[:random.randrange(1, 200)]
    return words[:length]


def test_runs_equal_brute_force(spark):
    random.seed(5)
    texts = [looping_text(random.choice([1, 2, 3, 30]), random.choice([0, 1, 30, 130, 400])) for _ in range(150)]
    rows = [(k, " \n".join(words), "x") for k, words in enumerate(texts)]
    rows += [(None, "a " * 12, "x"), (7, None, "x"), (7, " \t ", None), (900, "loop " * 40_000, "x"), (901, "a A " * 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {}
    for row in found:
        by_id.setdefault(row.doc_id, []).append(([tuple(r) for r in row.runs], row.collapsed))
    for doc, text, _ in rows:
        if doc == 900:
            assert by_id[900] == [([(0, 40_000, 1)], "loop")]
            continue
        words = (text or "").split()
        runs = runs_of(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (runs, " ".join(w for k, w in enumerate(words) if k not in dropped)) in by_id[doc]


def test_runs_of_an_empty_table(spark):
    assert periodic_runs.run_digests(periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string"), least=3)


def groups_of(rows, percent):
    sets = []
    for doc, text in rows:
        words = (text or "").lower().split()
        sets.append((doc, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    root = {doc: doc for doc, _ in sets}

    def top(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for (a, x), (b, y) in combinations(sets, 2):
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return sorted((doc, len(own), top(doc), top(doc) == doc) for doc, own in sets)


def test_sketched_near_copies_equal_brute_force(spark):
    random.seed(8)
    words, rows = [f"w{k}" for k in range(500)], []
    for copies in [1, 2, 2, 3, 5, 40, 120] * 3:
        text = random.choices(words, k=random.choice([4, 11, 40, 90, 400]))
        for _ in range(copies):
            own = list(text)
            for _ in range(random.choice([0, 1, 1, 2, 3])):
                own[random.randrange(len(own))] = random.choice(words)
            rows.append((len(rows) + 10, " ".join(own)))
    rows += [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "ONE two"), (6, "word " * 30_000), (2**60, "one  two")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, hyper_minhash.near_copy_sketches(docs).collect())) == groups_of(rows, 85)


def test_sketched_near_copies_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert hyper_minhash.near_copy_sketches(spark.createDataFrame([], schema)).count() == 0
    alone = hyper_minhash.near_copy_sketches(spark.createDataFrame([(3, "a b c")], schema)).collect()
    assert [tuple(r) for r in alone] == [(3, 1, 3, True)]
    rows = [(None, "same text"), (5, "same text"), (5, "same text"), (None, "other")]
    found = hyper_minhash.near_copy_sketches(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 1, 5, False), (5, 1, 5, True), (5, 1, 5, True), (None, 1, None, True)], key=str)


def test_estimates_lose_what_agrees_by_chance():
    random = np.random.default_rng(2)
    for size in (200, 3000):
        draw = [np.sort(random.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)) for _ in range(60)]
        kept = np.stack([hyper_minhash.registers(x) for x in draw])
        agreeing = np.mean([(kept[a] == kept[b]).mean() for a, b in combinations(range(60), 2)])
        assert abs(agreeing - hyper_minhash.chance_agreement(np.array(size))) < 0.01


def negatives_of(rows, every):
    fine = [(i, label, [math.floor(256 * x) for x in own]) for i, label, own in rows
            if i is not None and label is not None and own is not None and all(x is not None and math.isfinite(x) for x in own)]
    out = []
    for anchor, label, own in fine:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, other, strict=False)), i, other_label) for i, other_label, other in fine if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:5]:
            hard = [x for x in scored if x[2] != label and 30 * -score <= 100 * -x[0] <= 90 * -score][:10]
            out += [(anchor, positive, k + 1, x[1], -score, -x[0]) for k, x in enumerate(hard)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark):
    random.seed(4)
    rows = [(k, random.randrange(3), [random.gauss(0, 0.3) for _ in range(24)]) for k in range(600)]
    rows += [(600 + k, k % 2, rows[10][2]) for k in range(40)]
    rows += [(1000, 1, None), (1001, None, rows[0][2]), (None, 1, rows[0][2]), (1002, 1, [math.nan] * 24), (1003, 1, [None] * 24),
             (1004, 1, [0.0] * 24), (1005, 0, rows[3][2][:7]), (1020, 0, [])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, label int, embedding array<double>, codes string")
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == negatives_of(rows, 20)


def test_hard_negatives_of_large_components_and_empty_tables(spark):
    rows = [(k, k % 2, [float(k * 1_000_003), 1.0 * k]) for k in range(1, 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, hard_negatives.hard_negatives(vectors, F.col("vec_id") == 8).collect())) == [
        r for r in negatives_of(rows, 8) if r[0] == 8]
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
