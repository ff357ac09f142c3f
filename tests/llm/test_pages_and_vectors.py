"""Page texts and vector search on small tables. All pages are made up for these tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldledger.llm import templates, vector_search


def page(k: int) -> str:
    return (f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav>"
            f"<div><span>Call us today</span></div><h1>Head {k}</h1><p>First &amp; <b>bold\n text<p>Second<br>line {k}"
            f"<form><p>Search</form><div class='comments'><p>Nice!</div><footer>&copy;</footer>")


def test_page_texts(spark):
    rows = [(k, "http://a.example/x", page(k)) for k in range(6)]
    rows += [(10, None, None), (11, "http://b.example/", ""), (12, "http://b.example/", page(12)),
             (13, "u", "<body><div class=ad>x</div><article><h1>A</h1><p>B</p></article>rest")]
    found = {r.page_id: (r.text, r.n_chars) for r in templates.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3][0] == "Head 3\nFirst & bold text\nSecond line 3"
    assert found[12][0] == "Call us today\nHead 12\nFirst & bold text\nSecond line 12"
    assert found[10] == found[11] == ("", 0) and found[13] == ("A\nB", 3)


@pytest.mark.parametrize(("html", "text"), [
    ("<div class='page has-sidebar'><article><p>A</p></article></div>", "A"),
    ("<form id=main><div class='site sidebar'><article><p>A</p></article></div></form>", "A"),
    ("<article><p class='notice-period'>A</p><div class='cookie-notice'>x</div><p id=siteFooter>y</p></article>", "A"),
    ("<article><p>Long story</p><article><p>Nice!</p></article></article><article class='comment-body'><p>x</p></article>",
     "Long story"),
    ("<div><p>Story</p></div><section id=comments><article><p>Longer comment</p></article></section>", "Story"),
    ("<main><article><p>A</p></article></main><div class='related posts'><article><p>Teaser</p></article></div>", "A"),
    ("<form><h1>A</h1><p>Story</p></form><footer><p>x</p></footer>", "A\nStory"),
    ("<p>A<a title='1 > 0' href=x>b</a> it's <i class=don't>c</i><!-- x", "Ab it's c"),
    ("<p>A</p><a href='x", "A")])
def test_what_belongs_to_the_article(html, text):
    assert templates.main_text(html) == text


@pytest.mark.parametrize("part", ["<a ", "<li>", "<div>", "<a href=\"", "<!", "<i>", "<div><i></p>", "<article>", "</i x='", "<p><b class="])
def test_broken_pages_take_time_in_proportion(part):
    def seconds(n):
        page = "<h1>A</h1>" + part * n
        start = time.process_time()
        templates.page_hashes(page), templates.main_text(page)
        return time.process_time() - start

    assert min(seconds(40_000) for _ in range(2)) < 4 * min(seconds(20_000) for _ in range(3)) + 0.05


def test_repeated_and_chance_boxes_stay(spark):
    copied = "<div><h1>A</h1><p>Long story</p><ul><li>Point</li></ul></div>"
    rows = [(k, f"http://a.example/{k}", copied) for k in range(8)]
    # The same article with another date on each page.
    rows += [(k, f"http://b.example/{k}", f"<span>{k}</span><div><article><p>Story</p><ul><li>Point</li></ul></article></div>")
             for k in range(10, 18)]
    rows += [(k, "http://c.example/", f"<p>Page {k}</p>" + "<ul><li>Yes</li></ul>" * (k < 106) + "<ul><li>Menu</li></ul>")
             for k in range(100, 1100)]
    found = {r.page_id: r.text for r in templates.extract_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "A\nLong story\nPoint" and found[12] == "Story\nPoint"
    assert found[101] == "Page 101\nYes" and found[900] == "Page 900"


@pytest.mark.parametrize(("n", "spread"), [(3000, 0), (12_000, 0.8)])
def test_recall_against_brute_force(spark, n, spread):
    random = np.random.default_rng(1)
    points = random.normal(size=(n, 16))
    points *= np.exp(spread * random.normal(size=(n, 1)))
    rows = [(k, x.tolist()) for k, x in enumerate(points)]
    rows += [(90000, None), (90020, [0.0] * 16), (90040, [float("nan")] * 16), (90060, [None] * 16), (90080, [1.0])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                          F.col("vec_id") % 20 == 0, 10).toPandas()
    scores, hits = points[::20] @ points.T, 0
    for k, own in enumerate(scores):
        own[20 * k] = -np.inf
        hits += len(set(np.argsort(-own)[:10]) & set(found.vec_id[found.query_id == 20 * k]))
    assert set(found.query_id) == set(range(0, n, 20)) and hits >= 0.9 * 10 * len(scores)
    assert np.allclose(found.score, (points[found.query_id] * points[found.vec_id]).sum(axis=1))


def test_searched_lists_suffice_among_many():
    points = np.random.default_rng(2).normal(size=(30_000, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    fitted, fresh, others = np.split(points, 3)
    centroids = vector_search.Centroids(vector_search.balanced_centroids(fitted, 800))
    ratio = vector_search.ratio_to_search(centroids, others[:300], np.zeros((300, len(fresh)), bool), fresh, 10)
    asking, stored = others[300:500], others[500:]
    best = np.argsort(-asking @ stored.T, axis=1)[:, :10]
    ids, keep = centroids.listed(stored)
    row, found = centroids.within(asking, ratio)
    sought = np.zeros((200, 800), bool)
    sought[row, found] = True
    assert np.mean([(sought[k][ids[own]] & keep[own]).any(axis=1).mean() for k, own in enumerate(best)]) >= 0.95
    assert len(row) < 0.6 * sought.size


@pytest.mark.parametrize("n", [1, 2, 30, 900])
def test_graph_finds_nearest_centroids(n):
    random = np.random.default_rng(3)
    points, asking = random.normal(size=(n, 24)), random.normal(size=(150, 24))
    graph, most = vector_search.Centroids(points), min(n, 20)
    ids, gaps = graph.nearest(asking, 20)
    real = np.linalg.norm(asking[:, None] - points, axis=2)
    assert ids.shape == (150, most) and all(len(set(x)) == most for x in ids.tolist())
    assert np.allclose(gaps, np.take_along_axis(real, ids, axis=1), atol=1e-3)
    assert np.mean([len(set(x) & set(y)) / most for x, y in zip(ids, np.argsort(real, axis=1)[:, :most], strict=True)]) > 0.95


def test_copies_take_no_places(spark):
    points = np.random.default_rng(4).normal(size=(400, 8))
    rows = [(k, x.tolist()) for k, x in enumerate(points)] * 4 + [(7, (points[7] * x).tolist()) for x in (1.1, 1.2, 1.3)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                          F.col("vec_id") % 20 == 0, 10).toPandas()
    scores = points[::20] @ points.T
    scores[:, 7] = np.maximum(scores[:, 7], 1.3 * scores[:, 7])
    scores[np.arange(20), np.arange(0, 400, 20)] = -np.inf
    expected = {(20 * k, x) for k, own in enumerate(scores) for x in np.argsort(-own)[:10].tolist()}
    assert len(found) == 200 and len(expected & set(zip(found.query_id, found.vec_id, strict=True))) >= 180


def test_no_usable_vector(spark):
    rows = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(rows, F.lit(True)).count() == 0
