"""Training-data operators on small tables, against plain versions of the same work.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer, models

import corpus_pipeline
from fieldledger.llm import (language, line_spread, packing, phrase_index, quality, shingle_join, token_counts,
                             token_files, tokenizing)

ODD = [(1, None), (2, ""), (3, " \n "), (4, "one two"), (4, "one two"), (5, "word " * 30_000), (6, "Éa b\tc d  e 日本")]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def jaccard_classes(rows):
    sets = []
    for doc, text in rows:
        words = (text or "").lower().split()
        sets.append((doc, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()))
    root = {doc: doc for doc, _ in sets}
    for _ in sets:
        for (a, x), (b, y) in combinations(sets, 2):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                root[a] = root[b] = min(root[a], root[b])
    return sorted((doc, len(own), root[doc]) for doc, own in sets)


def test_near_copies(spark):
    random.seed(3)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for group in range(12):
        text = random.choices(words, k=random.choice([3, 12, 60, 150]))
        for _ in range(random.choice([1, 2, 20])):
            own = list(text)
            for _ in range(random.choice([0, 0, 1, 2, 4])):
                own[random.randrange(len(own))] = random.choice(words)
            rows.append((len(rows) + 10, " ".join(own)))
    rows += [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "ONE two"), (6, "word " * 30_000)]
    found = sorted(map(tuple, shingle_join.near_copies(frame(spark, rows)).collect()))
    assert found == jaccard_classes(rows)


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert shingle_join.near_copies(docs).count() == 0
    assert packing.pack_documents(docs, tokenizing.tokenizer_file(packing.TOKENIZER)).count() == 0
    items = frame(spark, [], "item_id long, text string")
    assert phrase_index.find_contamination(docs, items).count() == 0
    sites = frame(spark, [], "doc_id long, source string, text string")
    assert line_spread.drop_widespread_lines(sites).count() == 0


def test_contamination(spark):
    item = "a b c d e f g h i j k"
    docs = frame(spark, [*ODD, (10, f"x {item.upper()}! y"), (11, "b c d e f g h i j"), (12, f"{item}, {item}"), (13, "short: item")])
    items = frame(spark, [(1, item), (2, "Short item"), (3, None), (1, item)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in phrase_index.find_contamination(docs, items).collect()}
    assert found[10] == (13, 11, ["1"]) and found[11] == (9, 0, []) and found[12] == (22, 22, ["1"])
    assert found[13] == (2, 2, ["2"]) and found[1] == (0, 0, []) and found[5] == (30_000, 0, [])
    near = phrase_index.find_contamination(frame(spark, [(1, "a b c x d e f g h i j")]), items, slop=1).first()
    assert near["items"] == ["1"]
    # A word of the document before or after completes no phrase.
    split = frame(spark, [(1, "x a b c d e f g h i"), (2, "j k"), (3, "b c d e f g h i j"), (4, "y a b c d e f g h h i j")]).coalesce(1)
    found = {r.doc_id: (r.n_hit, r["items"]) for r in phrase_index.find_contamination(split, items, slop=1).collect()}
    assert found[1] == found[2] == found[3] == (0, []) and found[4][1] == ["1"]


def test_contamination_against_every_window(spark, small_dir):
    def words(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    windows = {}
    for row in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect():
        own = words(row.text)
        for at in range(max(len(own) - 9, min(len(own), 1))):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(str(row.item_id))
    expected = {}
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        own, hit, items = words(row.text), set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    items |= windows[tuple(own[at:at + size])]
        listed = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[row.doc_id] = (len(own), len(hit), len(items), listed, bool(hit))
    found = phrase_index.benchmark_contamination(spark, small_dir)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected and any(x[4] for x in expected.values())


def test_packed_pieces_give_back_every_document(spark, small_dir):
    tokenizer = Tokenizer.from_str(tokenizing.tokenizer_file(packing.TOKENIZER))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    pieces, places = {}, {}
    for r in packing.packed_corpus(spark, small_dir).collect():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"), 0
        for k, (piece, start, length, crc) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start, crc) == (k, at, zlib.crc32(ids[at:at + length].tobytes())) and (k == 0 or length == 2048)
            at += length
        assert at == len(ids) and (len(pieces[doc_id]) == 1 or len(ids) > 2048)
    for own in places.values():
        own.sort()
        assert [x for x, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 2048
    assert pieces.keys() == texts.keys()


@pytest.mark.parametrize(("name", "keeps"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_piece_tokenizer_equals_the_library(name, keeps):
    own = tokenizing.piece_tokenizer(tokenizing.tokenizer_file(name), keeps)
    texts = ["a  b", " lead", "trail ", "x\n\ny", " \n z", "don't 'LL it's", "éa b́,", "n b   x", "a\x1cb \x1c c",
             "½x² １２", "x—!y", "Σας ΑΣ.", "<|endoftext|> a", "", "a1b2,3!!w'x", "İstanbul ŉ"]
    random.seed(1)
    texts += ["".join(random.choices("aB é\n\t,.'!1 %&日́", k=40)) for _ in range(300)]
    for text in texts:
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_frequent_pieces_outlast_rare_ones(monkeypatch):
    monkeypatch.setattr(tokenizing, "MOST_PIECES", 10)
    own = tokenizing.PieceTokenizer(tokenizing.tokenizer_file("word_bpe_49k.json"), tokenizing.WITHOUT_SPACES)
    rare = " ".join(f"rare{chr(97 + i)}" for i in range(12))
    for text in ("The déjà sea, The déjà sea,", rare, "new The", rare.upper(), "sea déjà newer"):
        assert own.encode(text).tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
        assert text == rare or {"The", "déjà", "sea"} <= own.places.keys()
    assert len(own.places) <= 10


def test_token_files(spark, tmp_path):
    definition = tokenizing.tokenizer_file(token_files.TOKENIZER)
    docs = [(None, "no id"), (None, None), *ODD]
    token_files.write_token_files(frame(spark, docs), str(tmp_path / "ids"), definition)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    own, at = tokenizing.piece_tokenizer(definition, False), 0
    assert [r.doc_id for r in rows] == [doc for doc, _ in docs]
    unnamed = sorted(docs[:2], key=lambda x: len(own.encode(x[1])) != rows[0].n_tokens - 1)
    for row, (_, text) in zip(rows, [*unnamed, *ODD], strict=True):
        ids = np.append(own.encode(text), 1).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_boundaries_select():
    values = np.cumsum(np.random.default_rng(2).integers(0, 900, 1000))
    bounds = token_files.Boundaries.of(values)
    assert values.tolist() == [bounds.select(i) for i in range(1000)]
    assert values.tolist() == [x for b in range(len(bounds.places)) for x in bounds.block(b).tolist()]


def test_packing(spark):
    rows = packing.pack_documents(frame(spark, ODD), tokenizing.tokenizer_file(packing.TOKENIZER)).toPandas()
    sequences = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert sequences.length.sum().max() <= 2048
    assert (sequences.length.cumsum() - rows.length == rows.offset).all()
    long = rows[rows.doc_id == 5].sort_values("piece")
    assert (long.length[1:] == 2048).all() and long.start.tolist() == (long.length.cumsum() - long.length).tolist()


def test_plan_uses_every_piece_once():
    counts = np.random.default_rng(5).integers(0, 40, 2049)
    counts[0] = 0
    plan, used = packing.plan_sequences(counts), np.zeros(2049, int)
    for lengths, n in plan:
        assert sum(lengths) <= 2048
        np.add.at(used, list(lengths), n)
    assert (used == counts).all()
    # No two pieces longer than half a sequence can share one.
    least = max(counts @ np.arange(2049) / 2048, counts[1025:].sum())
    assert sum(n for _, n in plan) <= 1.01 * least


def test_token_counts_equal_a_unigram_model(spark):

    pieces = token_counts.ranked_pieces()
    model = Tokenizer(models.Unigram([*pieces.items(), ("<unk>", -1e3)], unk_id=len(pieces)))
    words = "the them then retition unbelievable a zzzzq thnttion international internationally über".split()
    counts = token_counts.UnigramCounter(pieces).count(words).tolist()
    assert counts == [len(model.encode(token_counts.WORD_START + w).ids) for w in words]
    rows = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(frame(spark, ODD), pieces).collect()}
    assert rows[1] == rows[2] == rows[3] == (0, 0) and rows[5][0] == 30_000


def test_widespread_lines(spark):
    rows = [(k, f"site{k % 12}", f"own line {k}\n Accept all \nrare {k // 4}") for k in range(48)]
    rows += [(100, None, None), (101, "site1", "Accept all"), (101, "site1", "Accept all"), (102, None, "")]
    found = line_spread.drop_widespread_lines(frame(spark, rows, "doc_id long, source string, text string"))
    assert found.columns == ["doc_id", "source", "text", "lines_removed"]
    texts = [(r.doc_id, r.text, r.lines_removed) for r in found.collect()]
    assert len(texts) == len(rows) and (0, rows[0][2], 0) in texts and (100, None, 0) in texts
    assert (7, "own line 7\nrare 1", 1) in texts and texts.count((101, "", 1)) == 2


@pytest.mark.parametrize("n", [200, 2000])
def test_clean_texts_stay_whole_as_the_corpus_grows(spark, n):
    random.seed(6)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in "aeiou"]
    clean = ["\n".join([" ".join(random.choices(words, k=12)), f"{random.choice(words).title()}."]) for _ in range(n)]
    rows = [(k, f"site{k % 20}", f"{text}\nMenu\nAll rights reserved.") for k, text in enumerate(clean)]
    found = line_spread.drop_widespread_lines(frame(spark, rows, "doc_id long, source string, text string"))
    assert {r.doc_id: r.text for r in found.where("doc_id > 0").collect()} == dict(list(enumerate(clean))[1:])


def test_languages(spark):
    model = language.LanguageModel({"en": language.context_tree(["the cat and the dog went to the house "] * 5),
                                    "de": language.context_tree(["der hund und die katze gehen nach haus "] * 5)})
    docs = frame(spark, [(1, "the dog and the house", "x"), (2, "der hund und die katze", None), (3, None, None), (4, "12 !", None)],
                 "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(docs, model).collect()}
    assert found[1][0] == "en" and found[2][0] == "de" and found[3] == found[4] == ("und", 0.0)


def code_length(text, learned):
    """Bits of ``text`` by prediction by partial matching, counted byte by byte."""
    blank, total = b"   ", 0.0
    seen = blank + blank.join(x.encode() for x in learned) + blank
    data = blank + text.encode()
    for at in range(3, len(data)):
        for order in (3, 2, 1, 0):
            context = data[at - order:at]
            after = Counter(seen[k + order] for k in range(len(seen) - order) if seen[k:k + order] == context)
            n = sum(after.values()) + len(after)
            if data[at] in after:
                total += np.log2(n / after[data[at]])
                break
            total += np.log2(n / len(after)) if after else 0
        else:
            total += 8
    return total


@pytest.mark.parametrize("cells", [0, language.CELLS])
def test_code_lengths_are_exact(monkeypatch, cells):
    monkeypatch.setattr(language, "STEP", 14)
    monkeypatch.setattr(language, "CELLS", cells)
    learned = {"a": ["the cat, the hat", "a thé"], "b": ["日本の猫", "the"], "c": ["zz"]}
    texts = ["the hat", "", "日本 thé", "q", "   "]
    model = language.LanguageModel({k: language.context_tree(x) for k, x in learned.items()})
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *(len(x.encode()) for x in texts)])
    expected = [[code_length(x, learned[k]) for k in "abc"] for x in texts]
    assert np.allclose(model.lengths(data, offsets), expected, atol=1e-4)


def test_learned_languages_on_odd_rows(spark):
    assert language.train_language_model(frame(spark, [], "doc_id long, text string, lang string")) is None
    rows = [(None, "the cat and the dog", "en"), (1, None, "en"), (3, "der hund und die katze " * 5000, "de"), (4, "", "fr"), (5, "x", None)]
    docs = frame(spark, rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    found = [(r.doc_id, r.lang_pred) for r in language.identify_languages(docs, model).collect()]
    assert {"en", "de"} <= set(model.languages)
    assert found[:4] == [(None, "en"), (1, "und"), (3, "de"), (4, "und")]


def test_unlabelled_documents_stay(spark):
    docs = frame(spark, [(1, "some text", None), (2, "12 !", None), (3, None, None), (4, "日本", None)],
                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]


def test_quality_on_held_out_rows(spark):
    random.seed(4)
    words = "some plain words that make a quiet little text about rivers and boats".split()
    rows = [(k, " ".join(random.choices(words, k=60)) if k % 4 else " ".join(w + "%%%" for w in random.choices(words, k=60)))
            for k in range(400)]
    labels = frame(spark, [(k, int(bool(k % 4))) for k in range(300)], "doc_id long, quality int")
    docs = frame(spark, rows)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.train_quality_model(docs, labels)).collect()}
    assert all((scores[k] >= 0.7) == bool(k % 4) for k in range(300, 400))


@pytest.mark.parametrize("share", [0.2, 0.5, 0.9])
def test_share_of_good_from_scores(share):
    draw = np.random.default_rng(5)
    unlabelled = draw.normal(size=5000) + 3 * (draw.random(5000) < share)
    assert abs(quality.share_of_good(draw.normal(size=3000) + 3, unlabelled) - share) < 0.05
