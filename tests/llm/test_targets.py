"""Resampling, fill-in-the-middle and test passages against plain-Python statements."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sentiscope.llm import decontaminate, fill_middle, importance, queries
from sentiscope.llm.phrase_index import PhraseIndex, suffix_order
from sentiscope.llm.tables import read

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LINES = re.compile(r"[^\n]*\n|[^\n]+")

PASSAGE = " ".join(f"q{i}" for i in range(25))

#: Made-up rows: null, empty and blank texts, a repeated row, a null id, marks inside a text, one very long word and text.
ODD = [(1, f"Lead in. {PASSAGE}, and out"), (1, f"Lead in. {PASSAGE}, and out"), (2, None), (3, ""), (4, " \n\n"), (5, PASSAGE.upper()),
       (6, "a\nb\n\nc"), (7, "has <M> inside\nits text"), (None, PASSAGE + "\n" + PASSAGE), (8, "É é\nÀ" * 30), (9, "y" * 50_000),
       (10, "one line " * 9_000), (11, " ".join(f"q{i}" for i in range(9))), (12, "short one"), (13, "a b " * 40)]

#: Made-up test items: one short, repeated, without words, without an id, and one whose words repeat.
ITEMS = [("7", PASSAGE), ("7", PASSAGE), ("70", PASSAGE + " more"), ("8", "Short ONE"), ("9", None), ("10", "!"),
         (None, "lead in q0 q1 q2 q3 q4 q5 q6 q7"), ("11", "a b " * 6)]


@pytest.fixture(scope="module", params=["odd rows", "table"])
def tables(request, spark, sf0001):
    if request.param == "table":
        return read(spark, sf0001, "documents"), read(spark, sf0001, "benchmark")
    docs = spark.createDataFrame([(*row, "clash", 0) for row in ODD], "doc_id long, text string, score string, place int")
    return docs, spark.createDataFrame(ITEMS, "item_id string, text string")


def words(text):
    return WORDS.findall((text or "").translate(ASCII_LOWER))


def test_importance_resampling(tables):
    docs, target = tables

    def features(text):
        own = words(text)
        return [zlib.crc32(f.encode()) % 10_000 for f in own + [f"{a} {b}" for a, b in zip(own, own[1:])]]

    rows = [(r.doc_id, features(r.text), len(words(r.text))) for r in docs.collect()]
    s = Counter(b for _, own, _ in rows for b in own)
    t = Counter(b for r in target.collect() for b in features(r.text))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    scored = []
    for doc_id, own, n_words in rows:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    fit = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(fit[:len(fit) * 25 // 100])}
    found = importance.resample(docs, target, 25).select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((*r, ranks.get(id(r)))) for r in scored)


def test_a_target_is_preferred(spark):
    docs = spark.createDataFrame([(i, " ".join(f"{'good' if i % 4 == 0 else 'other'}{j}" for j in range(30))) for i in range(400)],
                                 "doc_id long, text string")
    target = spark.createDataFrame([(" ".join(f"good{j}" for j in range(30)),)], "text string")
    drawn = importance.resample(docs, target, 20).where("rank is not null")
    assert drawn.count() == 80 and drawn.where("doc_id % 4 = 0").count() > 40  # 20 without a preference


@pytest.mark.parametrize("rates", [fill_middle.Rates(), fill_middle.Rates(60, 20, 3)])
def test_fill_in_the_middle(tables, rates, monkeypatch):
    docs, _ = tables
    expected = []
    for row in docs.collect():
        text = row.text or ""
        lines = LINES.findall(text)
        digest = hashlib.sha256(f"{rates.seed}:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        form, sizes, output = "psm", (len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rates.rearranged:
            form, sizes, output = "plain", (None, None), text
        elif h[3] % 100 < rates.suffix_first:
            form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
        expected.append((row.doc_id, len(lines), form, *sizes, output, text))
    found = fill_middle.output_digests(docs, rates).collect()
    assert sorted(repr((*r[:5], bytes(r[5]), bytes(r[6]))) for r in found) == sorted(
        repr((*r[:5], *(hashlib.sha256(x.encode()).digest() for x in r[5:]))) for r in expected)
    texts = fill_middle.rearranged_texts(docs, rates)
    assert texts.columns == docs.columns
    assert sorted(repr((r.doc_id, r.text or "")) for r in texts.collect()) == sorted(repr((r[0], r[5])) for r in expected)


def test_suffix_order_and_phrase_index():
    rng = np.random.default_rng(5)
    for size, letters in ((1, 1), (50, 1), (400, 2), (3000, 40)):
        symbols = np.append(rng.integers(0, letters + 1, size), 0)
        text = symbols.tolist()
        shown = [x + 1000 if x else sum(y == 0 for y in text[:i]) for i, x in enumerate(text)]
        assert suffix_order(np.array(shown)).tolist() == sorted(range(len(text)), key=lambda i: shown[i:])
        index = PhraseIndex.build(symbols)
        for length in (1, 2, 5):
            for at in rng.integers(0, len(text), 20):
                phrase = text[at:at + length]
                if 0 in phrase or len(phrase) < length:
                    continue
                first, end = index.find(np.array([[0, *phrase]]))
                expected = [i for i in range(len(text)) if text[i:i + length] == phrase]
                assert sorted(index.locate(np.arange(first[0], end[0])).tolist()) == expected


@pytest.mark.parametrize("block, shard", [(200_000, 1_000_000), (5, 60)])
def test_test_passages(tables, block, shard, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard)
    docs, benchmark = tables
    if block == 5 and "url" not in docs.columns:
        benchmark = benchmark.limit(4)  # a few blocks are enough
    items = [(r.item_id, words(r.text)) for r in benchmark.collect()]
    windows: dict[tuple, set] = {}
    for item, own in items:
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(None if item is None else str(item))
    lengths = sorted({len(w) for w in windows})
    expected = []
    for row in docs.collect():
        own, hit, named = words(row.text), set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                if (found := windows.get(tuple(own[i:i + length]))) is not None:
                    hit.update(range(i, i + length))
                    named |= found - {None}
        expected.append((row.doc_id, len(own), sorted(hit), sorted(named)))
    found = decontaminate.find_passages(decontaminate.index_documents(docs), benchmark).collect()
    assert sorted(repr((r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"])) for r in found) == sorted(
        map(repr, expected))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([(1, PASSAGE)], "doc_id long, text string")
    assert importance.resample(docs, items, 25).count() == 0
    assert fill_middle.output_digests(docs).count() == 0
    assert decontaminate.find_passages(decontaminate.index_documents(docs), spark.createDataFrame(ITEMS, items.schema)).count() == 0
    assert decontaminate.find_passages(decontaminate.index_documents(some), items).first()["spans"] == []


def test_queries_return_a_row_for_each_document(spark, folder):
    documents = read(spark, folder, "documents").count()
    for query in (queries.draw_like_benchmark, queries.rearrange_for_infilling, queries.find_benchmark_passages):
        assert query(spark, folder).count() == documents
    restored = queries.rearrange_for_infilling(spark, folder).join(
        read(spark, folder, "documents").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as digest"), "doc_id")
    assert restored.where("restored_sha256 != digest").count() == 0
