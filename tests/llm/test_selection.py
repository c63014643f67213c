"""Copies, near copies, repeated lines, quality and toxicity against plain-Python statements."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from sentiscope.llm import exact_dedup, ngram_join, quality, toxicity
from sentiscope.llm.tables import read

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

BASE = " ".join(f"w{i}" for i in range(60))

#: Made-up rows: null, empty and blank texts, ties in case, a repeated row, a null id, one very long word.
ODD = [(1, BASE), (2, BASE.upper()), (2, BASE.upper()), (3, BASE.replace("w7 ", "x ")), (4, None), (5, ""), (6, " \n\t "),
       (7, "one two"), (8, "ONE two"), (9, "É é"), (10, "é é"), (None, BASE), (11, "y" * 50_000),
       (12, BASE + "\n" + BASE), (13, "\n".join([BASE.replace("w30", "z"), "short line", "short line"]))]


@pytest.fixture(scope="module", params=["odd rows", "table"])
def docs(request, spark, sf0001):
    if request.param == "table":
        return read(spark, sf0001, "documents").select("doc_id", "text")
    return spark.createDataFrame(ODD, "doc_id long, text string")


def union_find(ids, links):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_exact_copies(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(ASCII_LOWER)].append(doc_id)
    half = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1 or doc_id is null")
    found = exact_dedup.deduplicate(*half).collect()
    expected = []
    for text, ids in groups.items():
        best = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).digest()
        expected += [(i, best, len(ids), i is not None and i == best, digest) for i in ids]
    assert sorted(map(repr, ((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found))) == sorted(map(repr, expected))


def test_perfect_hash_has_a_slot_for_each_digest_and_none_for_others():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    sizes, bits, slots = exact_dedup.build_slots(digests)
    assert sorted(slots) == list(range(3000))
    assert exact_dedup.build_slots([])[2].tolist() == []
    others = exact_dedup.find_slots([hashlib.sha256(b"x%d" % i).digest() for i in range(100)], sizes, bits)
    assert others.max() < 3000


@pytest.mark.parametrize("frequent", [50, 2])
def test_similar_documents(docs, monkeypatch, frequent):
    """With 2, nearly every shared shingle counts as frequent."""
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    sets = {}
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for doc_id, text in rows:
        words = WORDS.findall((text or "").translate(ASCII_LOWER))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i in sets if i is not None]
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b]
             and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    component = union_find(ids, links)
    found = ngram_join.similar_documents(docs).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        (i, len(sets[i]), component[i]) for i in ids}
    assert all(r.component_id == 1 for r in found if r.doc_id is None)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def with_passage(i, every_other=None):
    """70 words, the last ten of them for ``i`` alone: too many to match other lines, unless only every other one is new."""
    return BASE.split()[:60] + [every_other if every_other and k % 2 else f"w{i}x{k}" for k in range(10)]


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = read(spark, sf001, "documents").select("doc_id", "text"), read(spark, sf001, "labels")
    scored = toxicity.score(docs, toxicity.learn(docs, labels)).where(toxicity.held_out())
    rows = scored.join(labels, "doc_id").select("toxic", "score").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    better = sum((t > c) + (t == c) / 2 for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert better > 0.8


def test_toxicity_without_examples_or_texts(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumnRenamed("text", "text")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn(docs, none) is None
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}
    model = toxicity.Model({"one": 3.0}, -1.0)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[7] == scores[8] > 0.5 > scores[4] == scores[5]


def plain_counts(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_quality_counts_and_thresholds(spark):
    clean = [(i, " ".join(f"{'abcdefgh'[(i + k) % 8] * (3 + (i * k) % 4)}{k}" for k in range(60)), "en", None) for i in range(150)]
    bad = [(200, "# ".join(f"w{k}" for k in range(80)), "en", None), (201, "a b c " * 40, "xx", "s"), (202, None, None, None)]
    docs = spark.createDataFrame(clean + bad, "doc_id long, text string, lang string, source string")
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    for doc_id, text, _, _ in clean + bad:
        r = rows[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
    assert all(rows[i].kept for i in range(150))
    assert not rows[200].kept and "symbols_per_word" in rows[200].failed_rules and not rows[200].base_failed
    assert rows[201].base_failed and rows[202].base_failed


@pytest.mark.parametrize("operator", [
    lambda d: exact_dedup.deduplicate(d, d), ngram_join.similar_documents, quality.judge,
    ])
def test_empty_tables_stay_empty(spark, operator):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert operator(docs).collect() == []


def test_shingles_of_a_slice():
    texts = pa.array([f"Été {i} à La Mer et AU soleil" for i in range(50)])
    whole, part = ngram_join.shingle_sets(texts), ngram_join.shingle_sets(texts.slice(20, 10))
    assert [a.tolist() for a in part] == [a.tolist() for a in whole[20:30]]
