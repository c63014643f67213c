"""Jobs checked against plain-Python statements of their semantics."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sentiscope.plans import jobs
from tests import brute
from tests.compare import assert_same_rows


def table(folder, name):
    return pq.read_table(os.path.join(folder, name + ".parquet")).to_pylist()


@pytest.fixture(scope="module")
def feed_rows(folder):
    return table(folder, "feed_messages")


@pytest.fixture(scope="module")
def stored(feed_rows):
    return brute.stored_posts(feed_rows)


def nonblank(stored):
    return {k: r for k, r in stored.items() if r["text"] not in ("", " ")}


def test_feed_rejects(spark, folder, feed_rows):
    expected = [(r["delivery_id"], r["analysis_id"], r["received_at"], brute.feed_reason(r["payload"]))
                for r in feed_rows if brute.feed_reason(r["payload"]) is not None]
    assert_same_rows(jobs.feed_rejects(spark, folder).collect(), expected)


def test_split_concatenated_payloads(spark, folder, feed_rows):
    expected = []
    for r in feed_rows:
        if brute.feed_reason(r["payload"]) == "several_objects":
            objs, _ = brute.split_objects(r["payload"])
            for i, o in enumerate(objs, 1):
                expected.append((r["delivery_id"], r["analysis_id"], i,
                                 *[o.get(k) if isinstance(o.get(k), str) else None for k in ("id_str", "text", "lang")]))
    assert expected, "the data holds back-to-back payloads"
    assert_same_rows(jobs.split_concatenated_payloads(spark, folder).collect(), expected)


def test_normalize_post_text(spark, folder, stored):
    expected = [(a, p, brute.normalize(r["text"])) for (a, p), r in stored.items()]
    assert_same_rows(jobs.normalize_post_text(spark, folder).collect(), expected)


@pytest.mark.parametrize("keep", [False, True])
def test_tokenize_posts(spark, folder, stored, keep):
    expected = [(a, p, brute.tokenize(r["text"], keep)) for (a, p), r in nonblank(stored).items()]
    fn = jobs.tokenize_posts_keep_negations if keep else jobs.tokenize_posts
    assert_same_rows(fn(spark, folder).collect(), expected)


def test_term_frequencies(spark, folder, stored):
    expected = []
    for (a, p), r in nonblank(stored).items():
        for term, n in Counter(brute.tokenize(r["text"])).items():
            expected.append((a, p, term, n))
    assert_same_rows(jobs.term_frequencies(spark, folder).collect(), expected)


def test_hashed_term_frequencies(spark, folder, stored):
    expected = []
    for (a, p), r in nonblank(stored).items():
        for b, n in Counter(brute.bucket(t, 1_500_000) for t in brute.tokenize(r["text"])).items():
            expected.append((a, p, b, n))
    assert_same_rows(jobs.hashed_term_frequencies(spark, folder).collect(), expected)


def test_tf_idf_weights(spark, folder, stored):
    import math
    docs = {k: brute.tokenize(r["text"]) for k, r in nonblank(stored).items()}
    n = len(docs)
    df = Counter(t for toks in docs.values() for t in set(toks))
    expected = []
    for (a, p), toks in docs.items():
        for term, c in Counter(toks).items():
            idf = math.log((n + 1) / (df[term] + 1))
            expected.append((a, p, term, c, idf, c * idf))
    assert_same_rows(jobs.tf_idf_weights(spark, folder).collect(), expected)


def test_frames(spark, folder):
    lines = [(r["source"], r["seq"], r["analysis_id"], r["line"]) for r in table(folder, "wire_lines")]
    frames = brute.reassemble(lines)
    assert_same_rows(jobs.reassemble_frames(spark, folder).collect(), frames)
    decoded = [(s, f, a, *brute.decode(fr)) for s, f, _, a, fr in frames if brute.decode(fr)]
    assert_same_rows(jobs.decode_wire_posts(spark, folder).collect(), decoded)
    audit = {}
    framed_lines = Counter()
    for s, f, last, a, fr in frames:
        framed_lines[s] += sum(1 for src, seq, _, line in lines if src == s and f <= seq <= last and line != "")
    for src, seq, aid, line in lines:
        audit.setdefault(src, {"a": aid, "lines": 0, "empty": 0})
        audit[src]["lines"] += 1
        audit[src]["empty"] += line == ""
    expected = []
    for src, v in audit.items():
        nf = sum(1 for fr in frames if fr[0] == src)
        np_ = sum(1 for d in decoded if d[0] == src)
        fl = framed_lines[src]
        expected.append((src, v["a"], v["lines"], v["empty"], fl, v["lines"] - v["empty"] - fl, nf, np_, nf - np_))
    assert_same_rows(jobs.frame_loss_audit(spark, folder).collect(), expected)


def test_route_posts_by_keywords(spark, folder, stored):
    analyses = table(folder, "analyses")
    posts = {(p, r["text"]) for (a, p), r in stored.items()}
    expected = {}
    for an in analyses:
        sets = {frozenset(brute.phrase_words(k)) for k in an["keywords_text"].split(",")}
        sets.discard(frozenset())
        for p, text in posts:
            w = brute.words(text)
            hits = {s for s in sets if s <= w}
            if hits:
                key = (an["analysis_id"], p)
                expected[key] = expected.get(key, set()) | hits
    rows = [(a, p, len(h)) for (a, p), h in expected.items()]
    assert_same_rows(jobs.route_posts_by_keywords(spark, folder).collect(), rows)


def test_top_hashtags(spark, folder, stored):
    import re
    counts = {}
    for (a, p), r in stored.items():
        for tag in {t.lower() for t in re.findall(r"#([^\W]+)", r["text"])}:
            counts.setdefault(a, Counter())[tag] += 1
    expected = []
    for a, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        expected += [(a, i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    assert_same_rows(jobs.top_hashtags_per_analysis(spark, folder).collect(), expected)


def test_naive_bayes_model_and_scores(spark, folder, stored):
    corpus = table(folder, "corpus_rows")
    docs = []
    for r in corpus:
        lab = (r["polarity"] or "").strip()
        if r["dataset"] == "train" and lab in ("0", "4") and r["text"] is not None and r["text"] not in ("", " "):
            docs.append((int(lab == "4"), brute.tokenize(r["text"])))
    v = 1_500_000
    idf, loglik, prior, totals, n = brute.naive_bayes_parameters(docs, [0, 1], v)
    params = jobs.train_naive_bayes_model(spark, folder).collect()
    expected = [(c, b, idf[b], loglik[(c, b)], prior[c]) for (c, b) in loglik]
    assert_same_rows(params, expected, digits=7)
    scored = {(r["analysis_id"], r["post_id"]): r["sentiment"] for r in jobs.score_stored_posts(spark, folder).collect()}
    assert set(scored) == set(nonblank(stored))
    for (a, p), r in nonblank(stored).items():
        s = brute.naive_bayes_scores(brute.tokenize(r["text"]), idf, loglik, prior, totals, n, v)
        if abs(s[1] - s[0]) >= 1e-9 * abs(s[0]):
            assert scored[(a, p)] == (1.0 if s[1] > s[0] else 0.0)


def test_evaluation_law(spark, folder):
    m = jobs.evaluate_naive_bayes(spark, folder).first()
    c = {r["outcome"]: r["rows"] for r in jobs.confusion_counts(spark, folder).collect()}
    assert (m["tp"], m["tn"], m["fp"], m["fn"], m["other"]) == tuple(c.get(k, 0) for k in ("TP", "TN", "FP", "FN", "other"))
    decided = m["tp"] + m["tn"] + m["fp"] + m["fn"]
    assert m["accuracy"] == pytest.approx(100.0 * (m["tp"] + m["tn"]) / decided)


def _rank_ok(values, q, got):
    """``got`` is a value whose rank differs from ceil(q n) by at most 0.01 n."""
    import math
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_authors(spark, folder, stored):
    exact = {}
    for (a, p), r in stored.items():
        exact.setdefault(a, [0, set()])
        exact[a][0] += 1
        if r["author_id"] is not None:
            exact[a][1].add(r["author_id"])
    for row in jobs.approx_distinct_authors(spark, folder).collect():
        posts, authors = exact[row["analysis_id"]]
        assert row["posts"] == posts
        assert abs(row["authors"] - len(authors)) <= 0.05 * len(authors)


def test_delivery_lag_percentiles(spark, folder, feed_rows):
    import datetime as dt
    lags = {}
    for r in feed_rows:
        if brute.feed_reason(r["payload"]) is None:
            import json
            created = json.loads(r["payload"]).get("created_at")
            try:
                t = dt.datetime.strptime(created[4:], "%b %d %H:%M:%S %z %Y")
            except (TypeError, ValueError):
                continue
            lags.setdefault(r["analysis_id"], []).append((r["received_at"] - t).total_seconds())
    rows = jobs.delivery_lag_percentiles(spark, folder).collect()
    assert {r["analysis_id"] for r in rows} == set(lags)
    for r in rows:
        v = lags[r["analysis_id"]]
        assert r["deliveries"] == len(v) and r["max_lag"] == pytest.approx(max(v))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok([round(x, 6) for x in v], q, round(r[col], 6))


def test_keyword_sentiment_counts(spark, folder, stored):
    bank = {(r["analysis_id"], r["post_id"]): r["sentiment"] for r in jobs.post_bank(spark, folder).collect()}
    expected = Counter()
    for an in table(folder, "analyses"):
        phrases = {}
        for k in an["keywords_text"].split(","):
            w = brute.phrase_words(k)
            if w:
                phrases[" ".join(w)] = set(w)
        for (a, p), r in stored.items():
            if a != an["analysis_id"]:
                continue
            for name, ws in phrases.items():
                if ws <= brute.words(r["text"]):
                    s = bank[(a, p)]
                    expected[(a, name, "posts")] += 1
                    expected[(a, name, {1.0: "positive", 0.0: "negative", -2.0: "pending"}[s])] += 1
    keys = {(a, n) for a, n, _ in expected}
    rows = [(a, n, expected[(a, n, "posts")], expected[(a, n, "positive")], expected[(a, n, "negative")],
             expected[(a, n, "pending")]) for a, n in keys]
    assert_same_rows(jobs.keyword_sentiment_counts(spark, folder).collect(), rows)


def _near_tie(scores):
    vals = sorted(scores.values(), reverse=True)
    return len(vals) > 1 and abs(vals[0] - vals[1]) < 1e-9 * abs(vals[1])


def _train_docs(folder, labels, mapping):
    rows = brute.accepted_corpus(table(folder, "corpus_rows"))
    return [(mapping[r["label"]], brute.tokenize(r["text"])) for r in rows
            if r["dataset"] == "train" and r["label"] in labels and r["text"] not in ("", " ")]


def test_score_posts_tf_only(spark, folder, stored):
    score = brute.multinomial_nb(_train_docs(folder, (0, 4), {0: 0, 4: 1}), [0, 1], 150_000, use_idf=False,
                                 feature=lambda t: brute.bucket(t, 150_000))
    got = {(r["analysis_id"], r["post_id"]): r["sentiment"] for r in jobs.score_posts_tf_only(spark, folder).collect()}
    assert set(got) == set(nonblank(stored))
    for key, r in nonblank(stored).items():
        s = score(brute.tokenize(r["text"]))
        if not _near_tie(s):
            assert got[key] == (1.0 if s[1] > s[0] else 0.0)


def test_train_naive_bayes_three_class(spark, folder):
    score = brute.multinomial_nb(_train_docs(folder, (0, 2, 4), {0: 0, 2: 1, 4: 2}), [0, 1, 2], 1_500_000)
    rows = brute.accepted_corpus(table(folder, "corpus_rows"))
    test_rows = {r["row_id"]: r for r in rows if r["dataset"] == "test" and r["text"] not in ("", " ")}
    got = {r["row_id"]: (r["label"], r["predicted_label"]) for r in jobs.train_naive_bayes_three_class(spark, folder).collect()}
    assert set(got) == set(test_rows)
    for rid, r in test_rows.items():
        s = score(brute.tokenize(r["text"]))
        if not _near_tie(s):
            best = max(sorted(s), key=lambda c: s[c])
            assert got[rid] == (r["label"], 2 * best)


def test_train_naive_bayes_vocab(spark, folder, stored):
    docs = _train_docs(folder, (0, 4), {0: 0, 4: 1})
    counts = Counter(t for _, toks in docs for t in toks)
    vocab = {t: i for i, (t, _) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:262_144])}
    score = brute.multinomial_nb(docs, [0, 1], len(vocab), feature=vocab.get)
    got = {(r["analysis_id"], r["post_id"]): r["sentiment"] for r in jobs.train_naive_bayes_vocab(spark, folder).collect()}
    assert set(got) == set(nonblank(stored))
    for key, r in nonblank(stored).items():
        s = score(brute.tokenize(r["text"]))
        if not _near_tie(s):
            assert got[key] == (1.0 if s[1] > s[0] else 0.0)


def test_plain_hashed_features(spark, folder):
    import math
    rows = brute.accepted_corpus(table(folder, "corpus_rows"))
    train = [r for r in rows if r["dataset"] == "train"]
    n = len(train)
    df = Counter(b for r in train for b in {brute.bucket(t, 65_536) for t in brute.java_whitespace_split(r["text"])})
    freq = Counter(str(r["label"]) for r in train)
    index = {lab: i for i, (lab, _) in enumerate(sorted(freq.items(), key=lambda kv: (-kv[1], kv[0])))}
    expected = []
    for r in rows:
        tf = Counter(brute.bucket(t, 65_536) for t in brute.java_whitespace_split(r["text"]))
        buckets = sorted(tf)
        weights = [tf[b] * (math.log((n + 1) / (df.get(b, 0) + 1)) if df.get(b, 0) >= 5 else 0.0) for b in buckets]
        expected.append((r["row_id"], r["dataset"], index.get(str(r["label"]), len(index)), buckets, weights))
    assert_same_rows(jobs.plain_hashed_features(spark, folder).collect(), expected)


def test_top_terms_by_polarity(spark, folder):
    rows = brute.accepted_corpus(table(folder, "corpus_rows"))
    occ, docs = Counter(), Counter()
    for r in rows:
        if r["dataset"] == "train" and r["label"] in (0, 4) and r["text"] not in ("", " "):
            toks = brute.tokenize(r["text"])
            lab = int(r["label"] == 4)
            for t in toks:
                occ[(lab, t)] += 1
            for t in set(toks):
                docs[(lab, t)] += 1
    expected = []
    for lab in (0, 1):
        terms = sorted(((t, occ[(lab, t)], docs[(lab, t)]) for (lb, t) in occ if lb == lab),
                       key=lambda x: (-x[1], -x[2], x[0]))[:20]
        expected += [(lab, i + 1, t, o, d) for i, (t, o, d) in enumerate(terms)]
    assert_same_rows(jobs.top_terms_by_polarity(spark, folder).collect(), expected)


def test_export_corpus_by_class(spark, folder):
    names = {0: "negative", 2: "neutral", 4: "positive"}
    expected = [(r["row_id"], r["dataset"], names[r["label"]], " ".join(brute.tokenize(r["text"])))
                for r in brute.accepted_corpus(table(folder, "corpus_rows")) if r["text"] not in ("", " ")]
    assert_same_rows(jobs.export_corpus_by_class(spark, folder).collect(), expected)


def test_lexicon_and_vector_jobs(spark, folder, stored):
    vectors = brute.parse_vectors(table(folder, "vector_lines"))
    lexicon = table(folder, "lexicon_lines")
    toks = {k: brute.tokenize(r["text"]) for k, r in nonblank(stored).items()}
    occ = Counter(t for ts in toks.values() for t in ts)
    attach = [(w, vectors[w][0] if w in vectors else None, n) for w, n in occ.items()]
    assert_same_rows(jobs.attach_word_vectors(spark, folder).collect(), attach)
    pairs = Counter((a, b) for ts in toks.values() for a, b in zip(ts, ts[1:]))
    sim = [(a, b, n, brute.cosine(vectors[a][0], vectors[b][0]) if a in vectors and b in vectors else None)
           for (a, b), n in pairs.items()]
    assert_same_rows(jobs.word_similarity(spark, folder).collect(), sim, digits=7)
    pos = {r["line"] for r in lexicon if r["list_name"] == "positive"}
    neg = {r["line"] for r in lexicon if r["list_name"] == "negative"}
    hits = {}
    for (a, p), r in stored.items():
        h = hits.setdefault(a, [0, 0, 0, 0])
        if r["text"] not in ("", " "):
            h[0] += 1
            for t in toks[(a, p)]:
                h[1] += 1
                h[2] += t in pos
                h[3] += t in neg
    expected = [(a, *h, h[2] - h[3]) for a, h in hits.items()]
    assert_same_rows(jobs.lexicon_hits_by_analysis(spark, folder).collect(), expected)


@pytest.mark.parametrize("block", [100_000, 7])
def test_nearest_lexicon_word(spark, folder, block, monkeypatch):
    import numpy as np
    from sentiscope.operators import lexicon as lx
    monkeypatch.setattr(lx, "CANDIDATE_BLOCK", block)
    vectors = brute.parse_vectors(table(folder, "vector_lines"))
    lexicon = table(folder, "lexicon_lines")
    lex_words = {r["line"] for r in lexicon}
    cands = sorted({(r["line"], r["list_name"]) for r in lexicon if r["line"] in vectors})
    mat = np.array([vectors[w][0] for w, _ in cands])
    got = {r["word"]: (r["nearest"], r["polarity"], r["similarity"]) for r in jobs.nearest_lexicon_word(spark, folder).collect()}
    expected_words = {w for w, (v, _) in vectors.items() if w not in lex_words and any(x != 0 for x in v)}
    assert set(got) == expected_words
    for w in expected_words:
        sims = [brute.cosine(vectors[w][0], row) or -2.0 for row in mat]
        best = max(sims)
        nearest, pol, sim = got[w]
        assert sim == pytest.approx(best, abs=1e-9)
        assert sims[cands.index((nearest, pol))] >= best - 1e-6


def test_keyword_hit_counts(spark, folder, stored):
    expected = []
    by_analysis = {}
    for (a, p), r in stored.items():
        by_analysis.setdefault(a, []).append(brute.words(r["text"]))
    for an in table(folder, "analyses"):
        a = an["analysis_id"]
        if a not in by_analysis:
            continue
        phrases = {}
        for k in an["keywords_text"].split(","):
            w = brute.phrase_words(k)
            if w:
                phrases[" ".join(w)] = set(w)
        posts = by_analysis[a]
        unmatched = sum(1 for ws in posts if not any(s <= ws for s in phrases.values()))
        expected += [(a, name, sum(1 for ws in posts if s <= ws), unmatched) for name, s in phrases.items()]
    assert_same_rows(jobs.keyword_hit_counts(spark, folder).collect(), expected)


def test_lexicon_polarity(spark, folder, stored):
    import numpy as np
    vectors = brute.parse_vectors(table(folder, "vector_lines"))
    lexicon = table(folder, "lexicon_lines")
    cent = {}
    for pol in ("positive", "negative"):
        rows = [vectors[r["line"]][0] for r in lexicon if r["list_name"] == pol and r["line"] in vectors]
        cent[pol] = np.mean(np.array(rows), axis=0)
    toks = {k: brute.tokenize(r["text"]) for k, r in nonblank(stored).items()}
    words = {t for ts in toks.values() for t in ts}
    expected_words = []
    for w in words:
        if w in vectors:
            expected_words.append((w, brute.cosine(vectors[w][0], cent["positive"]),
                                   -brute.cosine(vectors[w][0], cent["negative"]), True))
        else:
            expected_words.append((w, 0.0, 0.0, False))
    assert_same_rows(jobs.lexicon_polarity_words(spark, folder).collect(), expected_words, digits=6)
    expected_posts = []
    for (a, p), ts in toks.items():
        known = [vectors[t][0] for t in ts if t in vectors]
        if known:
            x = np.mean(np.array(known), axis=0)
            expected_posts.append((a, p, brute.cosine(x, cent["positive"]), -brute.cosine(x, cent["negative"]), len(known)))
        else:
            expected_posts.append((a, p, 0.0, 0.0, 0))
    assert_same_rows(jobs.lexicon_polarity_posts(spark, folder).collect(), expected_posts, digits=6)


def test_score_agreement_by_analysis(spark, folder):
    bank = {(r["analysis_id"], r["post_id"]): (r["sentiment"], r["text"]) for r in jobs.post_bank(spark, folder).collect()}
    now = {(r["analysis_id"], r["post_id"]): r["sentiment"] for r in jobs.score_stored_posts(spark, folder).collect()}
    per = {}
    for key, (logged, text) in bank.items():
        if logged >= 0 and text not in ("", " "):
            p = per.setdefault(key[0], [0, 0, 0, 0])
            p[0] += 1
            p[1] += logged == now[key]
            p[2] += logged == 0.0 and now[key] == 1.0
            p[3] += logged == 1.0 and now[key] == 0.0
    expected = [(a, *v, 100.0 * v[1] / v[0]) for a, v in per.items()]
    assert_same_rows(jobs.score_agreement_by_analysis(spark, folder).collect(), expected)
