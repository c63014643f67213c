"""Worked examples on small rows built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sentiscope.functions.text import normalize_text, repair_escapes, strip_emoji
from sentiscope.operators import analyses as an
from sentiscope.operators import feed_stats as fs
from sentiscope.operators import lexicon as lx
from sentiscope.operators import naive_bayes as nb
from sentiscope.operators import reports as rp
from sentiscope.operators import scores as sc
from sentiscope.sources import feed as src_feed
from sentiscope.sources import lexicon as src_lex
from tests.compare import assert_same_rows


def test_cleaning_steps(spark):
    # step 6 turns a mark that is kept, like any other sign, into a space
    cases = {"##x": " x", "a#b#c": "ab c", "# x": "  x", "#\u00a0x": "  x", "awww.cute": "a", "me@x.y z": "me z",
             "We can't, didn't, won't": "we can not  did not  will not", "\u0130": "i "}
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", normalize_text("text").alias("clean"))
    assert {r.text: r.clean for r in rows.collect()} == cases


def test_summary_and_shares_rounding(spark):
    # counts chosen so that Spark's round and bround would both be wrong somewhere
    counts = spark.createDataFrame(
        [("a", 4, 3, 2, 1), ("b", 16, 16, 1, 15), ("c", 2000, 2000, 3, 1997), ("d", 2, 0, 0, 0)],
        "analysis_id string, total bigint, processed bigint, positive bigint, negative bigint")
    got = {r["analysis_id"]: r for r in rp.sentiment_summary(counts).collect()}
    assert (got["a"]["positive_pct"], got["a"]["negative_pct"]) == (66.7, 33.3)
    assert (got["b"]["positive_pct"], got["b"]["negative_pct"]) == (6.2, 93.8)
    assert (got["c"]["positive_pct"], got["c"]["negative_pct"]) == (0.1, 99.8)
    assert got["d"]["positive_pct"] is None and got["d"]["summary"] is None
    assert got["a"]["summary"] == "Total: 4 \n Processed = 3 \n Positive = 2 - 66.7 % \n Negative: 1 - 33.3 %"
    shares = {(r["analysis_id"], r["slice"]): r["pct"] for r in rp.sentiment_shares(counts).collect()}
    assert [shares[("a", s)] for s in ("Unprocessed", "Positive", "Negative")] == [25.0, 50.0, 25.0]
    assert [shares[("d", s)] for s in ("Unprocessed", "Positive", "Negative")] == [100.0, 0.0, 0.0]


def test_paginate_bad_and_out_of_range_pages(spark):
    base = dt.datetime(2026, 1, 1)
    rows = spark.createDataFrame([(f"id{i:02d}", base + dt.timedelta(days=i)) for i in range(1, 13)],
                                 "analysis_id string, created_at timestamp")
    for page, expected in [("x", range(1, 6)), (None, range(1, 6)), (" 2 ", range(6, 11)), ("3", range(11, 13)),
                           ("99", range(11, 13)), ("0", range(11, 13)), ("2.5", range(1, 6))]:
        got = rp.paginate(rows, ["created_at", "analysis_id"], page).orderBy("position").collect()
        assert [r["analysis_id"] for r in got] == [f"id{i:02d}" for i in expected], page
        assert [r["position"] for r in got] == list(range(1, len(expected) + 1))


def test_binary_metrics_example(spark):
    rows = [(4, 1.0)] * 3 + [(0, 0.0)] * 2 + [(0, 1.0)] + [(4, 0.0)] * 2 + [(2, 1.0)] * 2
    scored = spark.createDataFrame(rows, "label int, sentiment double")
    m = nb.binary_metrics(scored).first()
    assert (m["tp"], m["tn"], m["fp"], m["fn"], m["other"]) == (3, 2, 1, 2, 2)
    assert (m["accuracy"], m["precision"], m["recall"]) == (62.5, 75.0, 60.0)
    assert m["f1"] == pytest.approx(66.6667, abs=1e-4)
    none_positive = nb.binary_metrics(spark.createDataFrame([(0, 0.0), (4, 0.0)], "label int, sentiment double")).first()
    assert none_positive["precision"] is None and none_positive["f1"] is None


def feed_of(spark, payloads):
    return spark.createDataFrame([(i, "a1", dt.datetime(2026, 3, 2), p) for i, p in enumerate(payloads)],
                                 "delivery_id bigint, analysis_id string, received_at timestamp, payload string")


def test_feed_reasons(spark):
    # made-up payloads covering each rejection reason
    payloads = ['{"id_str":"1","text":"hi","lang":"en"}', '{"id_str":"1","text":"hi","lang":"tr"}',
                '{"id_str":"1","text":"hi","lang":"EN"}', '{"limit":{"track":5}}', "not json at all",
                '{"id_str":"2","text":null,"lang":"en"}', "   ", '{"id_str":"3","text":"x","lang":"en"} junk',
                '{"id_str":"4","text":"cut', '{"a":"x}{y"}{"a":"z"}', '{"a":1}\r\n{"b":2} {"c":3}',
                ' {"id_str":"5","text":"","lang":"en"} ', "[1, 2]"]
    got = [r["reason"] for r in src_feed.classify_feed(feed_of(spark, payloads)).orderBy("delivery_id").collect()]
    assert got == [None, "not_english", "not_english", "notice", "not_json", "missing_field", "blank", "not_json",
                   "not_json", "several_objects", "several_objects", None, "not_json"]
    split = src_feed.split_concatenated_payloads(feed_of(spark, payloads)).orderBy("delivery_id", "position").collect()
    assert [(r["delivery_id"], r["position"]) for r in split] == [(9, 1), (9, 2), (10, 1), (10, 2), (10, 3)]


def test_stored_posts_keep_smallest_delivery(spark):
    # made-up deliveries of one post: a later copy arrives with a smaller delivery id
    payloads = ['{"id_str":"7","text":"later copy","lang":"en"}', '{"id_str":"7","text":"first","lang":"en"}']
    feed = spark.createDataFrame([(20, "a", dt.datetime(2026, 3, 2), payloads[0]),
                                  (10, "a", dt.datetime(2026, 3, 3), payloads[1]),
                                  (30, "b", dt.datetime(2026, 3, 4), payloads[0])],
                                 "delivery_id bigint, analysis_id string, received_at timestamp, payload string")
    got = {(r["analysis_id"], r["post_id"]): (r["delivery_id"], r["text"]) for r in src_feed.stored_posts(feed).collect()}
    assert got == {("a", "7"): (10, "first"), ("b", "7"): (30, "later copy")}


def test_resolve_and_compact(spark):
    # made-up posts and score writes, including a retried write and one for an unknown post
    posts = spark.createDataFrame([("a", "1", "t1"), ("a", "2", "t2"), ("b", "1", "t3")],
                                  "analysis_id string, post_id string, text string")
    t = dt.datetime(2026, 3, 2)
    writes = spark.createDataFrame(
        [("a", "1", 1.0, 1, 5, t), ("a", "1", 0.0, 2, 1, t), ("a", "1", 0.0, 2, 1, t), ("c", "9", 1.0, 9, 9, t)],
        "analysis_id string, post_id string, sentiment double, run_id bigint, batch_id bigint, written_at timestamp")
    bank = {(r["analysis_id"], r["post_id"]): r["sentiment"] for r in sc.resolve_post_bank(posts, writes).collect()}
    assert bank == {("a", "1"): 0.0, ("a", "2"): -2.0, ("b", "1"): -2.0}
    compact = {(r["analysis_id"], r["post_id"]): (r["sentiment"], r["writes"], r["versions"])
               for r in sc.compact_score_log(writes).collect()}
    assert compact == {("a", "1"): (0.0, 3, 2), ("c", "9"): (1.0, 1, 1)}
    later = spark.createDataFrame([("a", "1", 1.0, 3, 0, t)], writes.schema)
    again = sc.compact_score_log(sc.compact_score_log(writes).unionByName(later, allowMissingColumns=True))
    assert {(r["analysis_id"], r["post_id"]): r["sentiment"] for r in again.collect()} == {("a", "1"): 1.0, ("c", "9"): 1.0}
    flips = sc.rescore_flips(posts, writes).collect()
    assert [(r["previous"], r["current"], r["versions"]) for r in flips] == [(1.0, 0.0, 2)]


def test_define_analyses_and_keywords(spark):
    # made-up analyses and posts
    raw = spark.createDataFrame([("x", "football, Final Match,", None, None), ("y", "Night  BUS,bus night", "", "running")],
                                "analysis_id string, keywords_text string, notes_text string, status string")
    raw = raw.select("analysis_id", F.lit("n").alias("name"), F.lit(None).cast("string").alias("mode"),
                     F.lit("naiveBayes").alias("method"), "keywords_text", "notes_text", "status",
                     *[F.lit(None).cast("timestamp").alias(c) for c in ("created_at", "started_at", "stopped_at", "updated_at")])
    table = {r["analysis_id"]: r for r in an.define_analyses(raw).collect()}
    assert table["x"]["keywords"] == ["football", " Final Match", ""]
    assert table["x"]["notes"] is None and table["y"]["notes"] == [""]
    assert (table["x"]["status"], table["y"]["status"]) == ("New", "running")
    posts = spark.createDataFrame([("y", "1", "the bus at #Night"), ("x", "2", "FOOTBALL final, match!"), ("x", "3", "nothing")],
                                  "analysis_id string, post_id string, text string")
    routed = {(r["analysis_id"], r["post_id"]): r["matched_phrases"]
              for r in an.route_posts_by_keywords(posts, an.define_analyses(raw)).collect()}
    assert routed == {("y", "1"): 1, ("x", "2"): 2}
    hits = {(r["analysis_id"], r["phrase"]): (r["posts"], r["unmatched"])
            for r in an.keyword_hit_counts(posts, an.define_analyses(raw)).collect()}
    assert hits == {("x", "football"): (1, 1), ("x", "final match"): (1, 1),
                    ("y", "night bus"): (1, 0), ("y", "bus night"): (1, 0)}


def test_post_polarity_in_several_blocks(spark, monkeypatch):
    """Each block gets a word's vector once, and posts without known words stay, also in a block without any."""
    monkeypatch.setattr(lx, "POST_BLOCK", 3)
    vectors = spark.createDataFrame([("good", [1.0, 0.0]), ("bad", [0.0, 1.0]), ("fine", [3.0, 4.0])], "word string, vector array<float>")
    lexicon = spark.createDataFrame([("positive", 1, "good"), ("negative", 1, "bad")], "polarity string, line_no bigint, word string")
    tokens = spark.createDataFrame([("a", str(i), [["fine", "new", "fine"], ["new"], [], ["good", "bad", "bad"]][i % 4]) for i in range(20)],
                                   "analysis_id string, post_id string, tokens array<string>")
    rows = {int(r.post_id): (r.positive, r.negative, r.known_tokens) for r in lx.lexicon_polarity_posts(tokens, lexicon, vectors).collect()}
    expected = [(0.6, -0.8, 2), (0.0, 0.0, 0), (0.0, 0.0, 0), (5 ** -0.5, -2 * 5 ** -0.5, 3)]
    assert len(rows) == 20 and all(rows[i] == pytest.approx(expected[i % 4]) for i in rows)


def test_report_datetime_unpadded(spark):
    from sentiscope.functions.formatting import report_datetime
    df = spark.createDataFrame([(dt.datetime(2020, 5, 3, 4, 5, 6),)], "ts timestamp")
    assert df.select(report_datetime(F.col("ts"))).first()[0] == "3/5/2020 4.5:6"


def test_vectors_and_lexicon_example(spark):
    lines = spark.createDataFrame([(1, "4 2"), (2, "good 1 0"), (3, "bad 0 1"), (4, "fine 3 4 "), (5, "broken 1"),
                                   (6, "good 9 9"), (7, "zero 0 0")], "line_no bigint, line string")
    vectors = src_lex.read_word_vectors(lines)
    got = {r["word"]: (list(r["vector"]), r["line_no"]) for r in vectors.collect()}
    assert got == {"good": ([1.0, 0.0], 2), "bad": ([0.0, 1.0], 3), "fine": ([3.0, 4.0], 4), "zero": ([0.0, 0.0], 7)}
    assert [r["line_no"] for r in src_lex.vector_rejects(lines).collect()] == [5]
    lexicon = spark.createDataFrame([("positive", 1, "good"), ("positive", 2, "superb"), ("negative", 1, "bad"),
                                     ("positive", 3, "Good ")], "polarity string, line_no bigint, word string")
    assert sorted(r["word"] for r in lx.lexicon_in_vocabulary(lexicon, vectors).collect()) == ["bad", "good"]
    tokens = spark.createDataFrame([("a", "1", ["fine", "unknown", "fine"]), ("a", "2", ["unknown"])],
                                   "analysis_id string, post_id string, tokens array<string>")
    words = {r["word"]: (r["positive"], r["negative"], r["known"]) for r in lx.lexicon_polarity_words(tokens, lexicon, vectors).collect()}
    assert words["fine"][0] == pytest.approx(0.6) and words["fine"][1] == pytest.approx(-0.8)
    assert words["unknown"] == (0.0, 0.0, False)
    posts = {r["post_id"]: (r["positive"], r["negative"], r["known_tokens"]) for r in lx.lexicon_polarity_posts(tokens, lexicon, vectors).collect()}
    assert posts["1"][0] == pytest.approx(0.6) and posts["1"][2] == 2 and posts["2"] == (0.0, 0.0, 0)
    pairs = {(r["word1"], r["word2"]): r["similarity"] for r in lx.word_similarity(
        spark.createDataFrame([(["good", "fine", "good"],)], "tokens array<string>"), vectors).collect()}
    assert pairs[("good", "fine")] == pytest.approx(0.6) and pairs[("fine", "good")] == pytest.approx(0.6)
    nearest = {r["word"]: (r["nearest"], r["polarity"]) for r in lx.nearest_lexicon_word(spark, lexicon, vectors).collect()}
    assert nearest == {"fine": ("bad", "negative")}


def test_saved_model_predicts_as_fitted(spark, tmp_path):
    # made-up training rows
    train = spark.createDataFrame([(1, "train", 0, "bad awful"), (2, "train", 1, "good great"), (3, "train", 1, "great")] * 3,
                                  "row_id int, dataset string, binary_label int, text string")
    model = nb.fit_naive_bayes(train)
    path = nb.persist_model(model, str(tmp_path / "m"))
    posts = spark.createDataFrame([("a", "1", "so bad"), ("a", "2", "good day"), ("a", "3", "   ")],
                                  "analysis_id string, post_id string, text string")
    fitted = nb.predict_sentiment(posts, model).collect()
    reloaded = nb.predict_sentiment(posts, nb.load_model(path)).collect()
    assert fitted == reloaded
    assert {r["post_id"]: r["sentiment"] for r in fitted} == {"1": 0.0, "2": 1.0, "3": 1.0}


def test_small_filters(spark):
    posts = spark.createDataFrame([("1", "hi", "en"), ("2", "", "en"), ("3", " ", "EN"), ("4", "  ", "en-gb"),
                                   ("5", None, "en")], "post_id string, text string, lang string")
    assert [r["post_id"] for r in src_feed.filter_language(posts).orderBy("post_id").collect()] == ["1", "2", "5"]
    assert [r["post_id"] for r in src_feed.drop_blank(posts).orderBy("post_id").collect()] == ["1", "4"]
    keys = spark.createDataFrame([("2",), ("2",), ("9",)], "post_id string")
    assert [r["post_id"] for r in rp.select_by_key(posts, keys, "post_id").collect()] == ["2"]


@pytest.mark.parametrize("chunk", [60, 1])
def test_counts_as_of_request_time(spark, chunk):
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)

    def at(sec):
        return t0 + dt.timedelta(seconds=sec)
    posts = spark.createDataFrame([("a", "1", at(0)), ("a", "2", at(10)), ("a", "3", at(200))],
                                  "analysis_id string, post_id string, received_at timestamp")
    writes = spark.createDataFrame(
        [("a", "1", 1.0, 1, 1, at(5)),      # scored after arrival
         ("a", "2", 0.0, 1, 1, at(3)),      # written before its post arrives
         ("a", "1", 0.0, 0, 9, at(7)),      # a lower version written later: ignored
         ("a", "2", 1.0, 2, 0, at(100))],   # rescored
        "analysis_id string, post_id string, sentiment double, run_id bigint, batch_id bigint, written_at timestamp")
    requests = spark.createDataFrame(
        [("r0", "a", at(0)), ("r1", "a", at(9)), ("r2", "a", at(10)), ("r3", "a", at(100)), ("r4", "a", at(500)),
         ("r5", "zz", at(500))], "report_id string, analysis_id string, requested_at timestamp")
    got = {r["report_id"]: (r["total"], r["processed"], r["positive"], r["negative"])
           for r in rp.counts_as_of(posts, writes, requests, chunk_seconds=chunk).collect()}
    assert got == {"r0": (1, 0, 0, 0), "r1": (1, 1, 1, 0), "r2": (2, 2, 1, 1), "r3": (2, 2, 2, 0),
                   "r4": (3, 2, 2, 0), "r5": (0, 0, 0, 0)}


def test_contiguous_steps_find_the_first_gap(spark):
    from sentiscope.streaming.wire import contiguous_steps
    rows = ([("a", o) for o in (0, 1, 2, 3, 5, 6)] + [("b", o) for o in (1, 2)] + [("c", o) for o in range(6)]
            + [("d", o) for o in (0, 1, 2, 3)] + [("e", o) for o in (0, 1, 4, 5)])
    cand = spark.createDataFrame(rows, "source string, off bigint")
    got = {r["source"]: r["step"] for r in contiguous_steps(cand, chunk=2).collect()}
    assert got == {"a": 4, "b": 0, "c": 6, "d": 4, "e": 2}


def test_tf_idf_options_and_batch_idf(spark, tmp_path):
    from sentiscope.operators import features as fe
    # made-up token lists
    tokens = spark.createDataFrame([("a", "1", ["x", "y", "x"]), ("a", "2", ["y"]), ("a", "3", [])],
                                   "analysis_id string, post_id string, tokens array<string>")
    w = {(r["post_id"], r["term"]): r["idf"] for r in fe.tf_idf_weights(tokens).collect()}
    import math
    assert w[("1", "x")] == pytest.approx(math.log(4 / 2)) and w[("2", "y")] == pytest.approx(math.log(4 / 3))
    w2 = {(r["post_id"], r["term"]): r["idf"] for r in fe.tf_idf_weights(tokens, min_doc_freq=2).collect()}
    assert w2[("1", "x")] == 0.0 and w2[("1", "y")] == pytest.approx(math.log(4 / 3))
    other = spark.createDataFrame([("b", "9", ["x"])], tokens.schema)
    w3 = {(r["post_id"], r["term"]): r["idf"] for r in fe.tf_idf_weights(tokens, fit_on=other).collect()}
    assert w3[("1", "x")] == pytest.approx(math.log(2 / 2)) and w3[("1", "y")] == pytest.approx(math.log(2))
    train = spark.createDataFrame([(1, "train", 0, "bad awful"), (2, "train", 1, "good great")] * 3,
                                  "row_id int, dataset string, binary_label int, text string")
    model = nb.fit_naive_bayes(train)
    one = spark.createDataFrame([("a", "1", "good")], "analysis_id string, post_id string, text string")
    # a batch of one post gets all-zero weights, so the prior decides
    assert nb.predict_sentiment(one, model, idf="batch").first()["sentiment"] == 0.0
    assert nb.predict_sentiment(one, model).first()["sentiment"] == 1.0
    pos, neg = tmp_path / "pos.txt", tmp_path / "neg.txt"
    pos.write_text("good\n;comment\nGreat \n")
    neg.write_text("bad\n")
    got = sorted((r["polarity"], r["word"]) for r in src_lex.read_lexicon_files(spark, str(pos), str(neg)).collect())
    assert got == [("negative", "bad"), ("positive", ";comment"), ("positive", "Great "), ("positive", "good")]


def test_score_latency_counts_from_arrival_to_the_first_write(spark):
    at = dt.datetime(2026, 3, 2, 12)
    posts = spark.createDataFrame([("a", str(i), at) for i in range(1, 5)], "analysis_id string, post_id string, received_at timestamp")
    # post i is first scored after 10 * i seconds and again an hour later; post 4 never
    writes = spark.createDataFrame([("a", str(i), at + dt.timedelta(seconds=10 * i + later))
                                    for i in range(1, 4) for later in (3600, 0)],
                                   "analysis_id string, post_id string, written_at timestamp")
    assert_same_rows(fs.score_latency_percentiles(posts, writes).collect(), [("a", 3, 20.0, 30.0, 30.0, 30.0)])


def test_emoji_and_escape_examples(spark):
    rows = spark.createDataFrame([("great\U0001F600day \u2764\uFE0F", r"g\u00fczel\nday\u2764")], "emoji string, escaped string")
    got = rows.select(strip_emoji(F.col("emoji")), repair_escapes(F.col("escaped"))).first()
    assert tuple(got) == ("greatday ", "g\u00fczel day")


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().split("\n")


def test_terms_are_counted_within_their_post(spark):
    from sentiscope.operators import features as fe
    tokens = spark.createDataFrame([("a", "1", ["x", "y", "x"]), ("a", "1", ["x"]), ("a", "2", []), (None, "3", ["b", "a"])],
                                   "analysis_id string, post_id string, tokens array<string>")
    counts = fe.term_frequencies(tokens)
    assert {tuple(r) for r in counts.collect()} == {("a", "1", "x", 3), ("a", "1", "y", 1), (None, "3", "a", 1), (None, "3", "b", 1)}
    assert counts.count() == 4
    # No aggregate gets a row for each term.
    steps = [next(i for i, line in enumerate(_plan(counts)) if name in line) for name in ("Generate", "Aggregate")]
    assert steps[0] < steps[1]


def test_routing_groups_matches_only(spark):
    posts = spark.createDataFrame([("a", "1", "Red cars and blue BIKES"), ("b", "1", "a red car"), ("b", "2", "blue"), ("b", "3", None)],
                                  "analysis_id string, post_id string, text string")
    analyses = spark.createDataFrame([("a", ["red", "bikes blue", "Blue bikes", "red car"]), ("b", ["blue cars", "--"])],
                                     "analysis_id string, keywords array<string>")
    routed = an.route_posts_by_keywords(posts, analyses)
    assert {tuple(r) for r in routed.collect()} == {("a", "1", 3), ("b", "1", 1)}
    assert not any("Aggregate" in line and "hit_words" in line for line in _plan(routed))


def test_backtest_groups_matches_only(spark):
    posts = spark.createDataFrame([("a", "1", "red car", 2), ("b", "1", "a blue and red car", 1), ("b", "2", "blue", 3)],
                                  "analysis_id string, post_id string, text string, delivery_id bigint")
    analyses = spark.createDataFrame([("a", "A", ["car red"]), ("b", "B", ["no match"])], "analysis_id string, name string, keywords array<string>")
    tried = an.backtest_analyses(posts, analyses, lambda texts: texts.withColumn("sentiment", F.contains("text", F.lit("blue")).cast("double")))
    # Both texts of post 1 match; the one delivered first is scored.
    assert {tuple(r) for r in tried.collect()} == {("a", "A", 1, 0, 1, 0, 100.0, 0.0), ("b", "B", 0, 0, 0, 0, None, None)}
    assert not any("Aggregate" in line and "hit_words" in line for line in _plan(tried))


def test_backtest_shuffles_no_texts(spark, monkeypatch):
    monkeypatch.setattr(an, "POSTS_IN_TASK", 2)
    posts = spark.createDataFrame([("a", str(i), "red car", i) for i in range(40)] + [("b", "1", " ", 0), ("b", "2", "car", 50)],
                                  "analysis_id string, post_id string, text string, delivery_id bigint")
    analyses = spark.createDataFrame([("a", "A", ["red"]), ("b", "B", ["car", "red car"])], "analysis_id string, name string, keywords array<string>")
    tried = an.backtest_analyses(posts, analyses, lambda texts: texts.where("trim(text) != ''").withColumn("sentiment", F.lit(1.0)))
    assert {tuple(r) for r in tried.collect()} == {("a", "A", 40, 0, 40, 0, 100.0, 0.0), ("b", "B", 40, 38, 40, 0, 100.0, 0.0)}
    plan = _plan(tried)
    assert not any("Aggregate" in line and "text" in line for line in plan)
    # More posts are dealt over more tasks.
    assert any("RepartitionByExpression" in line and line.endswith(", 21") for line in plan)
