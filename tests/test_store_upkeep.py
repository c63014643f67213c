"""Backtests of keywords, recovered posts and deleted posts, against plain-Python statements."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from sentiscope.plans import jobs
from sentiscope.sinks.purge import purge_deleted
from sentiscope.sinks.versioned import read_current
from sentiscope.sources import feed
from tests import brute
from tests.compare import assert_same_rows

# made up: payloads of one analysis, several of them stuck together
ONE = '{"id_str":"1","text":"a }{ b","lang":"en"}'
TWO = '{ "text": "\\u00e9\\"}{", "lang": "en",\n "id_str": "2", "user": {"id_str": "7"} }'
OTHER = '{"id_str":"3","text":"x","lang":"fr"}'
NUMBER = '{"id_str":4,"text":"x","lang":"en"}'
BLANK = '{"id_str":"5","text":"","lang":"en"}'
PAYLOADS = [ONE, f" {TWO} \n{ONE}", OTHER + NUMBER + BLANK + TWO, '{"delete":{"status":{"id_str":"1"}}}',
            '{"delete":{"status":{"id_str":2}}}', '{"delete":"1"}', '{"limit":{"track":3}}', '{"delete":{"status":{"id_str":"9"}}}']


@pytest.fixture(scope="module")
def deliveries(spark):
    return spark.createDataFrame([(i, "a", p) for i, p in enumerate(PAYLOADS)],
                                 "delivery_id long, analysis_id string, payload string").selectExpr(
        "*", "timestamp_seconds(delivery_id) AS received_at")


def test_skipped_posts_keep_their_characters(deliveries):
    found = {r.post_id: (r.delivery_id, r.position, r.raw_json, r.text) for r in feed.skipped_posts(deliveries).collect()}
    assert found == {"1": (1, 2, ONE, "a }{ b"), "2": (1, 1, TWO, 'é"}{'), "5": (2, 3, BLANK, "")}


def test_delete_notices_name_posts_by_text(deliveries):
    assert {r.post_id for r in feed.delete_notices(deliveries).collect()} == {"1", "9"}


def test_recovery(spark, folder, tmp_path):
    rows = [r.asDict() for r in jobs.feed(spark, folder).collect()]
    stored, expected = brute.stored_posts(rows), {}
    for r in sorted(rows, key=lambda r: r["delivery_id"]):
        if brute.feed_reason(r["payload"]) == "several_objects":
            for at, o in enumerate(brute.split_objects(r["payload"])[0], 1):
                key = r["analysis_id"], o.get("id_str")
                if all(isinstance(o.get(f), str) for f in ("id_str", "text", "lang")) and o["lang"] == "en" and key not in stored:
                    expected.setdefault(key, (*key, o["text"], r["delivery_id"], at))
    got = jobs.recover_skipped_posts(spark, folder, store=str(tmp_path)).collect()
    assert expected
    assert_same_rows([(r.analysis_id, r.post_id, r.text, r.delivery_id, r.position) for r in got], expected.values())
    assert all(json.loads(r.raw_json)["id_str"] == r.post_id for r in got)
    assert spark.read.parquet(str(tmp_path / "posts")).count() == len(stored) + len(expected)
    assert jobs.recover_skipped_posts(spark, folder, store=str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "posts")).count() == len(stored) + len(expected)


def test_purge(spark, folder, tmp_path):
    rows, writes = [r.asDict() for r in jobs.feed(spark, folder).collect()], jobs.score_log(spark, folder).collect()
    notified = {}
    for r in rows:
        if brute.feed_reason(r["payload"]) == "notice" and "delete" in (o := json.loads(r["payload"])):
            post_id = o["delete"]["status"]["id_str"]
            notified[post_id] = min(notified.get(post_id, r["received_at"]), r["received_at"])
    times = Counter((w.analysis_id, w.post_id) for w in writes)
    last = {}
    for w in sorted(writes, key=lambda w: (w.run_id, w.batch_id)):
        last[w.analysis_id, w.post_id] = w.sentiment
    stored = brute.stored_posts(rows)
    expected = [(*k, notified[k[1]], last.get(k, -2.0), times[k]) for k in stored if k[1] in notified]
    store = str(tmp_path)
    assert_same_rows(jobs.purge_deleted_posts(spark, folder, store=store).collect(), expected)
    posts, log = read_current(spark, f"{store}/posts"), read_current(spark, f"{store}/score_writes")
    assert {(r.analysis_id, r.post_id) for r in posts.collect()} == {k for k in stored if k[1] not in notified}
    assert log.count() == sum(w.post_id not in notified for w in writes)
    notices = feed.delete_notices(jobs.feed(spark, folder))
    assert purge_deleted(spark, posts, log, notices, store).count() == 0
    assert jobs.purge_deleted_posts(spark, folder, store=store).count() == 0  # deliveries that come again stay out
    assert read_current(spark, f"{store}/posts").count() == posts.count()


def test_backtest(spark, folder):
    stored = brute.stored_posts([r.asDict() for r in jobs.feed(spark, folder).collect()])
    score = {(r.analysis_id, r.post_id): r.sentiment for r in jobs.score_stored_posts(spark, folder).collect()}
    by_post = defaultdict(list)
    for key, post in stored.items():
        by_post[key[1]].append((post["delivery_id"], key, set(brute.words(post["text"]))))
    expected = []
    for a in jobs.analysis_table(spark, folder).collect():
        phrases = [w for k in a.keywords if (w := set(brute.words(k)))]
        hits = []
        for post_id, texts in by_post.items():
            matching = [(at, key) for at, key, words in texts if any(p <= words for p in phrases)]
            if matching:
                hits.append((score[min(matching)[1]], (a.analysis_id, post_id) not in stored))
        n, positive = len(hits), sum(s == 1.0 for s, _ in hits)
        shares = [round(100 * x / n, 1) if n else None for x in (positive, n - positive)]
        expected.append((a.analysis_id, a.name, n, sum(new for _, new in hits), positive, n - positive, *shares))
    assert_same_rows(jobs.backtest_analyses(spark, folder).collect(), expected)
