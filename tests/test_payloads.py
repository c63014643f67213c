"""Strict payload checks on rows made up for the test."""

from __future__ import annotations

import pytest

from sentiscope.operators.feed_stats import language_mix
from sentiscope.sources import feed

GOOD = '{"id_str":"1","text":"a","lang":"en"}'

PAYLOADS = [
    (GOOD, None), (f" {GOOD}\r\n", None), (GOOD + GOOD, "several_objects"), (f"{GOOD}] junk", "not_json"),
    (f"{GOOD}{GOOD}] junk", "not_json"), (f"{GOOD}] {GOOD}", "not_json"), ("\u00a0 ", "blank"), ("", "blank"),
    ('{"id_str":123,"text":"a","lang":"en"}', "missing_field"), ('{"id_str":"1","text":5,"lang":"en"}', "missing_field"),
    ('{"id_str":"1","text":{"a":1},"lang":"en"}', "missing_field"), ('{"id_str":"1","text":"a","lang":7}', "missing_field"),
    ('{"id_str":"1","text":"a]","lang":"fr"}', "not_english"), ('{"limit":{"track":1}}', "notice"), ("junk", "not_json"),
    ('{"id_str":123,"text":"a","lang":"en","limit":{"track":1}}', "missing_field"), ('{"limit":null}', "notice"),
    ('{"id_str":null,"delete":{}}', "missing_field"), ('{"user":{"delete":1}}', "missing_field"), ("{}", "missing_field"),
    ('{"id_s\\u0074r":12,"text":"a","lang":"en"}', "missing_field"), ('{"id_str":"1", "text" :\ttrue,"lang":"en"}', "missing_field"),
    ('{"id_str":12,"text":true,"lang":"en"} {"id_str":"2","text":null}', "several_objects")]


@pytest.fixture(scope="module")
def deliveries(spark):
    rows = [(i, "a", p) for i, (p, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "delivery_id long, analysis_id string, payload string").selectExpr(
        "*", "timestamp '2026-03-02 00:00:00' AS received_at")


def test_reasons(deliveries):
    found = {r.delivery_id: r.reason for r in feed.classify_feed(deliveries).collect()}
    assert found == {i: reason for i, (_, reason) in enumerate(PAYLOADS)}


def test_accepted_and_split(deliveries):
    assert {r.delivery_id for r in feed.stored_posts(deliveries).collect()} == {0}
    split = {(r.delivery_id, r.position): (r.post_id, r.text, r.lang) for r in feed.split_concatenated_payloads(deliveries).collect()}
    last = len(PAYLOADS) - 1
    assert split == {(2, 1): ("1", "a", "en"), (2, 2): ("1", "a", "en"), (last, 1): ("12", "true", "en"), (last, 2): ("2", None, None)}
    assert {r.delivery_id for r in feed.skipped_posts(deliveries).collect()} == {2}


def test_language_must_be_a_string(deliveries):
    assert "7" not in {r.lang for r in language_mix(deliveries).collect()}


def test_unused_columns_are_not_shuffled(deliveries):
    plan = feed.stored_posts(deliveries).select("post_id", "text")._jdf.queryExecution().optimizedPlan().toString()
    assert "min_by(text" in plan and "min_by(raw_json" not in plan and "min_by(author_id" not in plan
