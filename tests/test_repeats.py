"""Jobs repeated on one store, writes that stopped half-way, and streams that resume."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from sentiscope.operators import lexicon as lx
from sentiscope.plans import jobs
from sentiscope.sinks.versioned import read_current
from sentiscope.streaming import counts as sc
from tests.compare import assert_same_rows


def test_reports_are_created_once_per_store(spark, sf0001, tmp_path):
    store = str(tmp_path / "reports")
    first = jobs.create_reports(spark, sf0001, store=store).collect()
    summaries = sorted(p.name for p in (tmp_path / "reports" / "summaries").rglob("*.txt"))
    rejected = spark.read.parquet(f"{store}/rejected_requests").count()
    assert first and summaries
    assert len({name.split("-")[1] for name in summaries}) > 1  # written by several tasks
    assert_same_rows(jobs.create_reports(spark, sf0001, store=store).collect(), first)
    assert sorted(p.name for p in (tmp_path / "reports" / "summaries").rglob("*.txt")) == summaries
    assert spark.read.parquet(f"{store}/rejected_requests").count() == rejected


def test_backfill_publishes_the_post_bank(spark, sf0001, tmp_path):
    store = str(tmp_path / "backfill")
    scored = {(r["analysis_id"], r["post_id"]): r["sentiment"]
              for r in jobs.backfill_pending_scores(spark, sf0001, store=store).collect()}
    bank = read_current(spark, f"{store}/post_bank").collect()
    assert scored and all(r["text"] in ("", " ") for r in bank if r["sentiment"] == -2.0)
    assert scored.items() <= {(r["analysis_id"], r["post_id"]): r["sentiment"] for r in bank}.items()
    assert jobs.backfill_pending_scores(spark, sf0001, store=store).count() == 0


def test_backfill_computes_the_posts_once(spark, sf0001, tmp_path, monkeypatch):
    posts = jobs.stored_posts(spark, sf0001).select("analysis_id", "post_id", "text")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    monkeypatch.setattr(jobs, "stored_posts", lambda *_: posts.mapInPandas(counted, posts.schema))
    assert jobs.backfill_pending_scores(spark, sf0001, store=str(tmp_path / "backfill")).count()
    assert read.value == posts.count()


def test_windows_ignore_a_write_that_stopped_half_way(spark, tmp_path):
    store = str(tmp_path / "windows")
    at = dt.datetime(2026, 3, 2, 12)
    row = ("a", at, 5, 3, 2, 0, 0, at)
    counts = spark.createDataFrame([row], sc.WINDOW_SCHEMA.rsplit(",", 1)[0])
    posts = spark.createDataFrame([(at,)], "received_at timestamp")
    # made up: an earlier attempt of batch 0 that wrote one post and never finished
    stopped = f"{store}/windows/batch_id=0/attempt=0"
    (counts.withColumn("posts", F.lit(1).cast("bigint")).withColumn("final_batch", F.lit(None).cast("bigint"))
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped))
    sc.add_to_windows(spark, counts, posts, store, 0)
    assert [r["posts"] for r in sc.windowed_counts_table(spark, store).collect()] == [5]
    later = spark.createDataFrame([(at + dt.timedelta(hours=3),)], "received_at timestamp")
    for _ in range(2):  # the second time as a retry
        sc.add_to_windows(spark, counts, later, store, 1)
    assert [(r["posts"], r["final"]) for r in sc.windowed_counts_table(spark, store).collect()] == [(10, True)]
    assert [(r["posts"], r["batch_id"]) for r in sc.final_windows_table(spark, store).collect()] == [(10, 1)]


def test_a_zero_vector_is_never_the_nearest(spark):
    vectors = spark.createDataFrame([("up", [1.0, 0.0]), ("down", [-1.0, 0.0]), ("none", [0.0, 0.0])],
                                    "word string, vector array<float>")
    lexicon = spark.createDataFrame([("positive", 1, "up"), ("negative", 1, "none")],
                                    "polarity string, line_no bigint, word string")
    got = lx.nearest_lexicon_word(spark, lexicon, vectors).collect()
    assert [(r["word"], r["nearest"], r["similarity"]) for r in got] == [("down", "up", -1.0)]
