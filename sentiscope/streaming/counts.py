"""Streaming report counts and event-time windows.

``start_report_counts`` keeps, per (analysis_id, post_id), whether the post is
stored and its best-versioned score in Spark's state store. Whenever a key's
contribution to (total, processed, positive, negative) changes it emits the
difference; each micro-batch folds the differences into a small versioned
counts table. Posts and score writes may arrive in any order and any number
of times: a write that precedes its post counts once the post arrives, a
higher version replaces a lower one, and repeats change nothing.

``start_windowed_counts`` scores stored posts per micro-batch and adds their
counts to 10-minute event-time windows, a running table that each batch writes
as its own version; deliveries more than two hours after their event time are
counted apart as late. Each batch also appends, once,
the windows whose on-time counts can no longer change (window end plus two
hours at or before the latest delivery seen) to ``final_windows``.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sentiscope.operators import naive_bayes as nb
from sentiscope.session import ship_by_value
from sentiscope.sinks.batches import batch_numbers, complete_attempt, latest_batch_path, write_batch
from sentiscope.sources.feed import is_blank, parse_created_at

ship_by_value(sys.modules[__name__])

EVENT_SCHEMA = ("analysis_id string, post_id string, is_post boolean, run_id bigint, batch_id bigint, "
                "sentiment double")
DELTA_SCHEMA = "analysis_id string, d_total bigint, d_processed bigint, d_positive bigint, d_negative bigint"
KEY_STATE = "stored boolean, run_id bigint, batch_id bigint, sentiment double"
COUNT_COLUMNS = ["total", "processed", "positive", "negative"]
WINDOW_SECONDS = 600
LATE_AFTER_SECONDS = 2 * 3600


def _contribution(stored: bool, sentiment):
    if not stored:
        return (0, 0, 0, 0)
    s = -2.0 if sentiment is None else sentiment
    return (1, int(s >= 0), int(s == 1.0), int(s == 0.0))


def _track_key(key, batches, state: GroupState):
    analysis_id = key[0]
    stored, run, batch, sentiment = (False, None, None, None)
    if state.exists:
        stored, run, batch, sentiment = state.get
    before = _contribution(stored, sentiment)
    for pdf in batches:
        if pdf["is_post"].any():
            stored = True
        writes = pdf[~pdf["is_post"]]
        for r, b, s in zip(writes["run_id"], writes["batch_id"], writes["sentiment"]):
            if run is None or (int(r), int(b)) > (run, batch):
                run, batch, sentiment = int(r), int(b), float(s)
    state.update((stored, run, batch, sentiment))
    after = _contribution(stored, sentiment)
    if after != before:
        yield pd.DataFrame([(analysis_id, *[a - b for a, b in zip(after, before)])],
                           columns=["analysis_id", "d_total", "d_processed", "d_positive", "d_negative"])


def count_events(posts_stream: DataFrame, writes_stream: DataFrame) -> DataFrame:
    posts = posts_stream.select("analysis_id", "post_id", F.lit(True).alias("is_post"),
                                F.lit(None).cast("bigint").alias("run_id"), F.lit(None).cast("bigint").alias("batch_id"),
                                F.lit(None).cast("double").alias("sentiment"))
    writes = writes_stream.select("analysis_id", "post_id", F.lit(False).alias("is_post"), "run_id", "batch_id",
                                  "sentiment")
    return posts.unionByName(writes)


def _reduce_events(batches):
    """Within each Arrow batch, keep per key one post marker and its
    highest-versioned write: all the keyed state needs, so most retried and
    repeated writes are reduced before they are shuffled."""
    for pdf in batches:
        yield (pdf.sort_values(["run_id", "batch_id"], na_position="first")
               .drop_duplicates(["analysis_id", "post_id", "is_post"], keep="last"))


def start_report_counts(spark: SparkSession, posts_stream: DataFrame, writes_stream: DataFrame, store: str,
                        trigger: str | None = None) -> StreamingQuery:
    from sentiscope.streaming.feed import _trigger
    deltas = (count_events(posts_stream, writes_stream).mapInPandas(_reduce_events, EVENT_SCHEMA)
              .groupBy("analysis_id", "post_id")
              .applyInPandasWithState(_track_key, DELTA_SCHEMA, KEY_STATE, "append", GroupStateTimeout.NoTimeout))

    def fold(batch: DataFrame, batch_id: int) -> None:
        # Running totals: this batch's differences added to the totals of the
        # latest earlier batch, written as this batch's version of the table.
        summed = batch.groupBy("analysis_id").agg(*[F.sum("d_" + c).alias(c) for c in COUNT_COLUMNS])
        previous = latest_batch_path(spark, f"{store}/counts", before=batch_id)
        if previous is not None:
            summed = summed.unionByName(spark.read.parquet(previous).select("analysis_id", *COUNT_COLUMNS))
        totals = summed.groupBy("analysis_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])
        write_batch(totals, f"{store}/counts", f"batch_id={batch_id}")

    writer = deltas.writeStream.foreachBatch(fold).option("checkpointLocation", f"{store}/checkpoints/counts")
    return _trigger(writer, trigger).start()


def report_counts_table(spark: SparkSession, store: str) -> DataFrame:
    """The counts table as written by the latest micro-batch."""
    latest = latest_batch_path(spark, f"{store}/counts")
    if latest is None:
        return spark.createDataFrame([], "analysis_id string, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS))
    return spark.read.parquet(latest).select("analysis_id", *COUNT_COLUMNS).where(F.col("total") > 0)


def start_windowed_counts(spark: SparkSession, posts_stream: DataFrame, model_path: str, store: str,
                          trigger: str | None = None) -> StreamingQuery:
    """Score each micro-batch of stored posts and add it to its windows."""
    from sentiscope.streaming.feed import _trigger
    model = nb.load_model(model_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ev = batch.withColumn("event_time", parse_created_at(F.col("created_at_text"))).where(F.col("event_time").isNotNull())
        scored = (model.transform(ev.where(~is_blank(F.col("text"))))
                  .select("analysis_id", "event_time", "received_at", F.col("prediction").alias("sentiment")))
        blank = ev.where(is_blank(F.col("text"))).select("analysis_id", "event_time", "received_at",
                                                          F.lit(-2.0).alias("sentiment"))
        rows = scored.unionByName(blank)
        late = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time")) > LATE_AFTER_SECONDS * 1_000_000
        start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_time")) / WINDOW_SECONDS) * WINDOW_SECONDS)
        s = F.col("sentiment")
        counts = (rows.withColumn("late", late).groupBy("analysis_id", start.alias("window_start"))
                  .agg(F.count_if(~F.col("late")).alias("posts"),
                       F.count_if(~F.col("late") & (s == 1.0)).alias("positive"),
                       F.count_if(~F.col("late") & (s == 0.0)).alias("negative"),
                       F.count_if(~F.col("late") & (s == -2.0)).alias("pending"),
                       F.count_if(F.col("late")).alias("late"),
                       F.max("received_at").alias("max_received")))
        add_to_windows(spark, counts, ev, store, batch_id)

    writer = posts_stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{store}/checkpoints/windows")
    return _trigger(writer, trigger).start()


ON_TIME = ["posts", "positive", "negative", "pending"]
WINDOW_SCHEMA = ("analysis_id string, window_start timestamp, posts bigint, positive bigint, negative bigint, "
                 "pending bigint, late bigint, max_received timestamp, final_batch bigint")
FINAL_SCHEMA = ("analysis_id string, window_start timestamp, posts bigint, positive bigint, negative bigint, "
                "pending bigint, batch_id bigint")


def _windows(spark: SparkSession, path: str | None) -> DataFrame:
    return spark.createDataFrame([], WINDOW_SCHEMA) if path is None else spark.read.schema(WINDOW_SCHEMA).parquet(path)


def add_to_windows(spark: SparkSession, counts: DataFrame, posts: DataFrame, store: str, batch_id: int) -> None:
    """Add a batch's counts to the running window table and append the windows that are final now.

    A window is final when its end plus two hours lies at or before the latest
    delivery seen so far: it can no longer gain on-time posts. ``final_batch``
    tells in which batch that happened, so each window is appended once; late
    posts keep being counted apart. Only complete versions are read, so an
    attempt that stopped half-way never counts.
    """
    known = _windows(spark, latest_batch_path(spark, f"{store}/windows", before=batch_id))
    latest = (known.select("max_received").unionAll(posts.select("received_at"))
              .agg(F.max(F.unix_micros("max_received"))).first()[0])
    last_change = F.unix_micros("window_start") + (WINDOW_SECONDS + LATE_AFTER_SECONDS) * 1_000_000
    summed = (known.unionByName(counts.withColumn("final_batch", F.lit(None).cast("bigint")))
              .groupBy("analysis_id", "window_start")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in [*ON_TIME, "late"]],
                   F.max("max_received").alias("max_received"), F.min("final_batch").alias("final_batch")))
    now_final = F.when(last_change <= F.lit(latest), F.lit(batch_id).cast("bigint"))
    written = write_batch(summed.withColumn("final_batch", F.coalesce("final_batch", now_final)),
                          f"{store}/windows", f"batch_id={batch_id}")
    new = _windows(spark, written).where(F.col("final_batch") == batch_id)
    write_batch(new.select("analysis_id", "window_start", *ON_TIME, F.col("final_batch").alias("batch_id")),
                f"{store}/final_windows", f"batch_id={batch_id}")


def final_windows_table(spark: SparkSession, store: str) -> DataFrame:
    """Windows appended as final, each once (one complete attempt per batch)."""
    base = f"{store}/final_windows"
    paths = [complete_attempt(spark, f"{base}/batch_id={n}") for n in batch_numbers(spark, base)]
    paths = [p for p in paths if p]
    return spark.read.schema(FINAL_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FINAL_SCHEMA)


def windowed_counts_table(spark: SparkSession, store: str) -> DataFrame:
    """Window counts as of the latest batch, with ``final`` set once a window can no longer gain on-time posts."""
    windows = _windows(spark, latest_batch_path(spark, f"{store}/windows"))
    return windows.select("analysis_id", "window_start", *ON_TIME, "late", F.col("final_batch").isNotNull().alias("final"))


def start_batch_idf_scoring(spark: SparkSession, posts_stream: DataFrame, model_path: str, store: str,
                            trigger: str | None = None) -> StreamingQuery:
    """Score each micro-batch with IDF weights refitted on that batch alone.

    This reproduces scorers that refit IDF per batch: a score then depends on
    the other posts of its batch, and a batch of one post gets all-zero
    weights. The saved model's tokenizer, term counts and classifier are kept.
    """
    from sentiscope.streaming.feed import _trigger
    saved = nb.load_model(model_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        posts = batch.where(~is_blank(F.col("text"))).select("analysis_id", "post_id", "text")
        if posts.isEmpty():
            # Nothing to weight: an empty batch writes nothing.
            return
        scored = nb.predict_sentiment(posts, saved, keep=["analysis_id", "post_id"], idf="batch")
        write_batch(scored.select("analysis_id", "post_id", "sentiment"),
                    f"{store}/batch_idf_scores", f"batch_id={batch_id}")

    writer = posts_stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{store}/checkpoints/batch_idf")
    return _trigger(writer, trigger).start()
