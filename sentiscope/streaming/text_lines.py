"""Scoring posts from plain relay text files, whose lines carry no number.

A file holds lines of one source, and a frame never goes on in another file.
As a micro-batch always holds whole files, no state is kept between batches.
Lines are numbered by where they stand in their file, then go through the same
frame reassembly as numbered relay lines.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiscope.operators import naive_bayes as nb
from sentiscope.operators.frames import decode_frames, reassemble_frames
from sentiscope.operators.scores import PENDING
from sentiscope.sinks.batches import persistent_run_id, read_all, write_batch
from sentiscope.sources.feed import is_blank
from sentiscope.streaming.feed import DEFAULT_TRIGGER, _trigger, check_method
from sentiscope.streaming.wire import _kept

LINE_SCORE_SCHEMA = ("source string, file string, first_seq bigint, post_id string, text string, tokens array<string>, "
                     "sentiment double, written_at timestamp, run_id bigint, batch_id bigint")


def numbered(lines: DataFrame) -> DataFrame:
    """Relay lines with ``seq``, from a batch of lines as they were read.

    A part of a file is read in order by one task, so the row ids of a part
    grow with its lines. A part has at most one line more than bytes, so
    twice its offset plus the place in it numbers the lines of all parts.
    """
    part = Window.partitionBy("source", "file", "part_start")
    return (lines.withColumn("row", F.monotonically_increasing_id())
            .select(F.struct("source", "file").alias("source"), F.lit(None).cast("string").alias("analysis_id"),
                    F.col("value").alias("line"),
                    (2 * F.col("part_start") + F.col("row") - F.min("row").over(part)).alias("seq")))


def start_line_scoring(spark: SparkSession, lines_stream: DataFrame, model_path: str, store: str,
                       trigger: str | None = DEFAULT_TRIGGER, method: str = "naiveBayes") -> StreamingQuery:
    """Rebuild, decode, tokenize and score the posts of arriving files; one versioned write per batch."""
    check_method(method)
    checkpoint = f"{store}/checkpoints/lines"
    run_id = persistent_run_id(spark, checkpoint + "-run")
    model = nb.load_model(model_path)

    def handle(lines: DataFrame, batch_id: int) -> None:
        with ExitStack() as cached:
            posts = _kept(decode_frames(reassemble_frames(numbered(lines)))
                          .select("source.source", "source.file", "first_seq", "post_id", "text"), cached)
            scored = nb.predict_sentiment(posts, model)
            blank = (posts.where(is_blank(F.col("text"))).withColumn("tokens", F.lit(None).cast("array<string>"))
                     .withColumn("sentiment", F.lit(PENDING)))
            write_batch(scored.unionByName(blank).withColumn("written_at", F.current_timestamp()),
                        f"{store}/line_scores", f"run_id={run_id}/batch_id={batch_id}")

    return _trigger(lines_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), trigger).start()


def line_scores_table(spark: SparkSession, store: str) -> DataFrame:
    """One row per (source, post_id): its last frame, in its last file by name if there are several."""
    last = F.max_by(F.struct("text", "tokens", "sentiment"), F.struct("file", "first_seq"))
    return (read_all(spark, f"{store}/line_scores", LINE_SCORE_SCHEMA).groupBy("source", "post_id")
            .agg(last.alias("s")).select("source", "post_id", "s.*"))
