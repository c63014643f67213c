"""Streaming frame reassembly over relay lines.

Each micro-batch is reassembled with the same distributed algorithm as the
batch job (``operators.frames``), so a source carrying a large share of all
lines is still spread over many tasks. Between micro-batches only small
per-source state is kept, as versioned tables written by each batch:

* ``wire_state``: per source, the next line number to consume and the frame
  left open at the end of the batch (its first line number, analysis and
  its lines so far, joined by spaces);
* ``wire_pending``: lines that arrived ahead of a missing line number.

A batch consumes each source's lines contiguously from its next line number
(line numbers run from 0 without gaps), so frames never depend on how lines
are cut into micro-batches or in which order the batches arrive. The open
frame re-enters the next batch as one line that starts the frame. A retried
batch reads the state written before it and writes a new attempt of its own
outputs, so retries are idempotent.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiscope.operators import naive_bayes as nb
from sentiscope.operators.frames import decode_frames, frame_membership, frames_of
from sentiscope.sinks.batches import latest_batch_path, persistent_run_id, read_all, write_batch
from sentiscope.sources.feed import is_blank

LINE_SCHEMA = "source string, seq bigint, analysis_id string, line string"
STATE_SCHEMA = "source string, next_seq bigint, open_first bigint, open_analysis string, open_text string"
WIRE_SCORE_SCHEMA = ("analysis_id string, post_id string, source string, first_seq bigint, text string, "
                     "tokens array<string>, sentiment double, written_at timestamp, run_id bigint, batch_id bigint")
# Lines per chunk when looking for the first missing line number.
GAP_CHUNK = 1 << 16


def _latest(spark: SparkSession, base: str, before: int, schema: str) -> DataFrame:
    path = latest_batch_path(spark, base, before=before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _kept(df: DataFrame, cached: ExitStack) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.callback(df.unpersist)
    return df


def contiguous_steps(cand: DataFrame, chunk: int | None = None) -> DataFrame:
    """Per source, ``step``: how many line numbers from its next one on are
    present without a gap. ``cand`` holds distinct (source, off), off being
    the distance from the source's next line number.

    Lines are counted per chunk of ``chunk`` line numbers; only the first
    chunk that is missing or incomplete is ranked line by line, so no source
    is ever ranked whole."""
    size = chunk or GAP_CHUNK
    c = cand.withColumn("chunk", F.floor(F.col("off") / size))
    per_chunk = c.groupBy("source", "chunk").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("source").orderBy("chunk")
    ranked = per_chunk.withColumn("rn", F.row_number().over(order) - 1)
    first_short = (ranked.where(~((F.col("chunk") == F.col("rn")) & (F.col("n") == size)))
                   .groupBy("source").agg(F.min("rn").alias("f")))
    totals = per_chunk.groupBy("source").agg(F.sum("n").alias("all_present"))
    in_f = c.join(first_short, "source").where(F.col("chunk") == F.col("f"))
    gaps = (in_f.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy("off")) - 1)
            .where(F.col("off") != F.col("f") * size + F.col("rank"))
            .groupBy("source").agg(F.min("rank").alias("g")))
    present = in_f.groupBy("source").agg(F.count(F.lit(1)).alias("present"))
    step = (F.when(F.col("f").isNull(), F.col("all_present"))
            .otherwise(F.col("f") * size + F.coalesce(F.col("g"), F.col("present"), F.lit(0))))
    return (totals.join(first_short, "source", "left").join(gaps, "source", "left")
            .join(present, "source", "left").select("source", step.cast("bigint").alias("step")))


def reassemble_batch(spark: SparkSession, lines: DataFrame, batch_id: int, store: str, cached: ExitStack) -> DataFrame:
    """Frames closed by this micro-batch; writes the state and the pending
    lines that the next batch starts from. What several writes use is
    persisted until ``cached`` is closed."""
    state = _latest(spark, f"{store}/wire_state", batch_id, STATE_SCHEMA)
    pending = _latest(spark, f"{store}/wire_pending", batch_id, LINE_SCHEMA)
    incoming = (lines.select("source", "seq", "analysis_id", "line").unionByName(pending)
                .dropDuplicates(["source", "seq"]))
    cand = (incoming.join(state.select("source", "next_seq"), "source", "left")
            .withColumn("next_seq", F.coalesce(F.col("next_seq"), F.lit(0).cast("bigint")))
            .where(F.col("seq") >= F.col("next_seq"))
            .withColumn("off", F.col("seq") - F.col("next_seq")))
    steps = contiguous_steps(cand.select("source", "off"))
    marked = _kept(cand.join(steps, "source").withColumn("take", F.col("off") < F.col("step")), cached)
    consumed = marked.where("take").select("source", "seq", "analysis_id", "line")
    ahead = marked.where(~F.col("take")).select("source", "seq", "analysis_id", "line")

    # Sources that consume lines now: their open frame re-enters as one line.
    active = marked.where(F.col("step") > 0).select("source", "step").distinct()
    reopened = (state.where(F.col("open_first").isNotNull()).join(active.select("source"), "source", "left_semi")
                .select("source", F.col("open_first").alias("seq"), F.col("open_analysis").alias("analysis_id"),
                        F.col("open_text").alias("line")))
    members = _kept(frame_membership(consumed.unionByName(reopened)), cached)
    frames = frames_of(members)

    tail = (members.where("unfinished").groupBy("source")
            .agg(F.min("seq").alias("open_first"), F.first("analysis_id").alias("open_analysis"),
                 F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "line"))),
                                          lambda x: x["line"]), " ").alias("open_text")))
    moved = (active.join(state.select("source", "next_seq"), "source", "left").join(tail, "source", "left")
             .select("source", (F.coalesce(F.col("next_seq"), F.lit(0)) + F.col("step")).alias("next_seq"),
                     "open_first", "open_analysis", "open_text"))
    unchanged = state.join(active.select("source"), "source", "left_anti")
    write_batch(unchanged.unionByName(moved), f"{store}/wire_state", f"batch_id={batch_id}")
    write_batch(ahead, f"{store}/wire_pending", f"batch_id={batch_id}")
    return frames


def start_wire_scoring(spark: SparkSession, lines_stream: DataFrame, model_path: str, store: str,
                       trigger: str | None = None, method: str = "naiveBayes") -> StreamingQuery:
    """Reassemble, decode, tokenize and score relay posts; one versioned write per batch."""
    from sentiscope.streaming.feed import _trigger, check_method
    check_method(method)
    checkpoint = f"{store}/checkpoints/wire"
    run_id = persistent_run_id(spark, checkpoint + "-run")
    model = nb.load_model(model_path)

    def handle(lines: DataFrame, batch_id: int) -> None:
        with ExitStack() as cached:
            posts = _kept(decode_frames(reassemble_batch(spark, lines, batch_id, store, cached)), cached)
            scored = (model.transform(posts.where(~is_blank(F.col("text"))))
                      .select("analysis_id", "post_id", "source", "first_seq", "text", "tokens",
                              F.col("prediction").alias("sentiment")))
            blank = posts.where(is_blank(F.col("text"))).select(
                "analysis_id", "post_id", "source", "first_seq", "text",
                F.lit(None).cast("array<string>").alias("tokens"), F.lit(-2.0).alias("sentiment"))
            rows = scored.unionByName(blank).withColumn("written_at", F.current_timestamp())
            write_batch(rows, f"{store}/wire_scores", f"run_id={run_id}/batch_id={batch_id}")

    writer = lines_stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def wire_scores_table(spark: SparkSession, store: str) -> DataFrame:
    """One row per (analysis_id, post_id): the frame with the greatest
    (source, first_seq) wins."""
    log = read_all(spark, f"{store}/wire_scores", WIRE_SCORE_SCHEMA)
    best = F.max_by(F.struct("text", "tokens", "sentiment"), F.struct("source", "first_seq"))
    return (log.groupBy("analysis_id", "post_id").agg(best.alias("b"))
            .select("analysis_id", "post_id", "b.text", "b.tokens", "b.sentiment"))
