"""Resume: score the stored posts that are still pending.

The backfill resolves the post bank from the score log (the input log plus
every write a previous backfill appended), scores the non-blank pending posts
with the saved model, and appends the new writes under a run id above every
existing one. The post bank with the new scores is published as a new version
of ``post_bank`` in the same store. Running it again finds nothing pending but blank posts, so it
returns no rows and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.operators import naive_bayes as nb
from sentiscope.operators.scores import PENDING, resolve_post_bank
from sentiscope.sinks.batches import write_batch
from sentiscope.sinks.versioned import filesystem, publish

WRITE_COLUMNS = ["analysis_id", "post_id", "sentiment", "run_id", "batch_id", "written_at"]


def appended_writes(spark: SparkSession, store: str) -> DataFrame | None:
    fs, p = filesystem(spark, f"{store}/score_writes")
    if not fs.exists(p):
        return None
    return spark.read.parquet(f"{store}/score_writes")


def all_writes(spark: SparkSession, writes: DataFrame, store: str) -> DataFrame:
    extra = appended_writes(spark, store)
    base = writes.select(*WRITE_COLUMNS)
    return base if extra is None else base.unionByName(extra.select(*WRITE_COLUMNS))


def backfill_pending(spark: SparkSession, posts: DataFrame, writes: DataFrame, model_path: str,
                     store: str) -> DataFrame:
    """Score pending non-blank posts; returns (analysis_id, post_id, tokens, sentiment)."""
    log = all_writes(spark, writes, store)
    # Stored first, as they are read before and after the scoring.
    posts = publish(spark, posts.select("analysis_id", "post_id", "text"), "posts_to_score")
    bank = resolve_post_bank(posts, log)
    pending = bank.where(F.col("sentiment") == PENDING).select("analysis_id", "post_id", "text")
    scored = nb.predict_sentiment(pending, nb.load_model(model_path), keep=["analysis_id", "post_id"])
    if scored.isEmpty():
        return scored.select("analysis_id", "post_id", "tokens", "sentiment")
    run_id = (log.agg(F.max("run_id")).first()[0] or 0) + 1
    rows = scored.select("analysis_id", "post_id", "tokens", "sentiment",
                         F.lit(run_id).cast("bigint").alias("run_id"), F.lit(0).cast("bigint").alias("batch_id"),
                         F.current_timestamp().alias("written_at"))
    out = write_batch(rows, f"{store}/score_writes", f"run={run_id}")
    publish(spark, resolve_post_bank(posts, all_writes(spark, writes, store)), "post_bank", base=f"{store}/post_bank")
    return spark.read.parquet(out).select("analysis_id", "post_id", "tokens", "sentiment")
