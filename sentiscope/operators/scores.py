"""The score write log and the post bank.

Scores are never updated in place. Every scorer run appends writes tagged
with a version ``(run_id, batch_id)``; for one ``(analysis_id, post_id)`` the
write with the highest version is current. Merging is therefore a max over
versions: it is idempotent, order-free and can be done in pieces, which is
what makes retried batches and replays safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PENDING = -2.0
KEY = ["analysis_id", "post_id"]


def _version():
    return F.struct("run_id", "batch_id")


def current_scores(writes: DataFrame) -> DataFrame:
    """(analysis_id, post_id, sentiment, run_id, batch_id): the current write
    per key. ``max_by`` aggregates map-side first, so retried and repeated
    writes collapse before the shuffle."""
    cur = F.max_by(F.struct("sentiment", "run_id", "batch_id"), _version())
    return (writes.groupBy(*KEY).agg(cur.alias("c"))
                  .select(*KEY, "c.sentiment", "c.run_id", "c.batch_id"))


def compact_score_log(writes: DataFrame) -> DataFrame:
    """One row per key: its current write, its number of writes and of
    distinct versions.

    ``writes`` may itself be an earlier compaction (with ``writes`` and
    ``versions`` columns) unioned with later raw writes; the current values
    are the same as compacting everything at once.
    """
    if "writes" not in writes.columns:
        writes = writes.withColumn("writes", F.lit(1).cast("bigint")).withColumn("versions", F.lit(None).cast("bigint"))
    # One shuffle by key; both aggregations below reuse its partitioning.
    by_key = writes.repartition(*KEY)
    per_version = (by_key.groupBy(*KEY, "run_id", "batch_id")
                   .agg(F.max("sentiment").alias("sentiment"), F.max("written_at").alias("written_at"),
                        F.sum("writes").alias("writes"), F.max("versions").alias("prior_versions")))
    cur = F.max_by(F.struct("sentiment", "run_id", "batch_id", "written_at"), _version())
    return (per_version.groupBy(*KEY)
            .agg(cur.alias("c"), F.sum("writes").alias("writes"),
                 (F.count(F.lit(1)) + F.coalesce(F.sum("prior_versions") - F.count("prior_versions"), F.lit(0)))
                 .alias("versions"))
            .select(*KEY, "c.sentiment", "c.run_id", "c.batch_id", "c.written_at",
                    F.col("writes").cast("bigint"), F.col("versions").cast("bigint")))


def resolve_post_bank(posts: DataFrame, writes: DataFrame) -> DataFrame:
    """Stored posts with their current score, or -2.0 (pending) without one.

    Writes for keys that are not stored posts are ignored (left join from the
    posts side).
    """
    cur = current_scores(writes)
    return (posts.join(cur, KEY, "left")
            .select(*[c for c in posts.columns],
                    F.coalesce(F.col("sentiment"), F.lit(PENDING)).alias("sentiment"),
                    F.col("run_id").alias("version_run"), F.col("batch_id").alias("version_batch")))


def select_pending(bank: DataFrame) -> DataFrame:
    """Posts still waiting for a score, blank texts included."""
    return bank.where(F.col("sentiment") == PENDING).select("analysis_id", "post_id", "text")


def rescore_flips(posts: DataFrame, writes: DataFrame) -> DataFrame:
    """Stored posts whose current score differs from the previous version's.

    Versions are distinct ``(run_id, batch_id)`` of a key, so identical
    retried rows are one version. The per-key window only ever holds the
    versions of one post.
    """
    stored_writes = writes.join(posts.select(*KEY), KEY, "left_semi")
    versions = stored_writes.groupBy(*KEY, "run_id", "batch_id").agg(F.max("sentiment").alias("sentiment"))
    w = Window.partitionBy(*KEY).orderBy(F.col("run_id").desc(), F.col("batch_id").desc())
    ranked = (versions.withColumn("rn", F.row_number().over(w))
              .withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy(*KEY))))
    top2 = ranked.where(F.col("rn") <= 2)
    pair = (top2.groupBy(*KEY)
            .agg(F.max(F.when(F.col("rn") == 1, F.col("sentiment"))).alias("current"),
                 F.max(F.when(F.col("rn") == 2, F.col("sentiment"))).alias("previous"),
                 F.max(F.when(F.col("rn") == 1, F.col("run_id"))).alias("current_run"),
                 F.max(F.when(F.col("rn") == 2, F.col("run_id"))).alias("previous_run"),
                 F.max("versions").alias("versions")))
    return (pair.where((F.col("versions") >= 2) & (F.col("current") != F.col("previous")))
            .select(*KEY, "previous", "current", "previous_run", "current_run",
                    F.col("versions").cast("bigint")))
