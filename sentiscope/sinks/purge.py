"""Removing deleted posts from a store for good.

A store holds versioned tables: ``posts`` and ``score_writes`` without
anything of a deleted post, and ``deleted_posts``, the ids deleted so far.
Posts that arrive again later are left out by these ids. The ids are published
last, so a run that stopped half-way is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.operators.scores import KEY, resolve_post_bank
from sentiscope.sinks.versioned import publish, read_current


def purge_deleted(spark: SparkSession, posts: DataFrame, writes: DataFrame, notices: DataFrame, store: str) -> DataFrame:
    """Publish ``posts`` and ``writes`` without the posts named by ``notices``
    (post_id, notified_at) or deleted earlier; returns the posts removed now,
    with their last score and number of score writes."""
    deleted = read_current(spark, f"{store}/deleted_posts")
    if deleted is not None:
        known = deleted.select("post_id")
        posts, writes = posts.join(known, "post_id", "left_anti"), writes.join(known, "post_id", "left_anti")
        notices = notices.unionByName(deleted).groupBy("post_id").agg(F.min("notified_at").alias("notified_at"))
    notices = publish(spark, notices, "notices", base=f"{store}/notices")
    own = writes.join(notices.select("post_id"), "post_id", "left_semi")
    times = own.groupBy(*KEY).agg(F.count(F.lit(1)).alias("writes"))
    removed = (resolve_post_bank(posts.select(*KEY).join(notices, "post_id"), own).join(times, KEY, "left")
               .select(*KEY, "notified_at", "sentiment", F.coalesce("writes", F.lit(0)).cast("bigint").alias("writes")))
    removed = publish(spark, removed, "removed", base=f"{store}/removed")
    for name, table in {"posts": posts, "score_writes": writes}.items():
        kept = table.join(notices.select("post_id"), "post_id", "left_anti").select(*table.columns)
        publish(spark, kept, name, base=f"{store}/{name}")
    publish(spark, notices, "deleted_posts", base=f"{store}/deleted_posts")
    return removed
