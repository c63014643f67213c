"""Statistics over feed deliveries and stored posts.

All of these are aggregations with a map-side partial step (counts, HyperLogLog
sketches, quantile summaries), so a hot analysis is pre-aggregated on every
executor before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.functions.formatting import hour_start
from sentiscope.sources.feed import classify_feed, parse_created_at

HASHTAG = r"#([\p{L}\p{Nd}_]+)"


def language_mix(feed: DataFrame) -> DataFrame:
    """Per analysis and raw language tag: deliveries, distinct posts and
    whether the English filter keeps the tag. Only payloads that are one JSON
    object with an id count."""
    c = classify_feed(feed).where(F.col("post").isNotNull() & F.col("post.id_str").isNotNull())
    per_post = (c.select("analysis_id", F.col("post.lang").alias("lang"), F.col("post.id_str").alias("post_id"))
                .groupBy("analysis_id", "lang", "post_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_post.groupBy("analysis_id", "lang")
            .agg(F.sum("n").cast("bigint").alias("deliveries"), F.count(F.lit(1)).cast("bigint").alias("posts"))
            .withColumn("kept", F.coalesce(F.col("lang") == "en", F.lit(False))))


def delivery_lag_percentiles(accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 of delivery lag (seconds) per analysis,
    with the exact delivery count and maximum lag. ``accepted`` holds every
    accepted delivery, redeliveries included."""
    created = parse_created_at(F.col("created_at_text"))
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(created)) / 1e6
    d = accepted.select("analysis_id", lag.alias("lag")).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("analysis_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), q.alias("q"), F.max("lag").alias("max_lag"))
            .select("analysis_id", F.col("deliveries").cast("bigint"), F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_lag"))


def approx_distinct_authors(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact stored posts and a HyperLogLog estimate of distinct authors."""
    return (posts.groupBy("analysis_id")
            .agg(F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("author_id", rsd).alias("authors"))
            .select("analysis_id", F.col("posts").cast("bigint"), F.col("authors").cast("bigint")))


def hourly_sentiment(bank: DataFrame) -> DataFrame:
    """Per analysis and UTC hour of post creation: positive, negative, pending.
    Posts without a readable creation time fall under a null hour."""
    hour = hour_start(parse_created_at(F.col("created_at_text")))
    s = F.col("sentiment")
    return (bank.withColumn("hour", hour).groupBy("analysis_id", "hour")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(s == 1.0).alias("positive"),
                 F.count_if(s == 0.0).alias("negative"), F.count_if(s == -2.0).alias("pending")))


def top_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hashtags held by the most stored posts of each analysis
    (ties by tag). Tags are counted once per post, then ranked per analysis
    over the aggregated (analysis, tag) table."""
    tags = F.array_distinct(F.transform(F.regexp_extract_all(F.col("text"), F.lit(HASHTAG), 1), lambda t: F.lower(t)))
    counts = (posts.select("analysis_id", F.explode(tags).alias("tag"))
              .groupBy("analysis_id", "tag").agg(F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("analysis_id").orderBy(F.col("posts").desc(), F.col("tag").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("analysis_id", F.col("rank").cast("int"), "tag", F.col("posts").cast("bigint")))


def score_latency_percentiles(posts: DataFrame, writes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per analysis: scored posts, approximate p50 / p90 / p99 and the exact
    maximum of seconds from a post's arrival to its first score write."""
    first = writes.groupBy("analysis_id", "post_id").agg(F.min("written_at").alias("first_written"))
    lat = (posts.join(first, ["analysis_id", "post_id"], "inner")
           .select("analysis_id", ((F.unix_micros("first_written") - F.unix_micros("received_at")) / 1e6).alias("latency")))
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy("analysis_id")
            .agg(F.count(F.lit(1)).alias("scored"), q.alias("q"), F.max("latency").alias("max_latency"))
            .select("analysis_id", F.col("scored").cast("bigint"), F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_latency"))
