"""Per-analysis sentiment reports.

Counts come from one conditional aggregation over the post bank (instead of
one query per number), so a report is a single consistent snapshot. Report
snapshots "as of" a request time are a running sum of per-post change
events read at each request, computed in time chunks, so no analysis -
however hot - is ever summed by a single task or joined against every
request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.functions.formatting import pct, pct_text, report_datetime

VALID_KINDS = ("text", "pie")


def sentiment_counts(bank: DataFrame, *extra) -> DataFrame:
    """total, processed (score >= 0), positive (1.0), negative (0.0) per
    analysis, plus any ``extra`` aggregate columns in the same pass."""
    s = F.col("sentiment")
    return (bank.groupBy("analysis_id")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(s >= 0).alias("processed"),
                 F.count_if(s == 1.0).alias("positive"),
                 F.count_if(s == 0.0).alias("negative"), *extra))


def summary_text(total, processed, positive, negative):
    """The one-line summary of a text report; null when nothing is processed."""
    pos, neg = pct_text(positive, processed), pct_text(negative, processed)
    return F.when(processed != 0, F.concat(
        F.lit("Total: "), total.cast("string"), F.lit(" \n Processed = "), processed.cast("string"),
        F.lit(" \n Positive = "), positive.cast("string"), F.lit(" - "), pos,
        F.lit(" % \n Negative: "), negative.cast("string"), F.lit(" - "), neg, F.lit(" %")))


def sentiment_summary(counts: DataFrame) -> DataFrame:
    """Positive and negative as percentages of processed posts, with the text."""
    c = F.col
    return counts.select(
        "analysis_id", "total", "processed", "positive", "negative",
        pct(c("positive"), c("processed")).alias("positive_pct"),
        pct(c("negative"), c("processed")).alias("negative_pct"),
        summary_text(c("total"), c("processed"), c("positive"), c("negative")).alias("summary"))


def sentiment_shares(counts: DataFrame) -> DataFrame:
    """Unprocessed / Positive / Negative as percentages of their sum (pie data)."""
    slices = counts.select(
        "analysis_id",
        (F.col("total") - F.col("processed")).alias("Unprocessed"), F.col("positive").alias("Positive"),
        F.col("negative").alias("Negative"))
    long = slices.unpivot("analysis_id", ["Unprocessed", "Positive", "Negative"], "slice", "rows")
    whole = F.sum("rows").over(Window.partitionBy("analysis_id"))
    return long.select("analysis_id", "slice", F.col("rows").cast("bigint"), pct(F.col("rows"), whole).alias("pct"))


# ---------------------------------------------------------------- snapshots

def _post_change_events(posts: DataFrame, writes: DataFrame) -> DataFrame:
    """Per stored post, the change of its contribution to (total, processed,
    positive, negative) at each instant its state changes.

    A post counts from its ``received_at``; its score at time t is the write
    with the highest version among those written at or before t. Windows are
    per post, so they stay small.
    """
    key = ["analysis_id", "post_id"]
    arrivals = posts.select(*key, F.col("received_at").alias("t"), F.lit(True).alias("arrives"),
                            F.lit(None).cast("struct<run_id:bigint,batch_id:bigint,sentiment:double>").alias("w"))
    # Writes of keys that never arrive contribute nothing (their "stored"
    # flag stays 0), so no semi-join against the posts is needed.
    write_events = writes.select(*key, F.col("written_at").alias("t"), F.lit(False).alias("arrives"),
                                 F.struct("run_id", "batch_id", "sentiment").alias("w"))
    events = arrivals.unionByName(write_events)
    upto = Window.partitionBy(*key).orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = (events.withColumn("stored", F.coalesce(F.max(F.col("arrives").cast("int")).over(upto), F.lit(0)))
                   .withColumn("best", F.max("w").over(upto))
                   .groupBy(*key, "t").agg(F.max("stored").alias("stored"), F.max("best").alias("best")))
    score = F.coalesce(F.col("best.sentiment"), F.lit(-2.0))
    contrib = state.select(
        *key, "t",
        F.col("stored").alias("d_total"),
        (F.col("stored") * (score >= 0).cast("int")).alias("d_processed"),
        (F.col("stored") * (score == 1.0).cast("int")).alias("d_positive"),
        (F.col("stored") * (score == 0.0).cast("int")).alias("d_negative"))
    prev = Window.partitionBy(*key).orderBy("t")
    cols = ["d_total", "d_processed", "d_positive", "d_negative"]
    deltas = contrib.select(*key, "t", *[(F.col(c) - F.coalesce(F.lag(c).over(prev), F.lit(0))).alias(c) for c in cols])
    return deltas.where(" OR ".join(f"{c} != 0" for c in cols))


# Width of the time chunks that bound each running-sum window.
CHUNK_SECONDS = 60


def counts_as_of(posts: DataFrame, writes: DataFrame, requests: DataFrame,
                 chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Counts per request (report_id, analysis_id, requested_at) as they stood
    at ``requested_at``: a running sum of change events, read at each request.

    Requests are placed among the change events of their analysis (after the
    events of the same instant). The running sum is computed in time chunks:
    each chunk's total is carried forward over the small (analysis, chunk)
    table, and each chunk is summed in its own window, so no analysis - however
    hot - is summed in a single task and no request is paired with events.
    """
    cols = ["d_total", "d_processed", "d_positive", "d_negative"]
    deltas = (_post_change_events(posts, writes)
              .groupBy("analysis_id", "t").agg(*[F.sum(c).alias(c) for c in cols]))
    events = deltas.select("analysis_id", "t", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("report_id"),
                           *cols)
    asks = requests.select("analysis_id", F.col("requested_at").alias("t"), F.lit(1).alias("kind"), "report_id",
                           *[F.lit(0).cast("bigint").alias(c) for c in cols])
    chunk = F.floor(F.unix_micros(F.col("t")) / F.lit(chunk_seconds * 1_000_000))
    timeline = events.unionByName(asks).withColumn("chunk", chunk)
    totals = timeline.groupBy("analysis_id", "chunk").agg(*[F.sum(c).alias(c) for c in cols])
    before = Window.partitionBy("analysis_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("analysis_id", "chunk",
                          *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias("carry_" + c) for c in cols])
    upto = (Window.partitionBy("analysis_id", "chunk").orderBy("t", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = timeline.join(carry, ["analysis_id", "chunk"]).select(
        "kind", "report_id", *[(F.col("carry_" + c) + F.sum(c).over(upto)).alias(c) for c in cols])
    names = ["total", "processed", "positive", "negative"]
    return (running.where(F.col("kind") == 1)
            .select("report_id", *[F.col(c).cast("bigint").alias(n) for c, n in zip(cols, names)]))


def split_report_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): kinds other than exactly 'text' or 'pie' are rejected."""
    kind_ok = F.col("kind").isin(*VALID_KINDS)
    valid = requests.where(kind_ok)
    rejected = (requests.where(~kind_ok | F.col("kind").isNull())
                .withColumn("reason", F.when(F.col("kind").isNull(), F.lit("missing_kind")).otherwise(F.lit("bad_kind"))))
    return valid, rejected


def create_reports(requests: DataFrame, posts: DataFrame, writes: DataFrame) -> DataFrame:
    """One report per valid request, with counts frozen at the request time.

    The analysis id is compared exactly; an unknown id gives zeros. Double
    submissions are separate reports.
    """
    valid, _ = split_report_requests(requests)
    counts = counts_as_of(posts, writes, valid)
    return (valid.join(counts, "report_id", "left")
            .select("report_id", "analysis_id", "name", "kind", F.col("requested_at").alias("created_at"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("total", "processed", "positive", "negative")]))


def report_summaries(reports: DataFrame) -> DataFrame:
    """(report_id, summary) of text reports, from their frozen counts."""
    c = F.col
    return (reports.where(c("kind") == "text")
            .select("report_id", summary_text(c("total"), c("processed"), c("positive"), c("negative")).alias("summary")))


def report_details(reports: DataFrame, analyses: DataFrame) -> DataFrame:
    """Reports described with their analysis, as on the report page.

    ``analyses`` is the analysis table of ``define_analyses``; a small
    dimension that Spark broadcasts by its own size check.
    """
    a = analyses.select(
        "analysis_id", F.col("name").alias("analysis_name"), "method",
        report_datetime(F.col("started_at")).alias("start_date"),
        report_datetime(F.col("stopped_at")).alias("stop_date"),
        F.array_join("keywords", ", ").alias("keywords"),
        F.when(F.col("notes").isNotNull(), F.array_join("notes", ", ")).alias("notes"))
    return (reports.join(a, "analysis_id", "inner")
            .select("report_id", F.col("name").alias("report_name"),
                    report_datetime(F.col("created_at")).alias("report_date"),
                    "analysis_id", "analysis_name", "method", "start_date", "stop_date", "keywords", "notes",
                    "total", "processed", "positive", "negative"))


# ---------------------------------------------------------------- listings

def served_page(page: str | None, rows: int, size: int = 5) -> int:
    """The page the listing serves: 1 for a missing or non-integer page, the
    last page for an integer out of range."""
    pages = max(1, -(-rows // size))
    try:
        n = int(str(page).strip(" ")) if page is not None else None
    except ValueError:
        n = None
    if n is None:
        return 1
    return n if 1 <= n <= pages else pages


def paginate(df: DataFrame, order_by: list[str], page: str | None, size: int = 5) -> DataFrame:
    """One page of ``size`` rows in a total order, with page_no and position.

    The row count (one small action) decides the served page; the page itself
    is a sort with offset and limit, which Spark runs as a top-k.
    """
    n = served_page(page, df.count(), size)
    ordered = df.orderBy(*order_by).offset((n - 1) * size).limit(size)
    w = Window.orderBy(*order_by)
    return (ordered.withColumn("position", F.row_number().over(w).cast("int"))
            .withColumn("page_no", F.lit(n).cast("int")))


def head_rows(df: DataFrame, order_by: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in a total order, with their 1-based position."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def select_by_key(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns match a row of ``keys`` exactly
    (a semi-join: each row of ``df`` at most once, no columns of ``keys``)."""
    return df.join(keys, on, "left_semi")
