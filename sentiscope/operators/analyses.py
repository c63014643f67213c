"""Analyses: their definition table, keyword routing and overviews.

Keyword matching treats a text and a phrase as sets of words (maximal runs of
Unicode letters and digits, lower-cased). A phrase matches a post when every
phrase word is a post word. Two plans compute it, neither with a cross
product:

* routing a post to every analysis is an equi-join of post words against one
  word of each phrase (an inverted index), with the rest checked within the row;
* counting an analysis's own posts per phrase joins each post with the phrases
  of its analysis, one row per analysis, and checks them within the row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiscope.functions.formatting import pct
from sentiscope.sinks.versioned import publish

WORD_RUN = r"[\p{L}\p{Nd}]+"

#: Stored posts whose matches are gathered in one task, to bound its memory.
POSTS_IN_TASK = 50_000


def words_of(text: Column) -> Column:
    """Distinct lower-cased words of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD_RUN), 0), lambda w: F.lower(w)))


def define_analyses(raw: DataFrame) -> DataFrame:
    """The analysis table: keyword and note lists split at every comma exactly
    as typed (no trimming, empty pieces kept), status defaulting to 'New'."""
    return raw.select(
        "analysis_id", "name", "mode", "method",
        F.split(F.col("keywords_text"), ",", -1).alias("keywords"),
        F.split(F.col("notes_text"), ",", -1).alias("notes"),
        F.coalesce(F.col("status"), F.lit("New")).alias("status"),
        "created_at", "started_at", "stopped_at", "updated_at")


def analysis_phrases(analyses: DataFrame) -> DataFrame:
    """(analysis_id, phrase, words, n_words) for every keyword phrase with at
    least one word; ``phrase`` is its words joined by single spaces."""
    ph = (analyses.select("analysis_id", F.explode("keywords").alias("keyword"))
          .withColumn("ordered", F.transform(F.regexp_extract_all(F.col("keyword"), F.lit(WORD_RUN), 0),
                                             lambda w: F.lower(w)))
          .where(F.size("ordered") > 0))
    return (ph.select("analysis_id", F.array_join("ordered", " ").alias("phrase"),
                      F.array_sort(F.array_distinct("ordered")).alias("words"))
              .distinct()
              .withColumn("n_words", F.size("words")))


def with_phrases(posts: DataFrame, analyses: DataFrame) -> DataFrame:
    """Posts with ``phrases``, the keyword phrases of their analysis and the words of each (null without any)."""
    lists = analysis_phrases(analyses).groupBy("analysis_id").agg(F.collect_list(F.struct("phrase", "words")).alias("phrases"))
    return posts.join(lists, "analysis_id", "left")


def _matched_phrases() -> Column:
    """Names of the row's phrases that its text matches; the text's words are found once."""
    def matched(words: Column) -> Column:
        hits = F.filter("phrases", lambda ph: F.forall(ph["words"], lambda w: F.array_contains(words, w)))
        return F.transform(hits, lambda ph: ph["phrase"])
    return F.transform(F.array(words_of(F.col("text"))), matched)[0]


def route_posts_by_keywords(posts: DataFrame, analyses: DataFrame) -> DataFrame:
    """Every (analysis, post) whose keyword phrases the post's text matches,
    whichever listener received the post, with the number of distinct
    matching word sets."""
    texts = posts.groupBy("post_id").agg(F.transform(F.collect_set("text"), words_of).alias("texts"))
    return (_matched_word_sets(texts, analyses).groupBy("analysis_id", "post_id")
            .agg(F.count(F.lit(1)).cast("int").alias("matched_phrases")))


def _matched_word_sets(posts: DataFrame, analyses: DataFrame) -> DataFrame:
    """One row for every row of ``posts``, analysis and word set of it that one of the row's texts holds.

    ``texts`` has the distinct words of each text. A row meets a word set
    by the set's longest word, mostly a rare one, and the others are looked up within the
    row. The phrases, typed in by hand, are sent to every task.
    """
    sets = (analysis_phrases(analyses).select("analysis_id", F.col("words").alias("word_set")).distinct()
            .withColumn("word", F.array_max(F.transform("word_set", lambda w: F.struct(F.length(w), w.alias("w"))))["w"]))
    held = F.exists("texts", lambda words: F.forall("word_set", lambda w: F.array_contains(words, w)))
    return (posts.withColumn("word", F.explode(F.array_distinct(F.flatten("texts")))).join(F.broadcast(sets), "word")
            .where(held).drop("texts", "word", "word_set"))


def backtest_analyses(posts: DataFrame, analyses: DataFrame, score: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What each analysis would have collected from all stored posts.

    ``score`` adds ``sentiment`` to rows with a text. A post stored under
    several analyses may have several texts; of those that match, the one
    delivered first counts. Analyses without a match stay, with zero counts
    and null percentages. The posts are stored once; after that each text is
    scored and matched in its row, so only ids and sentiments are shuffled,
    over as many tasks as the posts need.
    """
    posts = publish(posts.sparkSession, posts.where("post_id is not null").select("analysis_id", "post_id", "delivery_id", "text"), "tried_posts")
    scored = score(posts.drop("analysis_id")).select("post_id", "delivery_id", "sentiment", F.array(words_of(F.col("text"))).alias("texts"))
    matches = _matched_word_sets(scored, analyses).select("analysis_id", "post_id", "delivery_id", "sentiment", F.lit(False).alias("stored"))
    stored = posts.select("analysis_id", "post_id", F.lit(None).cast("bigint"), F.lit(None).cast("double"), F.lit(True))
    tasks = max(int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")), posts.count() // POSTS_IN_TASK)
    counts = (matches.unionAll(stored).repartition(tasks, "analysis_id", "post_id").groupBy("analysis_id", "post_id")
              .agg(F.min_by("sentiment", "delivery_id").alias("sentiment"), F.max("stored").alias("stored"))
              .where("sentiment is not null").groupBy("analysis_id")
              .agg(F.count(F.lit(1)).alias("matched"), F.count_if(~F.col("stored")).alias("new_posts"),
                   F.count_if(F.col("sentiment") == 1.0).alias("positive"),
                   F.count_if(F.col("sentiment") == 0.0).alias("negative")))
    names = ["matched", "new_posts", "positive", "negative"]
    return (analyses.select("analysis_id", "name").join(counts, "analysis_id", "left").fillna(0, names)
            .select("analysis_id", "name", *names, pct(F.col("positive"), F.col("matched")).alias("positive_pct"),
                    pct(F.col("negative"), F.col("matched")).alias("negative_pct")))


def keyword_hit_counts(posts: DataFrame, analyses: DataFrame) -> DataFrame:
    """Per analysis with stored posts and per phrase of it: its posts matching
    the phrase, and its posts matching none of its phrases.

    Each post is checked against its own analysis's phrases in its row; a
    post matching nothing yields one row with a null phrase, which counts the
    unmatched posts in the same aggregation.
    """
    per_post = with_phrases(posts, analyses).select("analysis_id", F.explode_outer(_matched_phrases()).alias("phrase"))
    grouped = per_post.groupBy("analysis_id", "phrase").agg(F.count(F.lit(1)).alias("n"))
    unmatched = (grouped.groupBy("analysis_id")
                 .agg(F.coalesce(F.sum(F.when(F.col("phrase").isNull(), F.col("n"))), F.lit(0)).alias("unmatched")))
    phrases = analysis_phrases(analyses).select("analysis_id", "phrase").distinct()
    return (phrases.join(unmatched, "analysis_id", "inner")
            .join(grouped.where(F.col("phrase").isNotNull()), ["analysis_id", "phrase"], "left")
            .select("analysis_id", "phrase", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("posts"),
                    F.col("unmatched").cast("bigint")))


def keyword_sentiment_counts(bank: DataFrame, analyses: DataFrame) -> DataFrame:
    """Per analysis and keyword phrase: its stored posts matching the phrase,
    split by current score into positive, negative and pending."""
    s = F.col("sentiment")
    matched = with_phrases(bank, analyses).select("analysis_id", "sentiment", F.explode(_matched_phrases()).alias("phrase"))
    return (matched.groupBy("analysis_id", "phrase")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(s == 1.0).alias("positive"),
                 F.count_if(s == 0.0).alias("negative"), F.count_if(s == -2.0).alias("pending")))


def analysis_overview(analyses: DataFrame, counts: DataFrame) -> DataFrame:
    """One status line per analysis of the analysis table; ``counts`` holds
    the sentiment counts and ``last_received`` per analysis."""
    return (analyses.join(counts, "analysis_id", "left")
            .select("analysis_id", "name", "status", "keywords",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("total", "processed", "positive", "negative")],
                    "last_received"))


def analysis_overlap(posts: DataFrame) -> DataFrame:
    """Shared stored posts and Jaccard overlap for every pair of analyses
    sharing at least one post.

    Posts are first grouped by the set of analyses holding them, and sets are
    counted; pairs are then expanded per distinct set (weighted by its count),
    never per post, so a post held by many analyses costs one set row.
    """
    all_sets = (posts.groupBy("post_id").agg(F.array_sort(F.collect_set("analysis_id")).alias("ids"))
                .groupBy("ids").agg(F.count(F.lit(1)).alias("n")))
    # An analysis's stored posts are the posts of every set holding it.
    sizes = (all_sets.select(F.explode("ids").alias("analysis_id"), "n")
             .groupBy("analysis_id").agg(F.sum("n").alias("n_posts")))
    sets = all_sets.where(F.size("ids") >= 2)
    pairs = sets.select("n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("ids") - 2),
        lambda i: F.transform(F.sequence(i + 1, F.size("ids") - 1),
                              lambda j: F.struct(F.col("ids")[i].alias("a"), F.col("ids")[j].alias("b")))))).alias("p"))
    shared = pairs.groupBy(F.col("p.a").alias("analysis_a"), F.col("p.b").alias("analysis_b")).agg(F.sum("n").alias("shared"))
    sa = sizes.select(F.col("analysis_id").alias("analysis_a"), F.col("n_posts").alias("a_posts"))
    sb = sizes.select(F.col("analysis_id").alias("analysis_b"), F.col("n_posts").alias("b_posts"))
    return (shared.join(sa, "analysis_a").join(sb, "analysis_b")
            .select("analysis_a", "analysis_b", F.col("shared").cast("bigint"), F.col("a_posts").cast("bigint"),
                    F.col("b_posts").cast("bigint"),
                    (F.col("shared") / (F.col("a_posts") + F.col("b_posts") - F.col("shared"))).alias("jaccard")))


def select_reports_of_analysis(analyses: DataFrame, requests: DataFrame) -> DataFrame:
    """Report requests of each analysis, matched on the exact analysis id."""
    return (requests.join(analyses.select("analysis_id"), "analysis_id", "inner")
            .select("analysis_id", "report_id", "name", "kind", "requested_at"))
