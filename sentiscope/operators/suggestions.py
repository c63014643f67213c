"""Further keywords for an analysis: words that its posts share and other posts lack.

Sets of one to three words are grown level by level. A set can only be
frequent if its parts are, so each level builds on the frequent sets of the
one before and never lists all combinations of a post's words. Each level
lists a post's sets once and counts them in the posts of each analysis and,
under a null analysis, in all posts, in the same aggregation.

A set is its words in ascending order, joined by spaces: ``head``, all but the
last word with a space after each, and ``last``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.functions.text import MENTION_RUN, URL_RUN, dropped_words
from sentiscope.operators.analyses import analysis_phrases, words_of
from sentiscope.sinks.versioned import publish

# An analysis's own posts that have to hold a set: so many, and one in so many.
MIN_POSTS, ONE_IN = 5, 100

SUGGESTIONS = 10


def content_words(text: Column) -> Column:
    """Distinct words of a text in ascending order, without links, mentions and stop words."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), URL_RUN, ""), MENTION_RUN, "")
    return F.sort_array(F.array_except(words_of(plain), F.lit(dropped_words())))


def _frequent(sets: DataFrame, sizes: DataFrame, phrases: DataFrame) -> DataFrame:
    """(analysis_id, phrase, own, own_posts, held): the sets that are frequent in an analysis and hold none of its keyword phrases."""
    groups = F.concat(F.array(F.lit(None).cast("string")), "held_by")
    counts = publish(sets.sparkSession, sets.select(F.explode(groups).alias("analysis_id"), F.concat("head", "last").alias("phrase"))
                     .groupBy("analysis_id", "phrase").agg(F.count(F.lit(1)).alias("n")), "word_sets")
    known = F.exists(F.coalesce("phrases", F.array().cast("array<array<string>>")),
                     lambda phrase: F.size(F.array_except(phrase, F.split("phrase", " "))) == 0)
    own = (counts.where("analysis_id is not null").withColumnRenamed("n", "own").join(sizes, "analysis_id")
           .where((F.col("own") >= MIN_POSTS) & (F.col("own") * ONE_IN >= F.col("own_posts")))
           .join(phrases, "analysis_id", "left").where(~known).drop("phrases"))
    held = counts.where("analysis_id is null").select("phrase", F.col("n").alias("held"))
    return publish(sets.sparkSession, own.join(held, "phrase").select("analysis_id", "phrase", "own", "own_posts", "held"), "frequent_word_sets")


def _longer(sets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Sets one word longer, from two sets of a post that differ in their last word and are frequent in any analysis."""
    kept = sets.join(frequent.select("phrase").distinct(), F.concat("head", "last") == F.col("phrase"), "left_semi")
    grouped = kept.groupBy("post_id", "held_by", "head").agg(F.sort_array(F.collect_list("last")).alias("lasts")).where(F.size("lasts") > 1)
    first = grouped.select("post_id", "held_by", "head", "lasts", F.posexplode("lasts").alias("at", "first"))
    return first.select("post_id", "held_by", F.concat("head", "first", F.lit(" ")).alias("head"),
                        F.explode(F.slice("lasts", F.col("at") + 2, F.size("lasts"))).alias("last"))


def suggest_keywords(posts: DataFrame, analyses: DataFrame) -> DataFrame:
    """The ten word sets of each analysis that set its posts apart most.

    ``posts`` are stored posts; one held by several analyses counts once among
    all posts, with the text delivered first. Sets are ranked by the
    log-likelihood ratio of holding the set against belonging to the analysis.
    """
    spark = posts.sparkSession
    once = posts.groupBy("post_id").agg(F.min_by("text", "delivery_id").alias("text"), F.collect_set("analysis_id").alias("held_by"))
    texts = publish(spark, once.select("post_id", "held_by", content_words(F.col("text")).alias("words")), "post_words")
    sizes = texts.select(F.explode("held_by").alias("analysis_id")).groupBy("analysis_id").agg(F.count(F.lit(1)).alias("own_posts"))
    phrases = analysis_phrases(analyses).groupBy("analysis_id").agg(F.collect_set("words").alias("phrases"))

    sets = texts.select("post_id", "held_by", F.lit("").alias("head"), F.explode("words").alias("last"))
    found = [_frequent(sets, sizes, phrases)]
    for _ in range(2):
        sets = publish(spark, _longer(sets, found[-1]), "longer_word_sets")
        found.append(_frequent(sets, sizes, phrases))

    all_posts = F.lit(texts.count())
    own, other = F.col("own"), F.col("held") - F.col("own")
    own_rest, other_rest = F.col("own_posts") - own, all_posts - F.col("own_posts") - other

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * all_posts / (row * column))).otherwise(0.0)

    holding, rest = own + other, own_rest + other_rest
    members, others = own + own_rest, other + other_rest
    score = 2 * (part(own, holding, members) + part(other, holding, others) + part(own_rest, rest, members) + part(other_rest, rest, others))
    ranked = (found[0].unionAll(found[1]).unionAll(found[2]).where(own * others > other * members)
              .select("analysis_id", "phrase", "own", other.alias("other"), F.round(score, 6).alias("score")))
    best = Window.partitionBy("analysis_id").orderBy(F.desc("score"), "phrase")
    return (ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTIONS)
            .select("analysis_id", "rank", "phrase", "own", "other", "score"))
