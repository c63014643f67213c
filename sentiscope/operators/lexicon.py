"""Lexicon and word-vector jobs: vector lookups, similarities, polarity.

Word vectors are a table joined on the exact word. Lexicon centroids (one
mean vector per polarity) are aggregates of a fixed size - the vector width -
so they are computed by Spark and then inlined into expressions as literals.
Nearest-neighbour search against the lexicon runs as vectorised matrix
products inside tasks, with the candidate matrix (bounded by the lexicon
size) broadcast once.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.functions.text import tokenize
from sentiscope.functions.vectors import cosine
from sentiscope.session import ship_by_value
from sentiscope.sinks.versioned import publish
from sentiscope.sources.feed import is_blank

ship_by_value(sys.modules[__name__])

def attach_word_vectors(tokens: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every distinct token with its vector (null if unknown) and occurrences."""
    counts = tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return (counts.join(vectors.select("word", "vector"), "word", "left")
            .select("word", "vector", F.col("occurrences").cast("bigint")))


def word_similarity(tokens: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine similarity of every distinct pair of adjacent tokens."""
    n = F.size("tokens")
    adjacent = tokens.where(n >= 2).select(F.explode(F.arrays_zip(
        F.slice("tokens", 1, n - 1).alias("word1"), F.slice("tokens", 2, n - 1).alias("word2"))).alias("z"))
    pairs = (adjacent.groupBy(F.col("z.word1").alias("word1"), F.col("z.word2").alias("word2"))
             .agg(F.count(F.lit(1)).alias("pairs")))
    v1 = vectors.select(F.col("word").alias("word1"), F.col("vector").alias("x"))
    v2 = vectors.select(F.col("word").alias("word2"), F.col("vector").alias("y"))
    return (pairs.join(v1, "word1", "left").join(v2, "word2", "left")
            .select("word1", "word2", F.col("pairs").cast("bigint"), cosine(F.col("x"), F.col("y")).alias("similarity")))


def lexicon_in_vocabulary(lexicon: DataFrame, vectors: DataFrame) -> DataFrame:
    """Lexicon rows whose word has a vector; repeated entries stay repeated."""
    return lexicon.join(vectors.select("word"), "word", "left_semi").select("polarity", "line_no", "word")


def centroids(lexicon: DataFrame, vectors: DataFrame) -> dict[str, list[float]]:
    """Mean vector of the in-vocabulary rows of each polarity (repeats count).

    The result has one value per polarity and dimension, so it is collected.
    """
    rows = lexicon_in_vocabulary(lexicon, vectors).join(vectors.select("word", "vector"), "word")
    means = (rows.select("polarity", F.posexplode("vector").alias("pos", "v"))
             .groupBy("polarity", "pos").agg(F.avg("v").alias("m")).collect())
    out: dict[str, dict[int, float]] = {}
    for r in means:
        out.setdefault(r["polarity"], {})[r["pos"]] = r["m"]
    return {p: [d[i] for i in range(len(d))] for p, d in out.items()}


def _literal_vector(values: list[float] | None):
    if not values:
        return F.lit(None).cast("array<double>")
    return F.array(*[F.lit(float(v)) for v in values])


def lexicon_polarity_words(tokens: DataFrame, lexicon: DataFrame, vectors: DataFrame) -> DataFrame:
    """(word, positive, negative, known) for every distinct post token."""
    c = centroids(lexicon, vectors)
    p, q = _literal_vector(c.get("positive")), _literal_vector(c.get("negative"))
    words = tokens.select(F.explode("tokens").alias("word")).distinct()
    j = words.join(vectors.select("word", "vector"), "word", "left")
    known = F.col("vector").isNotNull()
    return j.select("word",
                    F.when(known, cosine(F.col("vector"), p)).otherwise(F.lit(0.0)).alias("positive"),
                    F.when(known, -cosine(F.col("vector"), q)).otherwise(F.lit(0.0)).alias("negative"),
                    known.alias("known"))


# Posts that share one copy of their words' vectors, and those summed at a time.
POST_BLOCK, SUM_BLOCK = 10_000, 500


def _vector_sums(posts, vectors):
    """Arrow table (analysis_id, post_id, known_tokens, total): the vectors of each post's tokens added up, repeats included."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    tokens = posts["tokens"].combine_chunks()
    sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy()
    known, total = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), 0))
    if vectors.num_rows:
        lists = vectors["vector"].combine_chunks()
        matrix = lists.flatten().to_numpy().reshape(len(lists), -1)
        total = np.zeros((len(sizes), matrix.shape[1]))
        place = pc.fill_null(pc.index_in(tokens.flatten(), value_set=vectors["word"].combine_chunks()), -1).to_numpy()
        ends = np.cumsum(sizes)
        for at in range(0, len(sizes), SUM_BLOCK):
            end = min(at + SUM_BLOCK, len(sizes))
            row, word = np.repeat(np.arange(at, end), sizes[at:end]), place[ends[at] - sizes[at]:ends[end - 1]]
            row, word = row[word >= 0], word[word >= 0]
            known[at:end] = np.bincount(row - at, minlength=end - at)
            np.add.at(total, row, matrix[word])
    offsets = np.arange(len(sizes) + 1, dtype=np.int32) * total.shape[1]
    return pa.table({"analysis_id": posts["analysis_id"], "post_id": posts["post_id"], "known_tokens": pa.array(known),
                     "total": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(total.ravel()))})


def lexicon_polarity_posts(tokens: DataFrame, lexicon: DataFrame, vectors: DataFrame) -> DataFrame:
    """(analysis_id, post_id, positive, negative, known_tokens) per post.

    The post vector is the mean of its known token vectors; since cosine
    ignores scale, their sum is used. Posts are dealt into blocks, and each
    block gets the vector of a word once, however many of its posts hold it.
    """
    c = centroids(lexicon, vectors)
    p, q = _literal_vector(c.get("positive")), _literal_vector(c.get("negative"))
    key = ["analysis_id", "post_id"]
    posts = publish(tokens.sparkSession, tokens.groupBy(*key).agg(F.flatten(F.collect_list("tokens")).alias("tokens")), "post_tokens")
    blocks = posts.count() // POST_BLOCK + 1
    posts = posts.withColumn("block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    words = posts.select(F.col("block").alias("in_block"), F.explode("tokens").alias("word")).distinct()
    known = words.join(vectors.select("word", "vector"), "word")
    sums = posts.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(
        _vector_sums, "analysis_id string, post_id string, known_tokens long, total array<double>")
    has = F.col("known_tokens") > 0
    return sums.select(*key,
                       F.when(has, cosine(F.col("total"), p)).otherwise(F.lit(0.0)).alias("positive"),
                       F.when(has, -cosine(F.col("total"), q)).otherwise(F.lit(0.0)).alias("negative"),
                       F.col("known_tokens").cast("bigint"))


# Candidates broadcast at a time, and words compared with them at a time: with
# both fixed, no task holds more than a matrix of their product.
CANDIDATE_BLOCK, WORD_BLOCK = 10_000, 500

NEAREST_SCHEMA = "word string, nearest string, polarity string, similarity double"


def _nearest_in_block(spark: SparkSession, vocabulary: DataFrame, cands: list) -> DataFrame:
    """Best candidate of one block for every vocabulary word (vectorised; the
    block's unit-vector matrix is broadcast once)."""
    import numpy as np
    import pandas as pd

    names = np.array([r["word"] for r in cands], dtype=object)
    pols = np.array([r["polarity"] for r in cands], dtype=object)
    mat = np.array([r["vector"] for r in cands], dtype=np.float64).reshape(len(cands), -1)
    unit = spark.sparkContext.broadcast((mat / np.linalg.norm(mat, axis=1)[:, None]).T.copy())

    def nearest(batches):
        for pdf in (batch.iloc[at:at + WORD_BLOCK] for batch in batches for at in range(0, len(batch), WORD_BLOCK)):
            x = np.stack(pdf["vector"].to_numpy()).astype(np.float64)
            x = x / np.linalg.norm(x, axis=1)[:, None]
            sims = x @ unit.value
            best = sims.argmax(axis=1)
            yield pd.DataFrame({"word": pdf["word"].to_numpy(), "nearest": names[best], "polarity": pols[best],
                                "similarity": sims[np.arange(len(best)), best]})

    return vocabulary.mapInPandas(nearest, NEAREST_SCHEMA)


def nearest_lexicon_word(spark: SparkSession, lexicon: DataFrame, vectors: DataFrame) -> DataFrame:
    """For each vector word outside the lexicon (nonzero vector), the most
    similar in-vocabulary lexicon word. Exact ties go to the smallest word,
    then 'negative' before 'positive'.

    Candidates (the in-vocabulary lexicon with a nonzero vector) are compared
    block by block, and the winners of the blocks reduced per word.
    """
    nonzero = F.exists("vector", lambda v: v != 0)
    candidates = (lexicon_in_vocabulary(lexicon, vectors).select("word", "polarity").distinct()
                  .join(vectors.select("word", "vector"), "word").where(nonzero))
    outside = vectors.join(lexicon.select("word"), "word", "left_anti")
    vocabulary = outside.where(nonzero).select("word", "vector")
    n = candidates.count()
    if n == 0:
        return spark.createDataFrame([], NEAREST_SCHEMA)
    ordered = candidates.orderBy("word", "polarity")
    parts = []
    for start in range(0, n, CANDIDATE_BLOCK):
        block = ordered.offset(start).limit(CANDIDATE_BLOCK).collect()
        parts.append(_nearest_in_block(spark, vocabulary, block))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    best = F.min_by(F.struct("nearest", "polarity", "similarity"),
                    F.struct((-F.col("similarity")).alias("s"), "nearest", "polarity"))
    return union.groupBy("word").agg(best.alias("b")).select("word", "b.nearest", "b.polarity", "b.similarity")


def lexicon_hits_by_analysis(posts: DataFrame, lexicon: DataFrame, keep_negations: bool = False) -> DataFrame:
    """Per analysis with stored posts: non-blank posts, token occurrences, and
    occurrences of positive and negative lexicon words (a word in both lists
    counts in both; a repeated entry counts once).

    Occurrences are counted per analysis and word before they meet the
    lexicon. Each post adds one null word, which counts the posts in the same
    aggregation.
    """
    nonblank = ~is_blank(F.col("text"))
    no_words = F.array().cast("array<string>")
    words = F.concat(F.array(F.lit(None).cast("string")), F.when(nonblank, tokenize("text", keep_negations)).otherwise(no_words))
    counts = (posts.select("analysis_id", nonblank.alias("nonblank"), F.explode(words).alias("word"))
              .groupBy("analysis_id", "word").agg(F.count_if("nonblank").alias("n")))
    lists = lexicon.groupBy("word").agg(*[F.max((F.col("polarity") == p).cast("int")).alias(p) for p in ("positive", "negative")])

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast("bigint")
    return (counts.join(lists, "word", "left").groupBy("analysis_id")
            .agg(total(F.when(F.col("word").isNull(), F.col("n"))).alias("posts"),
                 total(F.when(F.col("word").isNotNull(), F.col("n"))).alias("tokens"),
                 total(F.col("n") * F.col("positive")).alias("positive_hits"),
                 total(F.col("n") * F.col("negative")).alias("negative_hits"))
            .withColumn("net", F.col("positive_hits") - F.col("negative_hits")))
