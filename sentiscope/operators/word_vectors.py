"""Word vectors learned from the posts themselves.

Words that stand near each other more often than by chance get a positive
entry in a symmetric matrix. Its strongest directions are found by repeated
products of the matrix with a narrow basis. Both are cut into blocks of words,
so a product is a join of blocks and a sum, and no task or driver ever holds
the whole matrix or one number for every word.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.session import ship_by_value
from sentiscope.sinks.versioned import publish

ship_by_value(sys.modules[__name__])

#: Numbers in a vector; the basis is wider, as the strongest directions then settle in fewer rounds.
DIMS, BASIS = 32, 96

#: Products after the first one.
ROUNDS = 4

#: Words in a block, on average: the largest matrix in a task has its square.
BLOCK_WORDS = 1024

MIN_OCCURRENCES, REACH = 5, 5


def vocabulary(tokens: DataFrame, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """(word, occurrences, block, place) of the words with so many occurrences; places count from 0 in each block."""
    words = (tokens.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("occurrences"))
             .where(F.col("occurrences") >= min_occurrences))
    words = publish(tokens.sparkSession, words, "word_vectors/words")
    blocks = max(1, -(-words.count() // BLOCK_WORDS))
    return (words.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(blocks)).cast("int"))
            .withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy("word")) - 1))


def neighbour_counts(tokens: DataFrame, words: DataFrame, reach: int = REACH) -> DataFrame:
    """(a, b, n): how often word b stands up to ``reach`` places before or after an occurrence of a, both as (block, place).

    Pairs are counted before they meet the vocabulary, so a frequent word is no
    more than a row for each of its neighbours.
    """
    n = F.size("tokens")
    steps = [F.arrays_zip(F.slice("tokens", 1, F.greatest(n - d, F.lit(0))).alias("a"),
                          F.slice("tokens", d + 1, F.greatest(n - d, F.lit(0))).alias("b")) for d in range(1, reach + 1)]
    ahead = tokens.select(F.explode(F.concat(*steps)).alias("p")).groupBy("p.a", "p.b").agg(F.count("*").alias("n"))
    known = words.select("word", F.struct("block", "place").alias("at"))
    ahead = (ahead.join(known.withColumnsRenamed({"word": "a", "at": "at_a"}), "a")
             .join(known.withColumnsRenamed({"word": "b", "at": "at_b"}), "b"))
    both = ahead.select(F.col("at_a").alias("a"), F.col("at_b").alias("b"), "n").unionAll(ahead.select("at_b", "at_a", "n"))
    return both.groupBy("a", "b").agg(F.sum("n").alias("n"))


def association(counts: DataFrame) -> DataFrame:
    """(a, b, value) for pairs found together more often than by chance: the log of how many times more often."""
    counts = publish(counts.sparkSession, counts, "word_vectors/counts")
    totals = counts.groupBy("a").agg(F.sum("n").alias("total"))
    everything = counts.agg(F.sum("n")).first()[0] or 0
    value = F.log(F.col("n") * F.lit(float(everything)) / (F.col("total_a") * F.col("total_b").cast("double")))
    return (counts.join(totals.withColumnRenamed("total", "total_a"), "a")
            .join(totals.withColumnsRenamed({"a": "b", "total": "total_b"}), "b")
            .select("a", "b", value.alias("value")).where("value > 0"))


def _matrix_sum(rows: DataFrame) -> DataFrame:
    """The sum of the flat matrices ``part`` for each block; partial sums are made before the shuffle."""
    return (rows.groupBy("block").agg(Summarizer.sum(array_to_vector("part")).alias("s"))
            .select("block", vector_to_array("s").alias("values")))


def _times(matrix: DataFrame, basis: DataFrame, turn: np.ndarray, sizes: dict[int, int]) -> DataFrame:
    """The product of the matrix with ``basis`` turned by a small matrix."""
    width = turn.shape[1]

    def multiply(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = np.zeros((sizes[row.block], sizes[row.other]))
                block[row.places, row.others] = row.entries
                values = np.reshape(row.values, (sizes[row.other], -1)) @ turn
                yield pd.DataFrame({"block": [row.block], "part": [(block @ values).ravel()]})

    joined = matrix.join(basis.withColumnRenamed("block", "other"), "other")
    product = _matrix_sum(joined.mapInPandas(multiply, "block int, part array<double>"))
    return publish(matrix.sparkSession, product.withColumn("width", F.lit(width)), "word_vectors/product")


def _inner(one: DataFrame, other: DataFrame) -> np.ndarray:
    """The product of one tall matrix, transposed, with another: as small as they are narrow."""
    def multiply(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                x, y = np.reshape(row.values, (-1, row.width)), np.reshape(row.others, (-1, row.other_width))
                yield pd.DataFrame({"block": [0], "part": [(x.T @ y).ravel()]})

    joined = one.join(other.select("block", F.col("values").alias("others"), F.col("width").alias("other_width")), "block")
    found = _matrix_sum(joined.mapInPandas(multiply, "block int, part array<double>")).first()
    return np.reshape(found["values"], (one.first()["width"], -1))


def _orthonormal(gram: np.ndarray) -> np.ndarray:
    """What turns a basis with these inner products into an orthonormal one; directions that it lacks become 0."""
    strength, axes = np.linalg.eigh(gram)
    keep = strength > 1e-12 * strength.max(initial=0)
    return axes * np.where(keep, 1 / np.sqrt(np.where(keep, strength, 1)), 0)


def learn_word_vectors(tokens: DataFrame) -> DataFrame:
    """(word, vector, occurrences) for the words of ``tokens`` with ``MIN_OCCURRENCES`` or more.

    ``tokens`` has one array of tokens per text. The dot product of two words'
    vectors approximates that of their rows of the association matrix, as well
    as ``DIMS`` numbers can up to a few percent. Words without associations
    have a vector of zeros.
    """
    spark = tokens.sparkSession
    tokens = publish(spark, tokens.select("tokens"), "word_vectors/tokens")
    words = publish(spark, vocabulary(tokens), "word_vectors/vocabulary")
    sizes = {r["block"]: r["count"] for r in words.groupBy("block").count().collect()}  # one row per BLOCK_WORDS words
    zeros = np.zeros(DIMS, np.float32)
    pairs = association(neighbour_counts(tokens, words))
    entries = F.collect_list(F.struct("a.place", F.col("b.place").alias("other"), "value"))  # at most a block's square
    matrix = (pairs.groupBy(F.col("a.block").alias("block"), F.col("b.block").alias("other")).agg(entries.alias("e"))
              .select("block", "other", F.col("e.place").alias("places"), F.col("e.other").alias("others"), F.col("e.value").alias("entries")))
    matrix = publish(spark, matrix, "word_vectors/matrix")
    if matrix.isEmpty():
        return words.select("word", F.lit(zeros.tolist()).cast("array<float>").alias("vector"), "occurrences")

    def random_block(batches):
        for batch in batches:
            for block in batch["block"]:
                values = np.random.default_rng(int(block)).standard_normal(sizes[block] * BASIS)
                yield pd.DataFrame({"block": [block], "values": [values], "width": [BASIS]})

    basis = words.select("block").distinct().mapInPandas(random_block, "block int, values array<double>, width int")
    turn = np.eye(BASIS)
    for _ in range(1 + ROUNDS):
        basis = _times(matrix, basis, turn, sizes)
        turn = _orthonormal(_inner(basis, basis))
    product = _times(matrix, basis, turn, sizes)
    strength, axes = np.linalg.eigh(turn.T @ _inner(basis, product))
    best = np.argsort(-np.abs(strength))[:DIMS]
    final = turn @ axes[:, best] * np.abs(strength[best])

    def vectors(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                values = (np.reshape(row.values, (-1, row.width)) @ final).astype(np.float32)
                yield pd.DataFrame({"block": row.block, "place": np.arange(len(values)), "vector": list(values)})

    found = basis.mapInPandas(vectors, "block int, place int, vector array<float>")
    return words.join(found, ["block", "place"], "left").select(
        "word", F.coalesce("vector", F.lit(zeros.tolist()).cast("array<float>")).alias("vector"), "occurrences")
