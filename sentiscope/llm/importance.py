"""Drawing documents that resemble a target, by importance resampling.

Words and pairs of neighbouring words are hashed to buckets. Buckets that are
more common in the target's texts than in all documents gain, others lose. A
document weighs the mean gain of its features; with Gumbel noise added, taking
the highest scores draws documents without replacement, with chances that grow
with their weights. The noise depends on the document's number only, so the
draw can be repeated.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.tables import on_workers, slices, stored
from sentiscope.llm.words import coded_words

#: Buckets of hashed features; every task knows the gain of each.
BUCKETS = 10_000

#: Gains, weights and scores are whole thousandths.
SCALE = 1_000

#: Documents with fewer words are never drawn.
MIN_WORDS = 20


def _buckets(features: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(f) % BUCKETS for f in features.cast(pa.large_binary()).to_pylist()), np.int64, len(features))


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words and neighbouring pairs, the index of the text that each belongs to, and each text's number of words."""
    codes, distinct, begins = coded_words(texts)
    counts = np.diff(begins)
    text = np.repeat(np.arange(len(counts)), counts)
    together = text[1:] == text[:-1]
    pairs = (codes[:-1].astype(np.int64) * len(distinct) + codes[1:])[together]
    known, place = np.unique(pairs, return_inverse=True)
    first, second = (distinct.take(pa.array(side)) for side in np.divmod(known, max(1, len(distinct))))
    joined = pc.binary_join_element_wise(first, second, pa.scalar(" ", pa.large_string()))
    return (np.concatenate([_buckets(distinct)[codes], _buckets(joined)[place]]), np.concatenate([text, text[1:][together]]), counts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        counts += np.bincount(hashed_features(batch.column("text"))[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "features"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all rows with a text fall in each bucket; one row per bucket reaches the driver."""
    on_workers(texts.sparkSession)
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(_count, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's share in the target and in the source, both with one feature more, rounded down."""
    s, t = source.astype(float), target.astype(float)
    s_sum, t_sum = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((b + 1) * s_sum / ((a + 1) * t_sum))) for a, b in zip(s, t)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight (the mean gain of all features, rounded down) of rows with doc_id and text."""
    on_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # BUCKETS numbers

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            buckets, text, n_words = hashed_features(batch.column("text"))
            n_features = np.bincount(text, minlength=batch.num_rows)
            # Features of one text stand in two runs; in order they can be summed by segments.
            order = np.argsort(text, kind="stable")
            sums = np.append(0, np.cumsum(shared.value[buckets[order]]))
            ends = np.cumsum(n_features)
            weight = (sums[ends] - sums[ends - n_features]) // np.maximum(1, n_features)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *map(pa.array, (n_words, n_features, weight))],
                names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weights, "doc_id long, n_words long, n_features long, weight long")


def draw(weighed: DataFrame, percent: int, seed: int = 7) -> DataFrame:
    """Add ``score`` and ``rank`` to rows of ``weigh``: ranks count the drawn documents from 1, others have none.

    ``percent`` of the documents with ``MIN_WORDS`` words or more are drawn,
    rounded down. Scores are whole numbers between bounds that the number of
    buckets and the noise set, so each has few documents, and there are few
    scores to add up; no task orders all documents.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((h.cast("double") + 0.5) / 2.0 ** 32)))
    scored = weighed.withColumn("score", F.col("weight") + noise).withColumn("fit", F.col("n_words") >= MIN_WORDS)
    steps = scored.where("fit").groupBy("score").agg(F.count("*").alias("ties"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("score", F.lit(True).alias("fit"), F.coalesce(F.sum("ties").over(higher), F.lit(0)).alias("before"))
    drawn = scored.where("fit").count() * percent // 100
    ties = Window.partitionBy("score", "fit").orderBy("doc_id")
    rank = F.col("before") + F.row_number().over(ties)
    return (scored.join(steps, ["score", "fit"], "left").withColumn("rank", F.when(F.col("fit"), rank))
            .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("fit", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble the texts of ``target``.

    ``docs`` has doc_id and text, ``target`` has text. Returns one row for each
    row of ``docs``: doc_id, n_words, n_features, weight, score and rank (null
    if not drawn; ties go to the smaller doc_id). A null or empty text has no
    features and weighs 0. Repeated rows are drawn one by one, rows without a
    doc_id share one noise value, and an empty table stays empty. Other columns
    are left out.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    return draw(stored(weigh(docs, gains), "importance"), percent, seed)
