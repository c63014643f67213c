"""Toxicity scores from positive-unlabelled learning.

Only confirmed toxic examples are used as labels; everything else is
unlabelled text that may hold toxic documents too. A linear model over words
and word beginnings minimises the non-negative risk estimate: the share of
positives expected in unlabelled text (the class prior) is taken out of its
risk, and where that would make the risk negative, the step goes back.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.llm.tables import on_workers, stored, unit_hash

#: Most documents, on average, that training reads of each kind: confirmed toxic and unlabelled.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 10_000, 20_000

#: Features of the model: those most typical of toxic documents.
FEATURES = 5_000

#: Toxic documents in which a feature has to occur.
MIN_TOXIC = 4

#: Words whose features a task remembers at a time.
REMEMBERED_WORDS = 200_000

#: Letters of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 5, 6)

STEPS, RATE, DECAY = 600, 0.05, 1e-4

_words = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> set[str]:
    return {word, *(word[:n] + "-" for n in BEGINNINGS if len(word) > n)}


def text_features(text: str | None) -> set[str]:
    """The features of a whole text; null has none."""
    return {f for word in set(_words((text or "").lower())) for f in word_features(word)}


@dataclass
class Model:
    """Weights by feature; a document's score only depends on which features it has."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        known: dict[str, tuple[str, ...]] = {}
        sums = []
        for text in texts:
            found: set[str] = set()
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in set(_words((text or "").lower())):
                if word not in known:
                    known[word] = tuple(f for f in word_features(word) if f in self.weights)
                found.update(known[word])
            sums.append(self.bias + sum(self.weights[f] for f in sorted(found)))
        return 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))


def fit_nonnegative(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, features: int,
                    prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias for a binary matrix given by the rows and columns of its ones.

    ``toxic`` marks the confirmed rows; all others are unlabelled. Logistic
    loss, full gradients, Adam steps.
    """
    n = len(toxic)
    positive, unlabelled = toxic / max(1, toxic.sum()), ~toxic / max(1, (~toxic).sum())
    theta, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    theta[-1] = np.log(prior / (1 - prior))
    for step in range(1, STEPS + 1):
        z = np.bincount(rows, theta[columns], n) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_clean = np.logaddexp(0, z)  # the loss of calling a row clean
        if unlabelled @ as_clean >= prior * (positive @ as_clean):
            slope = prior * positive * (p - 1) + (unlabelled - prior * positive) * p
        else:
            slope = (prior * positive - unlabelled) * p
        gradient = np.append(np.bincount(columns, slope[rows], features), slope.sum())
        gradient[:-1] += DECAY * theta[:-1]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        theta -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-9)
    return theta[:-1], float(theta[-1])


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch["text"], batch["toxic"]):
            (toxic if label else other).update(text_features(text))
        names = list(toxic.keys() | other.keys())
        yield pd.DataFrame({"feature": names, "toxic": [toxic[f] for f in names], "other": [other[f] for f in names]})


def _sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, always the same ones, or all if there are fewer."""
    return rows.where(unit_hash("doc_id", F.lit("toxicity")) < most / max(1, rows.count()))


def train(sample: DataFrame, prior: float) -> Model | None:
    """Fit on a bounded table of text and toxic: true if confirmed, false if unlabelled.

    Without toxic examples there is no model.
    """
    on_workers(sample.sparkSession)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return None
    rate = (F.col("toxic") / sizes[True]) / ((F.col("other") + 1) / (sizes.get(False, 0) + 1))
    best = (sample.mapInPandas(_count_features, "feature string, toxic long, other long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where(F.col("toxic") >= min(MIN_TOXIC, sizes[True])).where(rate > 2)
            .orderBy(F.desc(rate * F.log1p("toxic")), "feature").limit(FEATURES))
    place = {r["feature"]: i for i, r in enumerate(best.collect())}

    def ones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted(place[f] for f in text_features(text) if f in place) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "ones": found})

    data = sample.mapInPandas(ones, "toxic boolean, ones array<int>").toPandas()
    data = data.sort_values(["toxic", "ones"], key=lambda c: c.map(str), ignore_index=True)
    rows = np.repeat(np.arange(len(data)), data["ones"].map(len))
    columns = np.concatenate([np.asarray(x, dtype=int) for x in data["ones"]])
    weights, bias = fit_nonnegative(rows, columns, data["toxic"].to_numpy(bool), len(place), prior)
    return Model({f: float(weights[i]) for f, i in place.items()}, bias)


def scores(spark: SparkSession, text: Column, model: Model | None) -> Column:
    """The score (0 to 1) of a text; the whole text counts, and null is an empty text. Without a model it is 0."""
    if model is None:
        return F.lit(0.0)
    on_workers(spark)
    shared = spark.sparkContext.broadcast(model)  # at most FEATURES weights

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return scored(text)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score`` to rows with a text. A column of that name is replaced, all others are carried along."""
    return docs.withColumn("score", scores(docs.sparkSession, F.col("text"), model))


def held_out() -> Column:
    """Whether a document is kept from training, for testing: a fifth of all."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Train on documents with doc_id and text, and labels with doc_id and toxic, of the training folds.

    The class prior is the share of toxic ones among the labels. Null labels
    and labels without a document are left out.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0]
    if not prior:
        return None
    training = docs.select("doc_id", "text").where(~held_out())
    toxic = _sampled(known.where("toxic = 1").select("doc_id"), TOXIC_SAMPLE).limit(2 * TOXIC_SAMPLE)
    sample = (training.join(F.broadcast(toxic), "doc_id", "left_semi").select("text", F.lit(True).alias("toxic"))
              .unionAll(_sampled(training, UNLABELLED_SAMPLE).select("text", F.lit(False))))
    return train(stored(sample, "toxicity"), min(max(prior, 1e-4), 0.9))
