"""Choosing the settings of the Naive Bayes model by cross-validation.

All folds and settings are evaluated together from one table of counts per
hashed bucket: what a model of the other folds would have learned is the total
less the fold's own part. So the rows are tokenized once, and no model is
fitted for a fold. The formulas are those of ``naive_bayes``.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.operators.features import SCORING_FEATURES, sparse_entries
from sentiscope.operators.naive_bayes import tokenizer_stage
from sentiscope.sinks.versioned import publish

SMOOTHING = (0.1, 1.0, 10.0)
MIN_DOC_FREQ = (0, 5)
FOLDS = 5

#: Parts that the rows of a frequent bucket are dealt to; the table of buckets is as many times as long.
SALTS = 8


def with_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` to rows with row_id and text; equal texts share one, by their smallest row_id."""
    first = rows.groupBy("text").agg(F.pmod(F.min("row_id"), F.lit(folds)).cast("int").alias("fold"))
    return rows.join(first, "text")


def cross_validate(rows: DataFrame, smoothing: tuple = SMOOTHING, min_doc_freq: tuple = MIN_DOC_FREQ,
                   folds: int = FOLDS, num_features: int = SCORING_FEATURES) -> DataFrame:
    """One row per setting with its correct predictions; ``chosen`` marks the best.

    ``rows`` has row_id, binary_label and text. Equally good settings are
    ranked by smaller smoothing, then smaller document frequency.
    """
    spark = rows.sparkSession
    tokens = tokenizer_stage().transform(with_folds(rows.select("row_id", "binary_label", "text"), folds))
    vectors = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(tokens)
    docs = publish(spark, vectors.select("row_id", "fold", F.col("binary_label").alias("label"),
                                         sparse_entries("tf").alias("e")), "tuning_rows")
    entries = docs.select("row_id", "fold", "label", F.explode(F.arrays_zip("e.indices", "e.values")).alias("z")).select(
        "row_id", "fold", "label", F.col("z.indices").alias("bucket"), F.col("z.values").alias("tf"))

    # Rows by fold and class: folds * 2 numbers.
    sizes = {(r["fold"], r["label"]): r["count"] for r in docs.groupBy("fold", "label").count().collect()}
    class_rows = [[sum(n for (f, c), n in sizes.items() if f != fold and c == label) for label in (0, 1)]
                  for fold in range(folds)]

    # Per bucket and left-out fold: document frequency and term counts of each class in the other folds.
    counts = publish(spark, entries.groupBy("bucket", "fold").agg(
        F.count(F.lit(1)).alias("df"), *[F.sum(F.when(F.col("label") == c, F.col("tf")).otherwise(0.0)).alias(f"tf{c}")
                                         for c in (0, 1)]), "tuning_counts")
    names = ["df", "tf0", "tf1"]
    totals = counts.groupBy("bucket").agg(
        *[F.sum(c).alias(c) for c in names], F.map_from_entries(F.collect_list(F.struct("fold", F.struct(*names)))).alias("own"))
    others = totals.select("bucket", F.explode(F.array(*[
        F.struct(F.lit(f).alias("fold"), *[(F.col(c) - F.coalesce(F.col("own")[f][c], F.lit(0))).alias(c) for c in names])
        for f in range(folds)])).alias("o")).select("bucket", "o.*")

    def by_fold(values: list[float]) -> Column:
        return F.element_at(F.lit([float(v) for v in values]), F.col("fold") + 1)

    idf = F.log((by_fold([sum(n) for n in class_rows]) + 1) / (F.col("df") + 1))
    others = others.withColumns({f"idf{m}": F.when(F.col("df") >= m, idf).otherwise(0.0) for m in min_doc_freq})
    sums = {r["fold"]: r for r in others.groupBy("fold").agg(
        *[F.sum(F.col(f"tf{c}") * F.col(f"idf{m}")).alias(f"w{c}_{m}") for c in (0, 1) for m in min_doc_freq]).collect()}

    settings = [(s, m) for s in smoothing for m in min_doc_freq]
    priors, margins = {}, {}
    for i, (s, m) in enumerate(settings):
        def likelihood(c: int) -> Column:
            weight = by_fold([sums[f][f"w{c}_{m}"] if f in sums else 0.0 for f in range(folds)])
            return F.log((F.col(f"tf{c}") * F.col(f"idf{m}") + s) / (weight + s * num_features))
        # By how much a term of this bucket speaks for class 1.
        margins[f"m{i}"] = F.col(f"idf{m}") * (likelihood(1) - likelihood(0))
        priors[f"m{i}"] = F.log(by_fold([n[1] + s for n in class_rows]) / by_fold([n[0] + s for n in class_rows]))

    table = others.select("bucket", "fold", *[v.alias(k) for k, v in margins.items()],
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = entries.withColumn("salt", F.pmod("row_id", F.lit(SALTS)).cast("int"))
    scored = (salted.join(table, ["bucket", "fold", "salt"]).groupBy("row_id")
              .agg(*[F.sum(F.col("tf") * F.col(k)).alias(k) for k in margins]))
    right = [F.count_if((F.coalesce(F.col(k), F.lit(0.0)) + prior > 0).cast("int") == F.col("label")).alias(k)
             for k, prior in priors.items()]
    result = docs.select("row_id", "fold", "label").join(scored, "row_id", "left").agg(F.count(F.lit(1)).alias("rows"), *right)
    best = Window.orderBy(F.desc("correct"), "smoothing", "min_doc_freq")  # one row per setting
    return (result.select("rows", F.explode(F.array(*[
        F.struct(F.lit(float(s)).alias("smoothing"), F.lit(m).alias("min_doc_freq"), F.col(f"m{i}").alias("correct"))
        for i, (s, m) in enumerate(settings)])).alias("s"))
        .select("s.smoothing", "s.min_doc_freq", "rows", "s.correct",
                F.try_divide(F.col("s.correct") * 100.0, F.col("rows")).alias("accuracy"))
        .withColumn("chosen", F.row_number().over(best) == 1))
