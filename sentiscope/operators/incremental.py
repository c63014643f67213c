"""A Naive Bayes model that learns new rows without the old ones.

All that training needs to know of its rows are counts: how many rows hold a
bucket, and how often each class has it. Counts of new rows are added to those
saved with the model, and the weights follow from the sums. The ids of counted
rows are saved too, so a row that arrives again, or an update that is repeated
after a failure, changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.functions.text import tokenize
from sentiscope.operators.features import SCORING_FEATURES, hashed_term_frequencies
from sentiscope.sinks.batches import exists
from sentiscope.sinks.versioned import filesystem, new_version_name, publish

#: Written last: a version without it was interrupted and is never read.
COMPLETE = "class_rows"

COUNTS = "bucket int, rows bigint, tf0 bigint, tf1 bigint"


@dataclass
class CountedModel:
    """Counts by bucket and rows by class (0 negative, 1 positive), as saved in ``path``."""

    path: str
    counts: DataFrame
    class_rows: list[int]
    num_features: int = SCORING_FEATURES

    def weights(self) -> tuple[DataFrame, float, float]:
        """(bucket, weight), the weight of a bucket that training lacked, and that of any row.

        They add up to how much better the positive class fits a text, in logs.
        """
        n = sum(self.class_rows)
        idf = F.log((n + 1.0) / (F.col("rows") + 1.0))
        totals = [x or 0.0 for x in self.counts.agg(*[F.sum(F.col(f"tf{c}") * idf) for c in (0, 1)]).first()]
        likelihood = [F.log((F.col(f"tf{c}") * idf + 1) / (totals[c] + self.num_features)) for c in (0, 1)]
        unknown = log(n + 1) * (log(totals[0] + self.num_features) - log(totals[1] + self.num_features))
        prior = log(self.class_rows[1] + 1) - log(self.class_rows[0] + 1)
        return self.counts.select("bucket", (idf * (likelihood[1] - likelihood[0])).alias("weight")), unknown, prior

    def predict(self, rows: DataFrame, key: str) -> DataFrame:
        """(key, sentiment): 1.0 or 0.0 for rows with a unique key and a text."""
        weights, unknown, prior = self.weights()
        terms = _bucket_counts(rows, key, self.num_features).join(F.broadcast(weights), "bucket", "left")  # at most num_features rows
        margins = terms.groupBy(key).agg(F.sum(F.col("tf") * F.coalesce("weight", F.lit(unknown))).alias("margin"))
        margin = F.coalesce("margin", F.lit(0.0)) + prior
        return rows.select(key).join(margins, key, "left").select(key, (margin > 0).cast("double").alias("sentiment"))


def _bucket_counts(rows: DataFrame, key: str, num_features: int) -> DataFrame:
    return hashed_term_frequencies(rows.select(key, tokenize("text").alias("tokens")), num_features, (key,))


def _versions(spark: SparkSession, base: str) -> list[str]:
    """Paths of the complete versions, oldest first."""
    fs, folder = filesystem(spark, base)
    paths = sorted(f"{base}/{s.getPath().getName()}" for s in fs.listStatus(folder)) if fs.exists(folder) else []
    return [p for p in paths if exists(spark, f"{p}/{COMPLETE}/_SUCCESS")]


def load_counted_model(spark: SparkSession, base: str) -> CountedModel | None:
    """The latest complete model of the folder ``base``."""
    versions = _versions(spark, base)
    if not versions:
        return None
    rows = spark.read.parquet(f"{versions[-1]}/{COMPLETE}").first()
    return CountedModel(versions[-1], spark.read.schema(COUNTS).parquet(f"{versions[-1]}/counts"), [rows["negative"], rows["positive"]])


def update_counted_model(rows: DataFrame, base: str) -> tuple[CountedModel, int]:
    """Add training rows (row_id, text, binary_label) to the model in ``base``, or begin one; returns it and the number of new rows.

    Rows whose row_id was counted before, or comes twice, are counted once. Of
    earlier rows only the ids are read. Updates of one folder must not run at
    the same time.
    """
    spark = rows.sparkSession
    versions, model = _versions(spark, base), load_counted_model(spark, base)
    new = rows.select("row_id", "text", "binary_label").dropDuplicates(["row_id"])
    if versions:
        new = new.join(spark.read.parquet(*[f"{v}/row_ids" for v in versions]), "row_id", "left_anti")
    new = publish(spark, new, "new_training_rows")
    path = f"{base}/{new_version_name()}"
    new.select("row_id").write.parquet(f"{path}/row_ids")

    labelled = _bucket_counts(new, "row_id", SCORING_FEATURES).join(new.select("row_id", "binary_label"), "row_id")

    def times(label: int) -> Column:
        return F.sum(F.when(F.col("binary_label") == label, F.col("tf")).otherwise(0))
    counts = labelled.groupBy("bucket").agg(F.count("*").alias("rows"), times(0).alias("tf0"), times(1).alias("tf1"))
    if model:
        counts = counts.unionAll(model.counts).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("rows", "tf0", "tf1")])
    counts.write.parquet(f"{path}/counts")

    found = new.agg(F.count_if(F.col("binary_label") == 0), F.count_if(F.col("binary_label") == 1)).first()
    before = model.class_rows if model else [0, 0]
    spark.createDataFrame([(before[0] + found[0], before[1] + found[1])], "negative bigint, positive bigint").coalesce(1).write.parquet(
        f"{path}/{COMPLETE}")
    return load_counted_model(spark, base), sum(found)
