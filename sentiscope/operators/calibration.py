"""Probabilities that a post is positive, from the scores of a Naive Bayes model.

Such a model is usually far too sure. Labelled rows that it wasn't trained on
show how often a score is right: isotonic regression finds the rising steps
that fit them best. Rows with the same score are merged before the fit, and
what reaches the driver are the steps.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.sinks import models
from sentiscope.sinks.versioned import publish
from sentiscope.sources.feed import is_blank


def _margin() -> Column:
    scores = vector_to_array("rawPrediction")
    return scores[1] - scores[0]


def with_margins(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Non-blank rows with ``margin``: by how much the positive class scores better, to 6 decimals."""
    scored = model.transform(rows.where(~is_blank(F.col("text"))))
    return scored.select(*rows.columns, F.round(_margin(), 6).alias("margin"))


def fit_calibration(rows: DataFrame) -> PipelineModel | None:
    """Fit on rows with a margin and positive (0 or 1); None without rows."""
    merged = rows.groupBy("margin").agg(F.avg("positive").alias("share"), F.count("*").cast("double").alias("rows"))
    if merged.isEmpty():
        return None
    steps = IsotonicRegression(featuresCol="margin", labelCol="share", weightCol="rows", predictionCol="probability").fit(merged)
    return PipelineModel(stages=[steps])


def calibrated(posts: DataFrame, model_path: str, labelled: DataFrame) -> DataFrame:
    """Add ``probability`` to the non-blank posts; null without labelled rows.

    ``labelled`` has a text and positive (0 or 1). The calibration is saved in
    the folder of the model that it belongs to, and read back from there.
    """
    spark = posts.sparkSession
    model = PipelineModel.load(model_path)
    scored = with_margins(posts, model)
    fitted = fit_calibration(with_margins(labelled, model))
    if fitted is None:
        return scored.withColumn("probability", F.lit(None).cast("double")).drop("margin")
    saved = models.save_version(spark, fitted, f"{model_path}/calibration")
    return PipelineModel.load(saved).transform(scored).drop("margin")


def sentiment_drivers(tokens: DataFrame, model: PipelineModel, most: int = 10) -> DataFrame:
    """The terms that push each analysis's posts most towards positive and towards negative.

    ``tokens`` has analysis_id and tokens. A term's weight is the margin of a
    text with this term alone over that of an empty one; its pull is the weight
    times its occurrences.
    """
    spark = tokens.sparkSession
    without_tokenizer = PipelineModel(stages=model.stages[1:])

    def margins(rows: DataFrame) -> DataFrame:
        return without_tokenizer.transform(rows).withColumn("margin", _margin())
    empty = margins(spark.range(1).select(F.array().cast("array<string>").alias("tokens"))).first()["margin"]
    counts = (tokens.select("analysis_id", F.explode("tokens").alias("term")).groupBy("analysis_id", "term")
              .agg(F.count("*").alias("occurrences")))
    counts = publish(spark, counts, "drivers/counts")
    weights = margins(counts.select("term").distinct().withColumn("tokens", F.array("term"))).select(
        "term", (F.col("margin") - empty).alias("weight"))
    pulls = publish(spark, counts.join(weights, "term").select("*", F.round(F.col("occurrences") * F.col("weight"), 6).alias("pull")),
                    "drivers/pulls")
    found = None
    for direction, sign in (("positive", 1), ("negative", -1)):
        strongest = F.row_number().over(Window.partitionBy("analysis_id").orderBy(F.desc(F.col("pull") * sign), "term"))
        rows = pulls.where(F.col("pull") * sign > 0).withColumn("rank", strongest).where(F.col("rank") <= most)
        rows = rows.select("analysis_id", F.lit(direction).alias("direction"), "rank", "term", "occurrences", "pull")
        found = rows if found is None else found.unionAll(rows)
    return found
