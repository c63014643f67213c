"""Multinomial Naive Bayes sentiment models.

A model is one Spark ML ``PipelineModel``: the tokenizer (as a SQL stage),
term counts (hashed or over an exact vocabulary), the training IDF, and the
classifier. Saving it keeps the training IDF with the classifier, so a score
never depends on which other posts are scored with it; scoring is a map-only
transform with the model shipped to the executors once.

With N training rows, V features and K classes (smoothing 1):

    idf(b)     = ln((N + 1) / (df(b) + 1))
    w(c, b)    = sum of tf * idf over training rows of class c
    prior(c)   = ln((N_c + 1) / (N + K))
    theta(c,b) = ln((w(c, b) + 1) / (W_c + V)),  W_c = sum_b w(c, b)
    predict    = argmax_c prior(c) + sum_b tf * idf * theta(c, b)

``model_parameters`` computes the same table with DataFrame aggregations, so
the parameters can be inspected (and checked) without collecting the model.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, HashingTF, IDF, IDFModel, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.functions.text import tokens_sql
from sentiscope.operators.features import SCORING_FEATURES, sparse_entries
from sentiscope.sources.feed import is_blank
from pyspark import StorageLevel

TF_ONLY_FEATURES = 150_000
VOCAB_LIMIT = 262_144


def tokenizer_stage(text_col: str = "text", out_col: str = "tokens") -> SQLTransformer:
    """The post tokenizer as a pipeline stage (saved with the model)."""
    return SQLTransformer(statement=f"SELECT *, {tokens_sql(f'`{text_col}`')} AS `{out_col}` FROM __THIS__")


def naive_bayes_pipeline(label_col: str, num_features: int = SCORING_FEATURES, use_idf: bool = True,
                         vocabulary: list[str] | None = None, smoothing: float = 1.0,
                         min_doc_freq: int = 0) -> Pipeline:
    """Tokenizer, term counts, optional IDF and a multinomial classifier."""
    if vocabulary is not None:
        counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="tokens", outputCol="tf")
    else:
        counts = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features)
    stages = [tokenizer_stage(), counts]
    features = "tf"
    if use_idf:
        stages.append(IDF(inputCol="tf", outputCol="tfidf", minDocFreq=min_doc_freq))
        features = "tfidf"
    stages.append(NaiveBayes(featuresCol=features, labelCol=label_col, smoothing=smoothing, modelType="multinomial"))
    return Pipeline(stages=stages)


def training_rows(binary: DataFrame) -> DataFrame:
    """Binary-labelled training rows with a non-blank text."""
    return binary.where((F.col("dataset") == "train") & ~is_blank(F.col("text")))


def fit_naive_bayes(train: DataFrame, label_col: str = "binary_label", partitions: int | None = None,
                    **kwargs) -> PipelineModel:
    """Fit the pipeline; the saved model starts with the tokenizer stage.

    Fitting passes over the rows more than once (IDF, then the classifier),
    so the rows are tokenized once into a persisted frame for the duration
    of the fit and released afterwards. ``partitions`` spreads them over so
    many tasks (default: as the input is); each task keeps dense buffers per
    class as wide as the feature space, about 24 MB for 1.5 million buckets.
    """
    stages = naive_bayes_pipeline(label_col, **kwargs).getStages()
    tokenizer, rest = stages[0], Pipeline(stages=stages[1:])
    rows = tokenizer.transform(train.withColumn(label_col, F.col(label_col).cast("double")))
    rows = rows.select("tokens", label_col)
    prepared = (rows.repartition(partitions) if partitions else rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = rest.fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel(stages=[tokenizer, *fitted.stages])


def persist_model(model: PipelineModel, path: str) -> str:
    """Save a fitted model (with its training IDF) to a new path and return it.

    A model is never written over an existing one: each fit gets its own
    path, and readers load the path they are given, so a model in use is
    never replaced under them.
    """
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def predict_sentiment(posts: DataFrame, model: PipelineModel, keep: list[str] | None = None,
                      idf: str = "model") -> DataFrame:
    """Add ``tokens`` and ``sentiment`` (the predicted class) to non-blank posts.

    ``idf="model"`` weights terms with the training IDF saved in the model, so
    a score never depends on other posts. ``idf="batch"`` refits the IDF on
    the posts being scored (as scorers that refit per batch do); the
    tokenizer, term counts and classifier of the model are kept.
    """
    keep = keep or [c for c in posts.columns]
    rows = posts.where(~is_blank(F.col("text")))
    if idf == "batch" and len(model.stages) == 4 and isinstance(model.stages[2], IDFModel):
        tokenizer, counts, _, classifier = model.stages
        tf = PipelineModel(stages=[tokenizer, counts]).transform(rows)
        refit = IDF(inputCol=model.stages[2].getInputCol(), outputCol=model.stages[2].getOutputCol()).fit(tf)
        scored = PipelineModel(stages=[refit, classifier]).transform(tf)
    elif idf == "model":
        scored = model.transform(rows)
    else:
        raise ValueError(f"idf must be 'model' or 'batch' for a TF-IDF model, got {idf!r}")
    return scored.select(*keep, "tokens", F.col("prediction").alias("sentiment"))


def model_parameters(train: DataFrame, label_col: str, classes: list[int], num_features: int = SCORING_FEATURES,
                     use_idf: bool = True) -> DataFrame:
    """(label, bucket, idf, log_likelihood, log_prior) for every class and
    every bucket present in training, by DataFrame aggregation.

    Only per-class scalars (row counts and weight totals, K values each) are
    brought to the driver; per-bucket work stays distributed.
    """
    tok = tokenizer_stage().transform(train.select(F.col(label_col).cast("int").alias("label"), "text"))
    vec = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features).transform(tok)
    docs = vec.select("label", sparse_entries("tf").alias("e"))
    class_rows = {r["label"]: r["n"] for r in docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_docs = sum(class_rows.values())
    entries = (docs.select("label", F.explode(F.arrays_zip("e.indices", "e.values")).alias("z"))
               .select("label", F.col("z.indices").alias("bucket"), F.col("z.values").alias("tf")))
    per_bucket = (entries.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("df_c"), F.sum("tf").alias("tf_c"))
                  .groupBy("bucket").agg(F.sum("df_c").alias("df"),
                                         F.map_from_entries(F.collect_list(F.struct("label", "tf_c"))).alias("tf_by_class")))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + F.lit(1.0))) if use_idf else F.lit(1.0)
    weights = (per_bucket.select("bucket", idf.alias("idf"), "tf_by_class",
                                 F.explode(F.array(*[F.lit(c) for c in classes])).alias("label"))
               .withColumn("w", F.coalesce(F.col("tf_by_class")[F.col("label")], F.lit(0.0)) * F.col("idf")))
    totals = {r["label"]: r["W"] for r in weights.groupBy("label").agg(F.sum("w").alias("W")).collect()}
    k = len(classes)
    total_col = F.create_map(*[x for c in classes for x in (F.lit(c), F.lit(float(totals.get(c, 0.0))))])
    prior_col = F.create_map(*[x for c in classes for x in
                               (F.lit(c), F.lit(_log((class_rows.get(c, 0) + 1) / (n_docs + k))))])
    return weights.select(
        F.col("label").cast("int"), F.col("bucket").cast("int"), "idf",
        F.log((F.col("w") + 1.0) / (total_col[F.col("label")] + F.lit(float(num_features)))).alias("log_likelihood"),
        prior_col[F.col("label")].alias("log_prior"))


def _log(x: float) -> float:
    return math.log(x)


def binary_outcomes(scored: DataFrame, positive_label: int = 4) -> DataFrame:
    """Tag each prediction TP / TN / FP / FN / other. A positive prediction is
    1.0; ``positive_label`` is the true label that counts as positive and 2
    (neutral) is 'other'."""
    lab, pred = F.col("label"), F.col("sentiment")
    negative_label = 0
    return scored.withColumn("outcome",
                             F.when(lab == 2, F.lit("other"))
                             .when((lab == positive_label) & (pred == 1.0), F.lit("TP"))
                             .when((lab == negative_label) & (pred == 0.0), F.lit("TN"))
                             .when((lab == negative_label) & (pred == 1.0), F.lit("FP"))
                             .when((lab == positive_label) & (pred == 0.0), F.lit("FN")))


def confusion_counts(scored: DataFrame, positive_label: int = 4) -> DataFrame:
    """Rows per outcome that occurs."""
    return (binary_outcomes(scored, positive_label).where(F.col("outcome").isNotNull())
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")))


def binary_metrics(scored: DataFrame, positive_label: int = 4) -> DataFrame:
    """One row: tp, tn, fp, fn, other and accuracy, precision, recall, f1 in
    percent, from a single aggregation. Ratios with a zero denominator are null."""
    o = F.col("outcome")
    counts = binary_outcomes(scored, positive_label).agg(
        *[F.count_if(o == name).alias(name.lower()) for name in ("TP", "TN", "FP", "FN")],
        F.count_if(o == "other").alias("other"))
    c = F.col

    def ratio(num, den):
        return F.try_divide((num * 100).cast("double"), den.cast("double"))

    with_ratios = counts.select(
        "tp", "tn", "fp", "fn", "other",
        ratio(c("tp") + c("tn"), c("tp") + c("tn") + c("fp") + c("fn")).alias("accuracy"),
        ratio(c("tp"), c("tp") + c("fp")).alias("precision"),
        ratio(c("tp"), c("tp") + c("fn")).alias("recall"))
    return with_ratios.withColumn(
        "f1", F.try_divide(2 * c("precision") * c("recall"), c("precision") + c("recall")))


def top_vocabulary(tokens: DataFrame, limit: int = VOCAB_LIMIT) -> list[str]:
    """The ``limit`` most frequent terms (ties by term), as a list.

    The list is bounded by ``limit`` by construction; Spark ranks the terms
    with a distributed top-k before anything reaches the driver.
    """
    counts = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return [r["term"] for r in counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(limit).collect()]


def score_agreement(bank: DataFrame, model: PipelineModel) -> DataFrame:
    """Per analysis, how the current scores in the log compare with what
    ``model`` predicts now, over non-blank posts that have a score.

    The bank rows are scored directly (one pass), so each post's logged and
    predicted classes sit in the same row."""
    scored = predict_sentiment(bank.where(F.col("sentiment") >= 0)
                               .select("analysis_id", "post_id", "text", F.col("sentiment").alias("logged")),
                               model)
    logged, now = F.col("logged"), F.col("sentiment")
    return (scored.groupBy("analysis_id")
            .agg(F.count(F.lit(1)).alias("scored"), F.count_if(logged == now).alias("agree"),
                 F.count_if((logged == 0.0) & (now == 1.0)).alias("now_positive"),
                 F.count_if((logged == 1.0) & (now == 0.0)).alias("now_negative"))
            .withColumn("agreement_pct", F.try_divide(F.col("agree") * 100.0, F.col("scored"))))
