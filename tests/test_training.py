"""Training from CSV files and choosing a model's settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentiscope.operators import naive_bayes as nb
from sentiscope.operators.tuning import cross_validate, with_folds
from sentiscope.plans import jobs
from sentiscope.sinks import models
from sentiscope.sources.corpus import read_labeled_csv
from tests.compare import assert_same_rows


def test_csv_values_survive(spark, tmp_path):
    # made up: values with everything that CSV treats in a special way
    (tmp_path / "a.csv").write_bytes(
        'text,ref,sentiment\n" a, ""b"" \\"" \r\nc\rd\\",x,"4.0"\nplain,x, 0 \nx,x,positive\nx,x,"""0"""\nx,x,\n'.encode())
    rows = [(r.text, r.label) for r in read_labeled_csv(spark, str(tmp_path)).collect()]
    assert rows == [(' a, "b" \\" \r\nc\rd\\', 4), ("plain", 0), ("x", None), ("x", None), ("x", None)]


def test_csv_training_equals_training_from_the_table(spark, sf001, tmp_path):
    corpus = jobs.corpus(spark, sf001)
    for name in ("train", "test"):
        (corpus.where(F.col("dataset") == name).select(F.col("label").alias("sentiment"), "text").write
         .options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
         .csv(str(tmp_path / name)))
    base = str(tmp_path / "model")
    got = jobs.train_evaluate_from_csv(spark, str(tmp_path / "train"), str(tmp_path / "test"), base).first()
    assert got.train_rows == jobs.binary_training(spark, sf001).count()
    assert_same_rows([got[1:]], jobs.evaluate_naive_bayes(spark, sf001).collect())
    assert models.current_version(spark, base)


def test_cross_validation_counts_like_fitted_models(spark, sf001):
    rows = jobs.binary_training(spark, sf001)
    compared = {(r.smoothing, r.min_doc_freq): r for r in
                cross_validate(rows, smoothing=(0.1, 10.0), min_doc_freq=(0, 5), num_features=5_000).collect()}
    folded = with_folds(rows).persist()
    for s, m in ((0.1, 5), (10.0, 0)):
        correct = 0
        for fold in range(5):
            model = nb.fit_naive_bayes(folded.where(F.col("fold") != fold), num_features=5_000, smoothing=s, min_doc_freq=m)
            correct += nb.predict_sentiment(folded.where(F.col("fold") == fold), model).where("sentiment = binary_label").count()
        assert abs(compared[s, m].correct - correct) <= 1  # near-ties may fall either way
    best = min(compared.values(), key=lambda r: (-r.correct, r.smoothing, r.min_doc_freq))
    assert [r for r in compared.values() if r.chosen] == [best]
    assert best.rows == rows.count() and best.accuracy == 100 * best.correct / best.rows
