"""Jobs over the labelled corpus: class names, binary labels, audits, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.functions.text import tokenize
from sentiscope.sources.corpus import POLARITY_NAMES
from sentiscope.sources.feed import is_blank


def polarity_name(label):
    expr = None
    for value, name in POLARITY_NAMES.items():
        expr = (F.when(label == value, F.lit(name)) if expr is None else expr.when(label == value, F.lit(name)))
    return expr


def split_by_polarity(corpus: DataFrame) -> DataFrame:
    """Name the polarity of each accepted row."""
    return corpus.select("row_id", "dataset", polarity_name(F.col("label")).alias("polarity"), "text")


def binarize_labels(corpus: DataFrame) -> DataFrame:
    """Positive (4) to 1 and negative (0) to 0; neutral rows are dropped."""
    return (corpus.where(F.col("label").isin(0, 4))
            .select("row_id", "dataset", (F.col("label") == 4).cast("int").alias("binary_label"), "text"))


def dataset_sizes(rows: DataFrame, corpus: DataFrame) -> DataFrame:
    """Rows per dataset: all, accepted, and accepted per class."""
    raw = rows.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    lab = F.col("label")
    acc = corpus.groupBy("dataset").agg(F.count(F.lit(1)).alias("accepted"), F.count_if(lab == 0).alias("negative"),
                                        F.count_if(lab == 2).alias("neutral"), F.count_if(lab == 4).alias("positive"))
    return (raw.join(acc, raw.dataset.eqNullSafe(acc.dataset), "left").drop(acc.dataset)
            .select("dataset", F.col("rows").cast("bigint"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("accepted", "negative", "neutral", "positive")]))


def label_conflicts(corpus: DataFrame) -> DataFrame:
    """Texts (compared exactly) that carry two or more distinct labels."""
    return (corpus.groupBy("text")
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("label")).alias("labels"),
                 F.count_if(F.col("dataset") == "train").alias("train_rows"),
                 F.count_if(F.col("dataset") == "test").alias("test_rows"))
            .where(F.size("labels") >= 2)
            .select("text", F.col("rows").cast("bigint"), "labels", F.col("train_rows").cast("bigint"),
                    F.col("test_rows").cast("bigint")))


def index_labels(corpus: DataFrame) -> DataFrame:
    """Training classes (as text) indexed by frequency, most frequent first,
    ties by label ascending. The class table has at most three rows."""
    counts = (corpus.where(F.col("dataset") == "train")
              .groupBy(F.col("label").cast("string").alias("label")).agg(F.count(F.lit(1)).alias("rows")))
    w = Window.orderBy(F.col("rows").desc(), F.col("label").asc())
    return counts.select("label", F.col("rows").cast("bigint"), (F.row_number().over(w) - 1).cast("int").alias("label_index"))


def top_terms_by_polarity(binary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of positive and of negative training rows.

    Occurrences and documents per (label, term) come from one aggregation
    over (label, term, row) partials; the top-k per label is a ranked window
    that Spark limits per partition before its shuffle.
    """
    docs = (binary.where((F.col("dataset") == "train") & ~is_blank(F.col("text")))
            .select("row_id", "binary_label", F.explode(tokenize("text")).alias("term")))
    per_doc = docs.groupBy("binary_label", "term", "row_id").agg(F.count(F.lit(1)).alias("n"))
    per_term = per_doc.groupBy("binary_label", "term").agg(F.sum("n").alias("occurrences"),
                                                         F.count(F.lit(1)).alias("documents"))
    w = Window.partitionBy("binary_label").orderBy(F.col("occurrences").desc(), F.col("documents").desc(),
                                                   F.col("term").asc())
    return (per_term.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("binary_label", F.col("rank").cast("int"), "term", F.col("occurrences").cast("bigint"),
                    F.col("documents").cast("bigint")))


def corpus_lines(corpus: DataFrame) -> DataFrame:
    """One line of space-joined tokens per non-blank row, with its class name."""
    return (corpus.where(~is_blank(F.col("text")))
            .select("row_id", "dataset", polarity_name(F.col("label")).alias("polarity"),
                    F.array_join(tokenize("text"), " ").alias("line")))


def export_by_class(lines: DataFrame, path: str) -> None:
    """Write the lines as text files, one folder per dataset and polarity,
    into a new folder (an existing one is never replaced). Every task writes
    its own files into the folders it holds rows for, so no class is funnelled
    through one task."""
    (lines.sortWithinPartitions("dataset", "polarity", "row_id")
     .select("dataset", "polarity", "line")
     .write.partitionBy("dataset", "polarity").text(path))
