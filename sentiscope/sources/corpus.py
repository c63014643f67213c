"""The labelled training corpus in positional form.

Rows carry a raw polarity text (``0`` negative, ``2`` neutral, ``4``
positive). A row is accepted when its polarity, stripped of surrounding white
space, is exactly one of those digits and its text is not null; other rows go
to a quarantine with the reason ``bad_label`` (checked first) or ``no_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("0", "2", "4")
POLARITY_NAMES = {0: "negative", 2: "neutral", 4: "positive"}


def _label_text():
    return F.regexp_replace(F.col("polarity"), r"(?U)^\s+|\s+$", "")


def classify_corpus(rows: DataFrame) -> DataFrame:
    lab = _label_text()
    reason = (F.when(lab.isNull() | ~lab.isin(*LABELS), F.lit("bad_label"))
              .when(F.col("text").isNull(), F.lit("no_text")))
    return rows.withColumn("reason", reason).withColumn("label", F.when(F.col("reason").isNull(), lab.cast("int")))


def load_labelled_corpus(rows: DataFrame) -> DataFrame:
    """Accepted rows: row_id, dataset, label (int), text unchanged."""
    return (classify_corpus(rows).where(F.col("reason").isNull())
            .select("row_id", "dataset", "label", "text"))


def corpus_rejects(rows: DataFrame) -> DataFrame:
    """Rejected rows with their reason, for the quarantine."""
    return (classify_corpus(rows).where(F.col("reason").isNotNull())
            .select("row_id", "dataset", "polarity", "text", "reason"))


# Positional corpus files: label in the first column, text in the sixth.
POSITIONAL_SCHEMA = "label string, ref string, posted string, query string, handle string, text string"


def read_labeled_csv(spark, path: str) -> DataFrame:
    """Header CSV with ``text`` and ``sentiment`` columns as (text, label int).

    The columns are found by name. Quoted fields may span lines, so each file
    is read by one task: store large data as many files. The label is the
    sentiment's whole number ('4.0' is 4); one that is no number becomes null
    rather than failing the read.
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
           .option("lineSep", "\n").csv(path))
    number = F.regexp_extract("sentiment", r"(?U)^\s*([+-]?[0-9]+)(?:\.[0-9]*)?\s*$", 1)
    return raw.select("text", number.try_cast("int").alias("label"))


def read_positional_csv(spark, path: str, skip_first: bool = False) -> DataFrame:
    """Positional CSV (label, ref, date, query, handle, text) with an explicit
    schema; ``skip_first`` drops a header row. Returns the raw label text and
    the text, ready for ``load_labelled_corpus``-style classification."""
    raw = (spark.read.schema(POSITIONAL_SCHEMA).option("header", str(skip_first).lower())
           .option("multiLine", "true").option("escape", '"').csv(path))
    return raw.select(F.col("label").alias("polarity"), "text")
