"""Opinion word lists and pretrained word vectors.

Lexicon lines are kept exactly as read (comments, blanks, capitals, trailing
spaces and CR included); only exact equality later makes a lexicon word match
a token or a vector word.

Word vectors come as text lines: line 1 is ``<count> <dims>``; every other
line is a word, a space and ``dims`` space-separated decimals. A line is
accepted when, after removing trailing white space, it splits at single
spaces into the word and exactly ``dims`` decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def read_lexicon(lines: DataFrame) -> DataFrame:
    """(polarity, line_no, word) with the word exactly as the line."""
    return lines.select(F.col("list_name").alias("polarity"), "line_no", F.col("line").alias("word"))


def read_lexicon_files(spark, positive_path: str, negative_path: str) -> DataFrame:
    """Two word-list files (one word per line) as (word, polarity), lines
    kept exactly as read."""
    pos = spark.read.text(positive_path).select(F.col("value").alias("word"), F.lit("positive").alias("polarity"))
    neg = spark.read.text(negative_path).select(F.col("value").alias("word"), F.lit("negative").alias("polarity"))
    return pos.unionByName(neg)


def vector_dims(lines: DataFrame) -> int:
    """The dimension count from the header line (a single scalar)."""
    header = lines.where(F.col("line_no") == 1).select("line").first()
    if header is None:
        raise ValueError("vector lines have no header line")
    return int(header["line"].split()[1])


def _parsed(lines: DataFrame, dims: int) -> DataFrame:
    body = lines.where(F.col("line_no") != 1)
    pieces = F.split(F.regexp_replace(F.col("line"), r"(?U)\s+$", ""), " ", -1)
    values = F.slice(pieces, 2, F.size(pieces))
    ok = (F.size(pieces) == dims + 1) & F.forall(values, lambda v: v.rlike(DECIMAL))
    return body.select("line_no", pieces[0].alias("word"), values.alias("values"), ok.alias("ok"))


def read_word_vectors(lines: DataFrame, dims: int | None = None) -> DataFrame:
    """(word, vector array<float>, line_no); the first line of a word wins."""
    dims = dims if dims is not None else vector_dims(lines)
    ok = _parsed(lines, dims).where("ok")
    first = F.min_by(F.struct("line_no", "values"), F.col("line_no"))
    return (ok.groupBy("word").agg(first.alias("f"))
              .select("word", F.transform("f.values", lambda v: v.cast("float")).alias("vector"),
                      F.col("f.line_no").alias("line_no")))


def vector_rejects(lines: DataFrame, dims: int | None = None) -> DataFrame:
    """Malformed vector lines with their line_no."""
    dims = dims if dims is not None else vector_dims(lines)
    return _parsed(lines, dims).where(~F.col("ok")).select("line_no", F.lit("malformed").alias("reason"))
