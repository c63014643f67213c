"""Helpers shared by the operators: reading, storing and running sums."""

from __future__ import annotations

import math
import os

import sentiscope
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentiscope.session import scratch_path

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared work folder and read back.

    This cuts the lineage: later steps and retries after a lost executor read
    the files instead of computing the rows again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def on_workers(spark: SparkSession) -> None:
    """Let Python workers that share this machine's files import this package.

    On a cluster the package is installed or sent with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(sentiscope.__file__)))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, paths)])


def slices(batches, rows: int = 1_000):
    """Arrow batches in pieces of so many rows, to bound what a worker holds at a time."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def unit_hash(*columns) -> Column:
    """A number from 0 up to 1 that looks random but only depends on the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0 ** -53)


def running_sums(df: DataFrame, group: str, value: str, order: list[str], rows: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that come earlier.

    The first column of ``order`` must spread evenly over 0 to 1. Each group
    is cut into ranges of that column, so that no task orders a whole group;
    ``rows`` is the number of rows of ``df``, and with its square root as the
    number of ranges, there are about as many ranges to sum up as rows in one.
    ``group`` must not be null.
    """
    chunks = max(1, math.isqrt(rows))
    df = df.withColumn("chunk", F.floor(F.col(order[0]) * chunks))
    totals = df.groupBy(group, "chunk").agg(F.sum(value).alias("chunk_sum"))
    earlier = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "chunk", F.coalesce(F.sum("chunk_sum").over(earlier), F.lit(0)).alias("chunk_start"))
    inside = Window.partitionBy(group, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(totals, [group, "chunk"])
            .withColumn("before", F.col("before") + F.col("chunk_start"))
            .drop("chunk", "chunk_start"))
