"""Versioned tables on plain file storage.

A table is a folder of immutable versions ``<base>/v-<stamp>``. A version is
written completely by one Spark job; Spark's commit protocol writes
``_SUCCESS`` only after every task committed, so readers pick the greatest
version that has it. Publishing a new version therefore replaces the table
atomically for readers, and nothing is ever rewritten in place (a failed or
retried write leaves at most an incomplete version that readers skip).
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from sentiscope.session import work_dir


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for ``path``: listing and existence checks
    that work on any storage Spark itself reads and writes."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_base(spark: SparkSession, name: str) -> str:
    return os.path.join(work_dir(spark), "tables", name)


def new_version_name() -> str:
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, base: str) -> list[str]:
    """Names of the complete versions of a table, oldest first."""
    fs, p = filesystem(spark, base)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v-"):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def publish(spark: SparkSession, df: DataFrame, name: str, base: str | None = None) -> DataFrame:
    """Write ``df`` as the new current version of a table and return it as read back."""
    base = base or table_base(spark, name)
    path = f"{base}/{new_version_name()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The current version of a table, or None when it has none yet."""
    versions = complete_versions(spark, base)
    if not versions:
        return None
    return spark.read.parquet(f"{base}/{versions[-1]}")
