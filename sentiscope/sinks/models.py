"""A registry of saved models keyed by the data they were trained on.

A model is a deterministic function of its training table and settings, so
jobs that only need to score load the registered model for the current
version of that table instead of fitting it again. A table version is
fingerprinted by the length and modification time of its files. A model
counts as registered once its completion marker is written after the save,
so a save interrupted half-way is never loaded.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from sentiscope.session import work_dir
from sentiscope.sinks.versioned import filesystem, new_version_name

MARKER = "_registered"


def fingerprint(spark: SparkSession, paths: list[str], settings: str = "") -> str:
    """A short digest of the files under ``paths`` (name, length, mtime) and
    of ``settings``."""
    h = hashlib.sha256(settings.encode())
    for path in sorted(paths):
        fs, p = filesystem(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:24]


def registry_base(spark: SparkSession, name: str, key: str) -> str:
    return os.path.join(work_dir(spark), "models", name, key)


def save_version(spark: SparkSession, model: PipelineModel, base: str) -> str:
    """Save ``model`` as the new current version of the folder ``base`` and mark it complete.

    It takes the place of the version before, whose files stay for jobs that still use it.
    """
    path = f"{base}/{new_version_name()}"
    model.write().save(path)
    spark.createDataFrame([("complete",)], "value string").coalesce(1).write.text(f"{path}/{MARKER}")
    return path


def register(spark: SparkSession, model: PipelineModel, name: str, key: str) -> str:
    """Save ``model`` as the current version under (name, key)."""
    return save_version(spark, model, registry_base(spark, name, key))


def registered(spark: SparkSession, name: str, key: str) -> str | None:
    """Path of the latest complete model registered under (name, key)."""
    return current_version(spark, registry_base(spark, name, key))


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the latest complete model of the folder ``base``."""
    fs, p = filesystem(spark, base)
    if not fs.exists(p):
        return None
    done = sorted(st.getPath().getName() for st in fs.listStatus(p)
                  if fs.exists(st.getPath().suffix(f"/{MARKER}/_SUCCESS")))
    return f"{base}/{done[-1]}" if done else None
