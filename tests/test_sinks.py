"""Versioned tables, per-batch folders and the model registry."""

from __future__ import annotations

import time

from sentiscope.operators import naive_bayes as nb
from sentiscope.sinks import models, versioned


def test_versioned_table_reads_latest_complete_version(spark, tmp_path):
    base = str(tmp_path / "table")
    assert versioned.read_current(spark, base) is None
    versioned.publish(spark, spark.createDataFrame([(1,)], "x int"), "t", base=base)
    versioned.publish(spark, spark.createDataFrame([(2,)], "x int"), "t", base=base)
    (tmp_path / "table" / "v-99999999999999999999-unfinished").mkdir()  # a write that never completed
    assert [r["x"] for r in versioned.read_current(spark, base).collect()] == [2]


def test_model_registry_follows_the_training_data(spark, tmp_path):
    data = tmp_path / "corpus"
    train = spark.createDataFrame([(1, "train", 0, "bad"), (2, "train", 1, "good")] * 2,
                                  "row_id int, dataset string, binary_label int, text string")
    train.write.parquet(str(data / "v1"))
    key = models.fingerprint(spark, [str(data)], "s")
    assert models.registered(spark, "probe", key) is None
    path = models.register(spark, nb.fit_naive_bayes(train), "probe", key)
    assert models.registered(spark, "probe", key) == path
    assert models.fingerprint(spark, [str(data)], "s") == key
    assert models.fingerprint(spark, [str(data)], "other settings") != key
    time.sleep(0.01)
    train.write.parquet(str(data / "v2"))
    assert models.fingerprint(spark, [str(data)], "s") != key


def test_work_folder_comes_from_the_session(spark):
    from sentiscope.session import scratch_path, work_dir
    configured = spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark) == configured.rstrip("/")
    a, b = scratch_path(spark, "exports/x"), scratch_path(spark, "exports/x")
    assert a != b and a.startswith(configured.rstrip("/") + "/exports/x/")
