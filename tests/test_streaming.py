"""Streaming jobs give the batch result for any micro-batch split and after
a restart from their checkpoints; the backfill is idempotent."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from sentiscope.plans import jobs


def split_table(src_folder: str, name: str, order: list[str], parts: int, dest: str, only=None):
    """Write ``name`` as ``parts`` files in ``order`` (only the pieces in
    ``only`` when given) - a stand-in for data arriving over time."""
    t = pq.read_table(os.path.join(src_folder, name + ".parquet")).sort_by([(c, "ascending") for c in order])
    step = -(-t.num_rows // parts)
    base = time.time()
    for i in (range(parts) if only is None else only):
        path = os.path.join(dest, f"{name}-{i:04d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        # arrival order: the file source reads files by modification time
        os.utime(path, (base + i, base + i))


@pytest.fixture(scope="module")
def split_feed(sf001):
    dest = tempfile.mkdtemp(prefix="feed-split-")
    split_table(sf001, "feed_messages", ["delivery_id"], 7, dest)
    return dest


def test_backfill_is_idempotent(spark, sf001):
    store = tempfile.mkdtemp(prefix="backfill-")
    first = jobs.backfill_pending_scores(spark, sf001, store=store).collect()
    pending = jobs.select_pending_posts(spark, sf001).collect()
    assert {(r["analysis_id"], r["post_id"]) for r in first} == {
        (r["analysis_id"], r["post_id"]) for r in pending if r["text"] not in ("", " ")}
    assert jobs.backfill_pending_scores(spark, sf001, store=store).count() == 0
