"""Exact deduplication against a minimal perfect hash of known digests.

The distinct digests of a history are split into parts, and each part gets a
minimal perfect hash: digests are placed level by level into bit arrays, those
that meet move on to the next level, and the rank of a digest's bit is its
slot. A slot holds the full digest and the locator of the document that won.
New digests are looked up and compared byte by byte; those that aren't known
form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiscope.llm.tables import on_workers, stored

#: Distinct digests in one part of the index, on average.
PART_DIGESTS = 50_000

#: Bits for each digest that is still without a slot, on every level.
BITS_PER_DIGEST = 2

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

INDEX = "part int, level_sizes array<int>, bits binary, digests binary, winners binary, counts binary"
GROUPS = "digest binary, keep_id long, group_size long"

#: Stands for "no doc_id" inside the index: a null would turn whole columns of ids into floats.
NO_ID = -2 ** 63


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with A-Z in lower case; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256))


def _lanes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def _positions(lanes: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where digests fall on a level: another mix of their bytes on each."""
    mixed = lanes[:, level % 4] + np.uint64(level + 1) * (lanes[:, (level + 1) % 4] | np.uint64(1))
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


def build_slots(digests: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, bits and the slot of each of the distinct digests."""
    lanes = _lanes(digests)
    left, sizes, levels = np.arange(len(digests)), [], []
    while len(left):
        size = BITS_PER_DIGEST * len(left) + 1
        at = _positions(lanes[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        left = left[~alone[at]]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return sizes, bits, find_slots(digests, sizes, bits)


def find_slots(digests: list[bytes], sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The only slot that can hold each digest, or -1."""
    lanes, slots, start = _lanes(digests), np.full(len(digests), -1), 0
    rank, left = np.cumsum(bits) - 1, np.arange(len(digests))
    for level, size in enumerate(sizes):
        at = _positions(lanes[left], level, size) + start
        slots[left[bits[at]]] = rank[at[bits[at]]]
        left, start = left[~bits[at]], start + size
    return slots


def _build_part(rows: pd.DataFrame) -> pd.DataFrame:
    sizes, bits, slots = build_slots(list(rows["digest"]))
    order = np.argsort(slots)
    return pd.DataFrame([{
        "part": rows["part"].iloc[0], "level_sizes": sizes, "bits": np.packbits(bits).tobytes(),
        "digests": b"".join(rows["digest"].iloc[order]),
        "winners": rows["keep_id"].to_numpy(np.int64)[order].tobytes(),
        "counts": rows["group_size"].to_numpy(np.int64)[order].tobytes()}])


def _look_up(known: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
    """All groups of one part: the known ones with their new members, then the unknown digests."""
    if known.empty:
        return new[["digest", "keep_id", "group_size"]]
    index = known.iloc[0]
    bits = np.unpackbits(np.frombuffer(index["bits"], np.uint8), count=int(sum(index["level_sizes"]))).astype(bool)
    winners, counts = np.frombuffer(index["winners"], np.int64).copy(), np.frombuffer(index["counts"], np.int64).copy()
    full = [index["digests"][i:i + 32] for i in range(0, len(index["digests"]), 32)]
    digests = list(new["digest"])
    slots = find_slots(digests, list(index["level_sizes"]), bits)
    member = np.array([s >= 0 and full[s] == d for s, d in zip(slots, digests)], dtype=bool)
    at = slots[member]
    winners[at] = np.maximum(winners[at], new["keep_id"].to_numpy(np.int64)[member])
    counts[at] += new["group_size"].to_numpy(np.int64)[member]
    groups = pd.DataFrame({"digest": full, "keep_id": winners, "group_size": counts})
    return pd.concat([groups, new.loc[~member, ["digest", "keep_id", "group_size"]]])


def _groups(rows: DataFrame, parts: int) -> DataFrame:
    return (rows.groupBy("digest").agg(F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keep_id"), F.count("*").alias("group_size"))
            .withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int")))


def build_index(history: DataFrame, parts: int) -> DataFrame:
    """The index of rows with doc_id and digest: one row per part."""
    on_workers(history.sparkSession)
    return _groups(history, parts).groupBy("part").applyInPandas(_build_part, INDEX)


def merge_groups(index: DataFrame, arrivals: DataFrame, parts: int) -> DataFrame:
    """Groups of equal digests over the index and new rows (doc_id, digest) together."""
    on_workers(arrivals.sparkSession)
    return (index.groupBy("part").cogroup(_groups(arrivals, parts).groupBy("part"))
            .applyInPandas(_look_up, GROUPS).withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID))))


def deduplicate(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Mark repeated texts among rows (doc_id, text): the largest doc_id of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and digest for each row of both
    tables. A null text equals an empty one. Of repeated rows with the same
    doc_id all are marked kept if that id wins. A null doc_id is in its group
    but never wins; a group of nothing else keeps none. Empty tables are
    fine; other columns are ignored.
    """
    digests = stored(history.select("doc_id", text_digest(F.col("text")).alias("digest"), F.lit(True).alias("known"))
                     .unionAll(arrivals.select("doc_id", text_digest(F.col("text")), F.lit(False))), "exact-dedup")
    parts = max(1, digests.count() // PART_DIGESTS)
    index = stored(build_index(digests.where("known"), parts), "exact-dedup")
    groups = merge_groups(index, digests.where("not known"), parts)
    return (digests.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
                    .alias("kept"), "digest"))
