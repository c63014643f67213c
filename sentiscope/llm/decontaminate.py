"""Finding passages of test sets in training documents.

The documents are indexed once, in shards of about a million words. Windows of
the test items are then searched in each shard, a block of them at a time, so
that any number of test sets can be looked up without reading the documents
again. Words covered by any occurrence are merged to spans that can be removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiscope.llm.phrase_index import Bits, PhraseIndex
from sentiscope.llm.tables import on_workers, slices, stored
from sentiscope.llm.words import coded_words, word_hashes

#: Words in a window.
WINDOW_WORDS = 10

#: Words from which on a shard is closed.
SHARD_WORDS = 1_000_000

#: Windows of test items, on average, that every task searches at a time (80 bytes each).
BLOCK_WINDOWS = 200_000

INDEX = ("shard string, doc_ids array<long>, n_words array<long>, vocabulary binary, counts binary, levels binary, "
         "marks binary, positions binary")
SPANS = "array<struct<start: int, end: int>>"
FOUND = f"shard string, place int, spans {SPANS}, items array<string>"


def _shard(doc_ids: list, n_words: np.ndarray, hashes: np.ndarray) -> tuple:
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    index = PhraseIndex.build(np.insert(codes + 1, np.cumsum(n_words), 0))
    return (uuid.uuid4().hex, doc_ids, n_words, vocabulary.tobytes(), np.diff(index.starts).astype("<u4").tobytes(),
            b"".join(level.words.tobytes() for level in index.levels), index.marks.words.tobytes(),
            index.positions.astype("<u4").tobytes())


def index_documents(docs: DataFrame) -> DataFrame:
    """Index rows with doc_id and text: one row per shard, stored in the shared work folder."""
    on_workers(docs.sparkSession)
    names = [c.split()[0] for c in INDEX.split(", ")]
    kinds = [pa.string(), *[pa.list_(pa.int64())] * 2, *[pa.binary()] * 5]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            row = _shard(doc_ids, np.concatenate(counts), np.concatenate(hashes))
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names=names)

        doc_ids, counts, hashes = [], [], []
        for batch in slices(batches):
            codes, distinct, begins = coded_words(batch.column("text"))
            doc_ids += batch.column("doc_id").to_pylist()
            counts.append(np.diff(begins))
            hashes.append(word_hashes(distinct)[codes])
            if sum(map(len, hashes)) >= SHARD_WORDS:
                yield closed()
                doc_ids, counts, hashes = [], [], []
        if doc_ids:
            yield closed()

    return stored(docs.select("doc_id", "text").mapInArrow(build, INDEX), "phrase-index")


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, distinct, begins = coded_words(batch.column("text"))
        hashes = word_hashes(distinct)[codes]
        rows = [(item, hashes[at:min(end, at + WINDOW_WORDS)].tobytes())
                for item, begin, end in zip(batch.column("item_id").to_pylist(), begins, begins[1:])
                for at in range(begin, max(end - WINDOW_WORDS, begin) + 1) if end > begin]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[], []], [pa.string(), pa.binary()])],
                                         names=["item_id", "window"])


class Phrases:
    """A block of distinct windows, and the items of each."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("window").combine_chunks()
        windows, items = rows["window"].to_pylist(), np.array(rows["item_id"].to_pylist(), dtype=object)
        new = [i for i, w in enumerate(windows) if not i or w != windows[i - 1]]
        self.items = np.split(items, new[1:])
        words = [np.frombuffer(windows[i], np.uint64) for i in new]
        self.lengths = np.array([len(w) for w in words])
        self.words, codes = np.unique(np.concatenate(words), return_inverse=True)
        self.codes = np.full((len(words), WINDOW_WORDS), -1)
        self.codes[np.arange(WINDOW_WORDS) >= WINDOW_WORDS - self.lengths[:, None]] = codes

    def in_vocabulary(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows whose words are all in a sorted vocabulary, as its places from 1 on; and which these are."""
        place = np.minimum(np.searchsorted(vocabulary, self.words), len(vocabulary) - 1)
        known = np.append(np.where(vocabulary[place] == self.words, place + 1, -1), 0)
        coded = known[self.codes]
        possible = np.flatnonzero((coded >= 0).all(axis=1))
        return coded[possible], possible


def _occurrences(row: dict, phrases: Phrases) -> Iterator[tuple]:
    """For each document of a shard that holds windows: its place there, the spans of words they cover, and their items."""
    vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
    if not len(vocabulary):
        return
    coded, which = phrases.in_vocabulary(vocabulary)
    if not len(which):
        return
    levels = np.frombuffer(row["levels"], np.uint64).reshape(len(vocabulary).bit_length(), -1)
    index = PhraseIndex(np.append(0, np.cumsum(np.frombuffer(row["counts"], "<u4"), dtype=np.int64)), [Bits(x) for x in levels],
                        Bits(np.frombuffer(row["marks"], np.uint64)), np.frombuffer(row["positions"], "<u4").astype(np.int64))
    first, end = index.find(coded)
    times = np.maximum(0, end - first)
    window = np.repeat(which, times)
    position = index.locate(np.arange(times.sum()) + np.repeat(first - (np.cumsum(times) - times), times))

    covered = np.zeros(index.size + 1, np.int64)
    np.add.at(covered, position, 1)
    np.add.at(covered, position + phrases.lengths[window], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(covered) > 0, prepend=False)).reshape(-1, 2)
    ends = np.cumsum(np.array(row["n_words"]) + 1)
    doc = np.searchsorted(ends, position, side="right")
    span_doc = np.searchsorted(ends, edges[:, 0], side="right")
    pairs = np.unique(np.stack([doc, window]), axis=1)
    held = np.unique(span_doc)
    spans = np.split(edges, np.searchsorted(span_doc, held[1:]))
    windows = np.split(pairs[1], np.searchsorted(pairs[0], held[1:]))
    for d, own, w in zip(held, spans, windows):
        begin = ends[d] - row["n_words"][d] - 1
        yield (row["shard"], int(d), [{"start": int(s - begin), "end": int(e - begin)} for s, e in own],
               sorted(set().union(*(phrases.items[i] for i in w)) - {None}))


def _search(index: DataFrame, windows: DataFrame) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(Phrases(windows.toArrow()))  # BLOCK_WINDOWS on average

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = [x for row in batch.to_pylist() for x in _occurrences(row, shared.value)]
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 4, [pa.string(), pa.int32(), spans, pa.list_(pa.string())])],
                names=["shard", "place", "spans", "items"])

    found = stored(index.mapInArrow(search, FOUND), "phrase-hits")
    shared.destroy()
    return found


def merged_spans(spans: list[dict]) -> list[dict]:
    """Spans in order, with those that touch or overlap joined."""
    merged: list[dict] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))
def _merged(spans: pd.Series) -> pd.Series:
    return pd.Series([merged_spans(s) for s in spans], dtype=object)


def find_passages(index: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find windows of ``WINDOW_WORDS`` words of test items in indexed documents.

    ``benchmark`` has item_id and text; an item with fewer words is one window,
    one without words none. Returns a row for each indexed row: doc_id, n_words,
    spans (word positions from 0, end excluded) covered by windows, and items
    (the distinct ids, as strings, of items with such windows, sorted; an item
    without an id covers words but isn't named). Null and empty texts have no
    words, repeated rows give repeated results, and empty tables find nothing.
    """
    on_workers(index.sparkSession)
    windows = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
                     .mapInArrow(_windows, "item_id string, window binary").distinct(), "phrase-windows")
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    block = F.pmod(F.xxhash64("window", "item_id"), F.lit(max(1, blocks)))
    docs = index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "doc"))
    docs = docs.select("shard", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"))
    hits = [_search(index, windows.where(block == i)) for i in range(blocks)]
    if not hits:
        return docs.select("doc_id", "n_words", F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"))
    found = hits[0]
    if blocks > 1:
        for more in hits[1:]:
            found = found.unionAll(more)
        found = (found.groupBy("shard", "place")
                 .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
                 .select("shard", "place", _merged("spans").alias("spans"), F.array_sort(F.array_distinct("items")).alias("items")))
    return docs.join(found, ["shard", "place"], "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
