"""Joining documents by the Jaccard similarity of their word shingles.

Two sets can only be similar if they share tokens among the first few in a
common order (the prefix), and if the prefixes are made longer by some tokens,
that many more must be shared. Frequent shingles come last in the order. A
document whose prefix still reaches them would meet many candidates: the more
it is estimated to meet, the longer its prefix, and the more shared tokens are
asked for before its candidates are verified on the whole sets.

Links are found in two steps. First each document is compared with one central
document of every list of documents that share a token, which already connects
groups of near copies. Then only documents of different components are paired.
Documents with equal sets are one from the start. No pairs are made of
documents that are already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiscope.llm.components import components
from sentiscope.llm.tables import on_workers, slices, stored

#: Words in a shingle.
SHINGLE_WORDS = 5

#: Sets are similar when shared tokens are at least 3 of every 4 in the union.
SHARED, OF = 3, 4

#: A shingle estimated to be in this many documents is frequent.
FREQUENT = 50

#: Most frequent shingles that every task knows (12 bytes each).
KNOWN_FREQUENT = 1_000_000

#: Most tokens by which a prefix is lengthened.
MOST_EXTRA = 4

#: Documents in a part of a frequent token's list; each part has a centre of its own.
LIST_ROWS = 5_000

#: Bits of the parity signatures, in longs: short ones for pairs with a central document, long ones for candidates.
#: Other pairs that meet in a list use one bit for each token, but at least LIST_LONGS: fewer can't tell many variants
#: of one short text apart.
SHORT_LONGS, LIST_LONGS, SIGNATURE_LONGS = 4, 8, 64

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z in lower case.

    A text with fewer words than a shingle has one for all its words; null and
    blank texts have none.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words = split.flatten().dictionary_encode()
    # Bytes have only A-Z to lower.
    known = np.array([w.encode().lower().decode() for w in words.dictionary.to_pylist()], dtype=object)
    indices = words.indices.to_numpy()
    real = (known != "")[indices] if len(known) else np.zeros(0, bool)
    values = pd.util.hash_array(known, categorize=False)[indices[real]] if len(known) else np.zeros(0, np.uint64)
    offsets = split.offsets.to_numpy()
    bounds = np.append(0, np.cumsum(real))[offsets - offsets[0]]
    rolled = np.zeros(len(values), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled[:len(values) - k] = rolled[:len(values) - k] * _STEP + values[k:]
    sets = []
    for begin, end in zip(bounds, bounds[1:]):
        if end - begin >= SHINGLE_WORDS:
            own = rolled[begin:end - SHINGLE_WORDS + 1]
        else:
            own = np.zeros(int(end > begin), np.uint64)
            for i in range(begin, end):
                own = own * _STEP + values[i] + np.uint64(1)
        own = (own ^ (own >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        sets.append(np.unique(own ^ (own >> np.uint64(29))))
    return sets


def _count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4_000):
        sets = shingle_sets(batch.column("text"))
        tokens, times = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
        often = times > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(tokens[often].view(np.int64)), pa.array((times[often] * (times[often] - 1) // 2).astype(np.int64)),
             pa.array(np.arange(int(often.sum())) == 0)], names=["token", "pairs", "batch"])


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles, sorted, and the number of documents each is estimated to be in.

    Every batch of documents reports the shingles that it has more than once.
    A shingle in D documents, spread over N batches, meets itself in about
    D * D / 2N pairs, so those in few documents are never sent. The estimate
    only decides the order of tokens; no result depends on it.
    """
    counted = stored(docs.select("text").mapInArrow(_count_repeated, "token long, pairs long, batch boolean")
                     .groupBy("token").agg(F.sum("pairs").alias("pairs"), F.count_if("batch").alias("batches")), "ngram-join")
    batches = counted.agg(F.sum("batches")).first()[0] or 1
    rows = (counted.where(2 * batches * F.col("pairs") >= FREQUENT ** 2)
            .orderBy(F.desc("pairs"), "token").limit(KNOWN_FREQUENT).select("token", "pairs").toArrow())
    tokens = rows["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], np.sqrt(2.0 * batches * rows["pairs"].to_numpy())[order].astype(np.float32)


def prefix(tokens: np.ndarray, frequent: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The tokens of a set that come first in the common order, the documents each is
    estimated to be in (0 for rare ones), and how many of them a similar set must share."""
    length = len(tokens) - -(-SHARED * len(tokens) // OF) + 1
    at = np.minimum(np.searchsorted(frequent, tokens), max(0, len(frequent) - 1))
    common = frequent[at] == tokens if len(frequent) else np.zeros(len(tokens), bool)
    rare = tokens[~common]
    if len(rare) >= length:
        return rare[:length], np.zeros(length, np.float32), 1
    often = documents[at[common]]
    order = np.argsort(often, kind="stable")
    cost = float(often[order][:length - len(rare)].sum())
    extra = min(MOST_EXTRA, int(np.log10(max(1.0, cost / FREQUENT))), len(tokens) - length)
    first = np.concatenate([rare, tokens[common][order]])[:length + extra]
    return first, np.append(np.zeros(len(rare), np.float32), often[order])[:len(first)], 1 + extra


PREFIXES = ("doc_id long, n_shingles long, set_key binary, need int, own_share float, signature binary, "
            "short array<long>, sized array<long>, half array<long>, tokens array<long>, parts array<int>")


def _described(docs: DataFrame) -> DataFrame:
    """Size, key of the whole set, prefix and signature of each document.

    A signature tells for each of its bits whether an odd number of tokens
    fall on it: two sets differ in at least as many tokens as their signatures
    in bits. Folded, a long signature gives a shorter one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))
    bits = 64 * SIGNATURE_LONGS

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, documents = shared.value
        for batch in slices(batches):
            rows = []
            for tokens in shingle_sets(batch.column("text")):
                first, often, need = prefix(tokens, frequent, documents) if len(tokens) else (tokens, tokens, 1)
                odd = np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
                signature = np.packbits(odd.astype(bool)).view(np.int64)
                longs = min(SIGNATURE_LONGS, max(LIST_LONGS, 1 << (len(tokens) // 64).bit_length()))
                folded = [np.bitwise_xor.reduce(signature.reshape(-1, k)) for k in (SHORT_LONGS, longs, longs // 2)]
                if longs == LIST_LONGS:
                    folded[2] = folded[2][:0]  # no other signature is shorter
                rows.append((len(tokens), hashlib.md5(tokens.tobytes()).digest(), need,
                             (often == 0).sum() / max(1, len(tokens)), signature.tobytes(),
                             *folded, first.view(np.int64),
                             1 + (often // LIST_ROWS).astype(np.int32)))
            columns = list(zip(*rows)) if rows else [[]] * 10
            kinds = [pa.int64(), pa.binary(), pa.int32(), pa.float32(), pa.binary(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=[c.split()[0] for c in PREFIXES.split(", ")])

    return stored(docs.select("doc_id", "text").mapInArrow(describe, PREFIXES), "ngram-join")


def _lists(sets: DataFrame) -> DataFrame:
    """Documents by shared prefix token, with the central one of each list: the one with the fewest rare tokens.

    A frequent token's list is split into parts, so that no task orders a long one.
    """
    rows = (sets.select("id", "own_share", F.explode(F.arrays_zip("tokens", "parts")).alias("t"))
            .select("id", "own_share", "t.tokens", F.pmod(F.xxhash64("id"), F.col("t.parts")).alias("part"), "t.parts"))
    part = Window.partitionBy("tokens", "part")
    return (rows.withColumn("centre", F.first("id").over(part.orderBy("own_share", "id")))
            .withColumn("documents", F.count("*").over(part)).where("documents > 1 or parts > 1")
            .select(F.col("tokens").alias("token"), "id", "centre"))


def _possible(a: str, b: str, differ: Column) -> Column:
    """Whether sizes and differing bits of two signatures allow two sets to be similar: at most (OF - SHARED) in (OF + SHARED) differ."""
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    fits = [SHARED * F.col(f"{x}.n_shingles") <= OF * F.col(f"{y}.n_shingles") for x, y in ((a, b), (b, a))]
    return fits[0] & fits[1] & ((OF + SHARED) * differ <= (OF - SHARED) * sizes)


def _short_differ(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}.short")[i].bitwiseXOR(F.col(f"{b}.short")[i])) for i in range(SHORT_LONGS)), F.lit(0))


def _sized_differ(a: str, b: str) -> Column:
    """Sets of similar size have signatures of one length, or one twice as long as the other, which is folded."""
    one, other = F.size(f"{a}.sized"), F.size(f"{b}.sized")
    signatures = (F.when(one <= other, F.col(f"{a}.sized")).otherwise(F.col(f"{a}.half")),
                  F.when(other <= one, F.col(f"{b}.sized")).otherwise(F.col(f"{b}.half")))
    return F.aggregate(F.zip_with(*signatures, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])


@F.pandas_udf(T.BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    found = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        found.append(OF * shared >= SHARED * (len(x) + len(y) - shared))
    return pd.Series(found, dtype=bool)


@F.pandas_udf(T.BooleanType())
def _may_be_similar(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(b"".join(s), np.uint64).reshape(-1, SIGNATURE_LONGS) for s in (a, b))
    return pd.Series((OF + SHARED) * np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64) <= (OF - SHARED) * sizes.to_numpy())


def _verified(pairs: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose whole sets are similar; signatures spare most others the comparison."""
    one, other = (described.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"{c}_size"),
                                   F.col("signature").alias(f"{c}_signature")) for c in ("a", "b"))
    pairs = stored(pairs.join(one, "a").join(other, "b")
                   .where(_may_be_similar("a_signature", "b_signature", F.col("a_size") + F.col("b_size")))
                   .select("a", "b").distinct(), "ngram-join")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = stored(docs.select(F.col("doc_id").alias("id"), "text").join(ids.hint("merge"), "id")
                  .mapInArrow(_tokens_of, "id long, shingles binary"), "ngram-join")
    one, other = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), sets.select(
        F.col("id").alias("b"), F.col("shingles").alias("y"))
    return stored(pairs.join(one, "a").join(other, "b").where(_similar("x", "y")).select("a", "b"), "ngram-join")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group rows with doc_id and text whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns for each row doc_id, n_shingles (the size of its set) and
    component_id, the smallest doc_id that it is linked with directly or
    through others. A null or blank text has no shingles and links with
    nothing. Rows with the same doc_id count as one document; a row without a
    doc_id takes the component of the rows with an equal set, if any. An empty
    table stays empty; other columns are left out.
    """
    on_workers(docs.sparkSession)
    described = _described(docs)
    same = stored(described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")),
                  "ngram-join")
    further = described.join(same.where("copies > 1"), "set_key").where("doc_id != id").select("doc_id")
    sets = (described.where("n_shingles > 0 and doc_id is not null").join(further, "doc_id", "left_anti")
            .withColumnRenamed("doc_id", "id"))
    facts = described.where("n_shingles > 0").select(F.col("doc_id").alias("id"), "n_shingles", "need", "short", "sized", "half")
    lists = stored(_lists(sets), "ngram-join")

    def fact(name: str) -> DataFrame:
        return facts.select(F.col("id").alias(name), F.struct("n_shingles", "need", "short").alias(f"{name}_facts"))

    central = (lists.where("id != centre").groupBy(F.col("id").alias("a"), F.col("centre").alias("b"))
               .agg(F.count("*").alias("shared")).join(fact("a"), "a").join(fact("b"), "b")
               .where(_possible("a_facts", "b_facts", _short_differ("a_facts", "b_facts"))).where(F.col("shared") >= F.least("a_facts.need", "b_facts.need")))
    links = _verified(central.select("a", "b"), described, docs)

    # Every list that still has several components: pairs between its smaller ones, and with its largest.
    joined = components(links)
    placed = lists.select("token", "id").join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = (placed.groupBy("token", "component").agg(F.count("*").alias("documents"))
               .groupBy("token").agg(F.max_by("component", F.struct("documents", "component")).alias("largest"),
                                     F.count("*").alias("components")).where("components > 1").drop("components"))
    open_lists = stored(placed.join(largest, "token").join(facts.drop("short"), "id"), "ngram-join")
    a, b = open_lists.where("component != largest").alias("a"), open_lists.alias("b")
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.id") < F.col("b.id"))
    across = (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.component") != F.col("b.component")) & once
                     & _possible("a", "b", _sized_differ("a", "b")))
              .groupBy(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
              .agg(F.count("*").alias("shared"), F.min(F.least("a.need", "b.need")).alias("need"))
              .where("shared >= need").select("a", "b"))
    joined = components(links.unionAll(_verified(across, described, docs)))
    return (described.select("doc_id", "n_shingles", "set_key").join(same.drop("copies"), "set_key", "left")
            .withColumn("id", F.coalesce("id", "doc_id")).join(joined, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
