"""Packing documents into training sequences by column generation.

Tokenised documents are cut into pieces that fit a sequence. The histogram of
piece lengths is a cutting-stock problem: a linear program over patterns (how
many pieces of each length class share a sequence), where a knapsack dynamic
program finds the pattern worth adding next. The rounded solution says how
many sequences follow each pattern, and the pieces, ranked within their length
class, are dealt to them. Only the histogram, of fixed size, is seen by the
driver; pieces never leave the cluster.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.tables import on_workers, running_sums, slices, stored, unit_hash

#: Tokens in a sequence, and the id that ends every document.
SEQUENCE_TOKENS, END_ID = 2048, 1

#: Lengths are rounded up to a multiple of this to form the classes of the histogram.
CLASS_TOKENS = 16

#: The linear program ends when no pattern could save more than this share of the sequences.
GAP = 1e-3

#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokens:
    """Token ids of texts, for tokenizers that drop white space, word by word.

    No token of such a vocabulary spans white space, so a text's ids are those
    of its words in a row. Distinct words are known by 64-bit hashes; the ones
    used last are remembered with their ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.turn = 0
        # Sorted hashes, each with the place of its word's ids and the turn of its last use.
        self.hashes, self.places, self.used = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep the half of the words that was used last."""
        keep = np.argsort(-self.used, kind="stable")[:REMEMBERED_WORDS // 2]
        keep.sort()
        self.hashes, self.used = self.hashes[keep], self.used[keep]
        self.ids, self.starts = self._gather(self.places[keep])
        self.places = np.arange(len(keep))

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and where each word's begin (with the end at last)."""
        lengths = self.starts[places + 1] - self.starts[places]
        ends = np.append(0, np.cumsum(lengths))
        return self.ids[np.arange(ends[-1]) + np.repeat(self.starts[places] - ends[:-1], lengths)], ends

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words."""
        names = np.array(words.to_pylist(), dtype=object)
        hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.zeros(0, np.uint64)
        self.turn += 1
        if len(self.hashes) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        if new.any():
            order = np.flatnonzero(new)
            together = np.fromiter(map(str.isalpha, names[order]), bool, len(order))
            order = np.concatenate([order[together], order[~together]])
            ids, lengths = self._tokenise(names[order].tolist(), int(together.sum()))
            by_hash = np.argsort(hashes[order])
            where = at[order][by_hash]
            self.hashes = np.insert(self.hashes, where, hashes[order][by_hash])
            self.places = np.insert(self.places, where, len(self.starts) - 1 + by_hash)
            self.used = np.insert(self.used, where, self.turn)
            self.ids = np.append(self.ids, ids)
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(lengths))
            at = np.searchsorted(self.hashes, hashes)
        self.used[at] = self.turn
        return self.places[at]

    def _tokenise(self, words: list[str], letters_only: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and how many each has. The first words have only letters.

        Those are encoded many at a time, which costs half as much, if the
        vocabulary marks the ends of words: as many ends as words mean that
        each word has one.
        """
        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        joined = encode([" ".join(words[i:min(i + 256, letters_only)]) for i in range(0, letters_only, 256)])
        ids = np.fromiter(chain.from_iterable(joined), np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != letters_only or ends[-1:] != len(ids):
            ids, ends, letters_only = ids[:0], ends[:0], 0
        alone = encode(words[letters_only:])
        return (np.append(ids, np.fromiter(chain.from_iterable(alone), np.uint32)),
                np.append(np.diff(ends, prepend=0), np.fromiter(map(len, alone), np.int64, len(alone))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (with the end at last)."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        # White space at a text's ends leaves empty words, which have no ids.
        flat, ends = self._gather(self._remember(coded.dictionary)[coded.indices.to_numpy()])
        return flat, ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def tokenised_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut rows with doc_id and text into pieces of at most one sequence.

    ``tokenizer`` is the path, on every executor, of a tokenizer file that
    drops white space. A null text is empty: its only piece is the end id.
    """
    on_workers(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(tokenizer)
        end = np.array([END_ID], "<u4")
        for batch in slices(batches):
            ids, starts = tokens.encode(batch.column("text"))
            rows = []
            for doc_id, begin, stop in zip(batch.column("doc_id").to_pylist(), starts, starts[1:]):
                own = np.concatenate([ids[begin:stop], end]).astype("<u4")
                rows += [(doc_id, at, min(sequence_tokens, len(own) - at),
                          zlib.crc32(own[at:at + sequence_tokens].tobytes()), len(own))
                         for at in range(0, len(own), sequence_tokens)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)],
                names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How often each of the sorted sizes is taken for the most value within the capacity (a knapsack)."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fit := fitting[room]:
            with_item = best[room - sizes[:fit]] + values[:fit]
            most = with_item.argmax()
            if with_item[most] > best[room] + 1e-12:
                best[room], taken[room] = with_item[most], most
    pattern, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= sizes[taken[room]]
    return pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """The fewest sequences, in fractions, that hold all pieces: patterns and how often each is used.

    Starts from sequences of one size and exchanges a pattern at a time for
    the one that the knapsack finds at the present prices, until none is notably better.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    inverse, used = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    for _ in range(20 * len(sizes)):
        prices = inverse.sum(axis=0)
        pattern = best_pattern(prices, sizes, capacity)
        if prices @ pattern <= 1 + GAP:
            break
        change = inverse @ pattern
        usable = change > 1e-9
        ratio = np.where(usable, used / np.where(usable, change, 1), np.inf)
        out = int(ratio.argmin())
        used = used - ratio[out] * change
        used[out] = ratio[out]
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    return [(patterns[:, i].astype(int), float(max(0, x))) for i, x in enumerate(used)]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Whole numbers of sequences for patterns (pieces by size class) that use up the histogram exactly.

    The linear solution is rounded down; the few pieces left are packed
    largest first, each sequence filled as far as they go.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    left = np.array([histogram[s] for s in sizes])
    plan = []
    for pattern, times in solve_patterns(sizes, left.astype(float), capacity):
        if (times := int(times + 1e-6)) and (pattern * times <= left).all():
            left = left - pattern * times
            plan.append((pattern, times))
    while left.any():
        pattern, room = np.zeros(len(sizes), int), capacity
        for i in reversed(range(len(sizes))):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left = left - pattern * times
        plan.append((pattern, times))
    return [({int(s): int(n) for s, n in zip(sizes, pattern) if n}, times) for pattern, times in plan]


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, start and length (1 to ``sequence_tokens``).

    Offsets in a sequence begin at 0 and leave no gap. Repeated rows are packed
    one by one, and an empty table stays empty. Other columns are carried
    along, except for names used here (``size_class``, ``place``, ``one``,
    ``before``, ``sequence_id``, ``offset``): those are replaced.
    """
    on_workers(pieces.sparkSession)
    classed = (pieces.drop("sequence_id", "offset", "before")
               .withColumn("size_class", F.ceil(F.col("length") / CLASS_TOKENS).cast("int"))
               .withColumn("place", unit_hash("doc_id", "start")).withColumn("one", F.lit(1)))
    histogram = {r["size_class"]: r["count"] for r in classed.groupBy("size_class").count().collect()}
    plan = plan_sequences(histogram, sequence_tokens // CLASS_TOKENS)

    # For each class: ranks up to ``ends`` go to a pattern whose sequences begin at ``first`` and take ``per`` pieces.
    deals: dict[int, list[tuple[int, int, int]]] = {size: [] for size in histogram}
    sequences = 0
    for pattern, times in plan:
        for size, per in pattern.items():
            end = deals[size][-1][0] if deals[size] else 0
            deals[size].append((end + per * times, sequences, per))
        sequences += times
    tables = {size: np.array(rows) for size, rows in deals.items()}

    @F.pandas_udf("long")
    def sequence(size_class: pd.Series, rank: pd.Series) -> pd.Series:
        found = pd.Series(0, index=rank.index, dtype="int64")
        for size, ranks in rank.groupby(size_class):
            table = tables[size]
            at = np.searchsorted(table[:, 0], ranks, side="right")
            begin = np.append(0, table[:, 0])[at]
            found[ranks.index] = table[at, 1] + (ranks - begin) // table[at, 2]
        return found

    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start")
    return (running_sums(classed, "size_class", "one", ["place", "doc_id", "start"], sum(histogram.values()))
            .withColumn("sequence_id", sequence("size_class", "before"))
            .withColumn("offset", F.coalesce(F.sum("length").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .drop("size_class", "place", "one", "before"))


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack rows with doc_id and text: one row per piece with its place in a sequence.

    Any doc_id may be null or repeated; other columns are left out.
    """
    return pack(stored(tokenised_pieces(docs, tokenizer, sequence_tokens), "packing"), sequence_tokens)
