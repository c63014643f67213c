"""Rearranging documents for fill-in-the-middle training.

Each text is cut at two of its line ends into prefix, middle and suffix, which
marks announce in their new order. Sections travel as pieces of limited size,
keyed by document and place in the output: partitioned by document and sorted
within partitions, they stream past in order, so that a task never holds a
whole document. The output is read back the same way: its marks say where each
piece belongs, and a second sort within the same partitions restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.llm.tables import on_workers, slices

PREFIX, MIDDLE, SUFFIX = MARKS = ("<P>", "<M>", "<S>")

#: Sections in the order of the output: suffix first, or prefix first.
FORMS = {"spm": (SUFFIX, PREFIX, MIDDLE), "psm": (PREFIX, SUFFIX, MIDDLE)}

#: Most characters in a piece.
PIECE_CHARS = 1 << 14

#: Repeated rows have the same key; their pieces are equal, too.
KEY = "doc_id long, text_key binary"
FACTS = "n long, form string, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class Rates:
    """Percent of documents that are rearranged, and of these the percent with the suffix first."""

    rearranged: int = 100
    suffix_first: int = 50
    seed: int = 7


def cut_text(text: str, doc_id: int | str | None, rates: Rates) -> tuple[int, str, dict[str, str]]:
    """The text's number of lines, its form, and its sections by mark.

    The cuts depend on the document's number only. An empty text, or one that
    holds a mark itself, stays plain and has one section without a mark.
    """
    ends = list(accumulate((len(line) + 1 for line in text.split("\n")), initial=0))
    ends[-1] -= 1  # the last line has no line end
    if ends[-1] == ends[-2]:
        ends.pop()
    digest = hashlib.sha256(f"{rates.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(ends) - 1
    if not text or any(m in text for m in MARKS) or h3 % 100 >= rates.rearranged:
        return n, "plain", {"": text}
    first, last = (ends[k] for k in sorted((h1 % (n + 1), h2 % (n + 1))))
    sections = {PREFIX: text[:first], MIDDLE: text[first:last], SUFFIX: text[last:]}
    return n, "spm" if h4 % 100 < rates.suffix_first else "psm", sections


def output_pieces(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """The rearranged texts in pieces (``piece``: UTF-8), sorted by ``place`` for each document within partitions.

    The first piece of each document is empty and carries its facts. Rows that
    are equal in doc_id and text give the same pieces once for each row.
    """
    on_workers(docs.sparkSession)
    fields = f"{KEY}, place long, piece binary, {FACTS}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                key = hashlib.md5(text.encode()).digest()
                n, form, sections = cut_text(text, doc_id, rates)
                sizes = (None, None) if form == "plain" else (len(sections[PREFIX]), len(sections[MIDDLE]))
                rows.append((doc_id, key, 0, b"", n, form, *sizes))
                place = 0
                for mark in FORMS.get(form, ("",)):
                    section = sections[mark]
                    pieces = [mark, *(section[i:i + PIECE_CHARS] for i in range(0, len(section), PIECE_CHARS))]
                    for piece in filter(None, pieces):
                        place += 1
                        rows.append((doc_id, key, place, piece.encode(), None, None, None, None))
            yield _batch(rows, fields)

    return (docs.select("doc_id", "text").mapInArrow(cut, fields).repartition("doc_id", "text_key")
            .sortWithinPartitions("doc_id", "text_key", "place"))


def _batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    names, types = zip(*(f.split() for f in fields.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names=names)


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output while it streams past, and give its pieces the places they had in the text.

    ``section`` and ``place`` order the pieces; a last row has the facts, the
    output's digest and the number of equal rows.
    """
    key, digest, facts, copies, section, place, last = None, hashlib.sha256(), (None,) * 4, 0, 0, 0, -1
    for batch in slices(batches, 500):
        rows = []
        for doc_id, text_key, at, piece, *new in zip(*(c.to_pylist() for c in batch.columns)):
            if (doc_id, text_key) != key:
                if key:
                    rows.append((*key, len(MARKS), 0, digest.digest(), *facts, copies))
                key, digest, facts, copies, section, place, last = (doc_id, text_key), hashlib.sha256(), new, 0, 0, 0, -1
            copies += at == 0
            if at == last:
                continue
            last = at
            digest.update(piece)
            if facts[1] != "plain" and piece in _SECTIONS:
                section = _SECTIONS[piece]
            elif piece:
                place += 1
                rows.append((doc_id, text_key, section, place, piece, None, None, None, None, None))
        yield _batch(rows, READ_BACK)
    if key:
        yield _batch([(*key, len(MARKS), 0, digest.digest(), *facts, copies)], READ_BACK)


_SECTIONS = {mark.encode(): i for i, mark in enumerate(MARKS)}
READ_BACK = f"{KEY}, section long, place long, piece binary, {FACTS}, copies long"
DIGESTS = f"doc_id long, {FACTS}, output_digest binary, restored_digest binary"


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = hashlib.sha256()
    for batch in slices(batches, 500):
        rows = []
        for doc_id, _, section, _, piece, *facts, copies in zip(*(c.to_pylist() for c in batch.columns)):
            if section < len(MARKS):
                digest.update(piece)
            else:
                rows += [(doc_id, *facts, piece, digest.digest())] * copies
                digest = hashlib.sha256()
        yield _batch(rows, DIGESTS)


def output_digests(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Rearrange rows with doc_id and text, restore them from the output, and return SHA-256 digests of both.

    One row for each row of ``docs``: doc_id, n (its lines), form (``spm``,
    ``psm`` or ``plain``), prefix_chars and middle_chars (null if plain),
    output_digest and restored_digest. A null text is empty. Repeated rows give
    repeated results, rows without a doc_id are cut alike, and an empty table
    stays empty. Other columns are left out.
    """
    return (output_pieces(docs, rates).mapInArrow(_read_back, READ_BACK)
            .sortWithinPartitions("doc_id", "text_key", "section", "place").mapInArrow(_restored, DIGESTS))


def rearranged_texts(docs: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """``docs`` with each text in its new order; every other column stays, and so does a null text."""
    on_workers(docs.sparkSession)

    def output(doc_id: str | None, text: str | None) -> str | None:
        if text is None:
            return None
        _, form, sections = cut_text(text, doc_id, rates)
        return "".join(mark + sections[mark] for mark in FORMS.get(form, ("",)))

    @F.pandas_udf("string")
    def rearranged(doc_ids: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([output(*row) for row in zip(doc_ids, texts)], dtype=object)

    return docs.withColumn("text", rearranged(F.col("doc_id").cast("string"), F.col("text")))
