"""Detecting a post's language from its letters.

A language is known by how often each run of three characters occurs in texts
of that language. A post gets the language in which its own runs are likeliest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiscope.functions.text import MENTION_RUN, URL_RUN
from sentiscope.session import ship_by_value
from sentiscope.sinks.versioned import publish

ship_by_value(sys.modules[__name__])

#: Texts counted at a time.
SLICE_ROWS = 500


def letters_only(text: Column) -> Column:
    """The text in lower case without addresses and mentions, one space for every run of other characters than letters, and at both ends."""
    e = F.regexp_replace(F.regexp_replace(F.lower(text), URL_RUN, ""), MENTION_RUN, "")
    return F.regexp_replace(F.concat(F.lit(" "), e, F.lit(" ")), r"[^\p{L}]+", " ")


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of three code points as numbers of 63 bits, and the index of the text that each is in."""
    texts = [t or "" for t in texts.to_pylist()]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    whole = text[2:] == text[:-2]
    return ((points[:-2] << 42) | (points[1:-1] << 21) | points[2:])[whole], text[2:][whole]


def count_trigrams(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, trigram, n) for texts of ``letters_only``: occurrences in each row, to be summed by key."""
    kept = texts.select(*keys, "letters")
    schema = ", ".join([*(f"`{k}` string" for k in keys), "trigram long", "n long"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
            trigrams, text = _trigrams(batch.column("letters"))
            # Rows with equal keys are counted together.
            group = np.array(["\x00".join(map(str, row)) for row in zip(*(batch.column(k).to_pylist() for k in keys))], dtype=object)
            names, first, group = np.unique(group, return_index=True, return_inverse=True)
            order = np.lexsort((trigrams, group[text]))
            g, t = group[text][order], trigrams[order]
            new = np.flatnonzero(np.append(True, (g[1:] != g[:-1]) | (t[1:] != t[:-1]))[:len(t)])
            row = pa.array(first[g[new]])
            yield pa.RecordBatch.from_arrays([*(batch.column(k).cast(pa.string()).take(row) for k in keys), pa.array(t[new]),
                                              pa.array(np.diff(np.append(new, len(t))))], names=[*keys, "trigram", "n"])

    return kept.mapInArrow(count, schema)


def learn_languages(samples: DataFrame) -> DataFrame:
    """A language model from rows with text and lang, saved as a table and read back.

    (trigram, scores): for each run found in any sample the log likelihood in
    each language, one more occurrence added everywhere.
    """
    known = samples.where("text is not null and lang is not null").select("lang", letters_only(F.col("text")).alias("letters"))
    spark = samples.sparkSession
    counts = publish(spark, count_trigrams(known, "lang").groupBy("lang", "trigram").agg(F.sum("n").alias("n")), "languages/counts")
    distinct = counts.select("trigram").distinct().count()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}  # one row per language
    totals |= {r["lang"]: 0 for r in known.select("lang").distinct().collect() if r["lang"] not in totals}
    scores = [F.struct(F.lit(lang).alias("lang"), F.log((F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)) + 1.0)
                                                        / float(total + distinct)).alias("score")) for lang, total in sorted(totals.items())]
    model = counts.groupBy("trigram").agg((F.array(*scores) if scores else F.array()).cast(
        "array<struct<lang: string, score: double>>").alias("scores"))
    return publish(spark, model, "languages/model")


def detect_language(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``detected`` to posts with analysis_id, post_id (both a key) and text; null for posts without known runs of letters."""
    key = ["analysis_id", "post_id"]
    first = model.first()
    languages = [s["lang"] for s in first["scores"]] if first else []
    found = count_trigrams(posts.select(*key, letters_only(F.col("text")).alias("letters")), *key).join(model, "trigram")
    # Of equal scores the first language in the alphabet wins.
    ranked = [F.struct(F.sum(F.col("n") * F.col("scores")[i]["score"]).alias("score"), F.lit(-i).alias("place"), F.lit(lang).alias("lang"))
              for i, lang in enumerate(languages)]
    best = F.array_max(F.array(*ranked))["lang"] if ranked else F.lit(None).cast("string")
    return posts.join(found.groupBy(*key).agg(best.alias("detected")), key, "left")
