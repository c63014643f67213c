"""Quality rules with thresholds that adapt to each language and source.

Statistics of every text go into quantile sketches: counts of values in
buckets whose bounds grow by a fixed factor, so that a quantile is off by a
bounded share of its value and sketches merge by adding counts, with the same
result in any order. Texts far outside the middle half of their own language
and source are dropped. Groups with few texts use the merged sketch of their
language, or of everything.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.tables import WORD, on_workers, stored

#: Bucket bounds grow by this factor: quantiles are right to about 1 %.
GROWTH = 1.02

#: Widths of the middle half that a value may lie outside it.
REACH = 3.0

#: Texts that a group needs for thresholds of its own.
MIN_TEXTS = 100

#: A text fails at once with fewer words than this, or with a larger share of repeated words.
MIN_WORDS, MAX_REPEATED = 50, 0.5

#: Rule: the value it looks at, the least width of the middle half that counts, and whether low values fail too.
RULES = {
    "word_length": ("word_chars / n_words", 0.3, True),
    "symbols_per_word": ("n_symbols / n_words", 0.02, False),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1, False),
    "repeated_words": ("n_repeat_words / n_words", 0.1, False),
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

_words = re.compile(WORD).findall
_symbols = re.compile(r"[#*$%&|<>]+").findall


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; null counts as empty.

    Repeated words are those inside any three-word window that occurs at least
    twice; repeated lines are lines with a word that equal an earlier line.
    """
    text = text or ""
    words = _words(text)
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    lines = [line for line in text.split("\n") if _words(line)] if "\n" in text else words[:1]
    return (len(words), sum(map(len, words)), sum(map(len, _symbols(text))), len(lines) - len(set(lines)), repeated,
            len(lines))


def _count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = pd.DataFrame([text_counts(t) for t in batch.pop("text")], columns=COUNTS, index=batch.index)
        yield pd.concat([batch, counts], axis=1)


def sketches(counted: DataFrame) -> DataFrame:
    """One row per lang, source, rule and bucket with the number of texts in it. Merge by adding up ``texts``."""
    values = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.expr(value).alias("value"))
                                 for rule, (value, _, _) in RULES.items()]))
    bucket = F.when(F.col("v.value") > 0, F.ceil(F.log("v.value") / F.log(F.lit(GROWTH))))
    return (counted.where("n_words > 0").select("lang", "source", values.alias("v"))
            .groupBy("lang", "source", "v.rule", bucket.alias("bucket")).agg(F.count("*").alias("texts")))


def _quartiles(merged: DataFrame, keys: list[str]) -> DataFrame:
    group = Window.partitionBy(*keys, "rule")
    upto = group.orderBy(F.col("bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    value = F.coalesce(2 * F.pow(F.lit(GROWTH), F.col("bucket")) / (GROWTH + 1), F.lit(0.0))

    def quantile(q: float) -> Column:
        return F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("value")))

    return (merged.groupBy(*keys, "rule", "bucket").agg(F.sum("texts").alias("texts"))
            .select(*keys, "rule", value.alias("value"), F.sum("texts").over(upto).alias("upto"),
                    F.sum("texts").over(group).alias("all"))
            .groupBy(*keys, "rule").agg(F.max("all").alias("texts"), quantile(0.25).alias("q1"), quantile(0.75).alias("q3")))


def thresholds(sketch: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Limits of each rule for each lang and source: a map from rule to low and high."""
    groups = sketch.select("lang", "source", "rule").distinct()
    for keys in (["lang", "source"], ["lang"], []):
        level = _quartiles(sketch, keys)
        same = level["rule"] == groups["rule"]
        for key in keys:
            same &= level[key].eqNullSafe(groups[key])
        found = F.when((level["texts"] >= min_texts) | F.lit(not keys), F.struct(level["q1"], level["q3"]))
        before = F.col("quartiles") if "quartiles" in groups.columns else found
        groups = groups.join(level, same, "left").select(
            groups["lang"], groups["source"], groups["rule"], F.coalesce(before, found).alias("quartiles"))
    widths = F.create_map(*[F.lit(x) for rule, (_, width, _) in RULES.items() for x in (rule, width)])
    reach = F.greatest(F.col("quartiles.q3") - F.col("quartiles.q1"), F.element_at(widths, F.col("rule"))) * REACH
    limits = F.struct("rule", F.struct((F.col("quartiles.q1") - reach).alias("low"),
                                       (F.col("quartiles.q3") + reach).alias("high")))
    return groups.groupBy("lang", "source").agg(F.map_from_entries(F.collect_list(limits)).alias("limits"))


def judge(docs: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Count and judge rows with doc_id, text, lang and source: one row each, with ``failed_rules`` and ``kept``.

    A null text counts as empty and fails; null languages and sources are
    groups of their own; repeated rows are judged one by one; an empty table
    stays empty. Other columns are left out.
    """
    on_workers(docs.sparkSession)
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = stored(docs.select("doc_id", "lang", "source", "text").mapInPandas(_count_texts, schema), "quality")
    limits = thresholds(sketches(counted), min_texts).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    failed = F.array_compact(F.array(*[
        F.when((F.expr(value) > F.col("limits")[rule]["high"])
               | (F.lit(low) & (F.expr(value) < F.col("limits")[rule]["low"])), rule)
        for rule, (value, _, low) in RULES.items()]))
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                         & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("base_failed", base)
            .withColumn("failed_rules", F.when(F.col("n_words") > 0, failed).otherwise(F.array().cast("array<string>")))
            .withColumn("kept", ~base & (F.size("failed_rules") == 0))
            .drop("of_lang", "of_source", "limits"))
