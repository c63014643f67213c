"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source, documents are sorted
by that key in ranges, and distributed running sums of their sizes tell where
the source's budget ends. A source whose budget exceeds its size is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.tables import WORD, running_sums, stored, unit_hash

#: Most times a source may be repeated.
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, by code point and null last, the listed weights in turn.

    ``sources`` has one row per source, so one task can number them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sources.withColumn("place", place)
            .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), F.col("place") % len(weights) + 1)))


def targets(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: each source's share by weight of all sizes together.

    No target exceeds ``max_epochs`` times the source's size; what a source
    can't take goes to the others by weight. With sources ordered by the level
    (target per weight) at which they are full, the final level is the first
    one that the sources still open can share without overflowing.
    """
    most = F.col("source_size") * float(max_epochs)
    full_at = Window.orderBy("full_at", "place")
    earlier, onwards = (full_at.rowsBetween(Window.unboundedPreceding, -1),
                        full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sources.withColumn("full_at", most / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least(most, F.coalesce(F.col("level") * F.col("weight"), most)))
            .drop("full_at", "level"))


def mix(sized: DataFrame, weights: list[float], max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to rows with doc_id, source and size.

    ``taken`` counts every repetition: whole epochs of the source, then its
    documents in the order of their keys up to the budget, the last one in
    part. The order depends on doc_id, size and ``seed`` alone, so a rerun
    takes the same. A null source is a source of its own, repeated rows count
    one by one, a size of 0 takes nothing, and an empty table stays empty.
    Other columns are carried along unless they have a name added here (also
    ``mix_key``, ``place``, ``weight``, ``rows``, ``before``): those are replaced.
    """
    own = ["source_size", "target", "taken", "mix_key", "place", "weight", "rows", "before"]
    sized = sized.drop(*own)
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), "mixing")
    rows = totals.agg(F.sum("rows")).first()[0] or 0
    plan = targets(cycle_weights(totals, weights), max_epochs).withColumnRenamed("source", "planned_source")
    keyed = (sized.withColumn("mix_key", unit_hash("doc_id", F.lit(seed)))
             .join(plan, F.col("source").eqNullSafe(F.col("planned_source"))).drop("planned_source"))
    summed = running_sums(keyed, "place", "size", ["mix_key", "doc_id", "size"], rows)
    budget = F.round("target").cast("long")
    epochs = F.floor(budget / F.nullif("source_size", F.lit(0)))
    rest = budget - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (summed.withColumn("taken", F.coalesce(epochs * F.col("size") + part, F.lit(0)).cast("long"))
            .drop("mix_key", "place", "weight", "rows", "before"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its n-th word."""
    pieces = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*" + WORD + ")"), F.lit(1))
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def mixed_documents(docs: DataFrame, weights: list[float], max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, the last time perhaps in part.

    Returns the columns of ``docs`` (doc_id, source, text and any others).
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    taken = (mix(sized, weights, max_epochs, seed).where("taken > 0")
             .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
             .withColumn("words", F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))))
    whole = F.col("words") == F.col("size")
    return taken.select(*[
        F.when(whole, F.col("doc.text")).otherwise(first_words(F.col("doc.text"), F.col("words"))).alias("text")
        if name == "text" else F.col("doc")[name].alias(name) for name in docs.columns])
