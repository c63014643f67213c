"""The operators applied to a folder of tables: one function of (spark, folder) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.llm import (decontaminate, exact_dedup, fill_middle, importance, mixing, ngram_join, packing,
                            quality, sharding, toxicity, warc)
from sentiscope.llm.tables import read

#: The tokenizer file that packing uses, in the folder named by TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"

#: Weights of the sources in the mix, in turn.
MIX_WEIGHTS = [5, 2, 1]

SHARDS = 24

#: Percent of the documents that importance resampling draws.
DRAWN_PERCENT = 25


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalise these and list their records."""
    return warc.archive_pages(read(spark, folder, "pages"))[1]


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_path())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 24 shards with equally many rows, equal texts together."""
    text = F.coalesce(F.col("text"), F.lit(""))
    nodes = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("link"))
    return sharding.balanced_shards(nodes, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model trained on the labelled training folds."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.learn(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", toxicity.held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by rules that adapt to their language and source."""
    return quality.judge(read(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Say how many words of each document a mix of all sources takes."""
    sized = read(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix(sized, MIX_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken")


def remove_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark repeated texts: the older half of the documents is the history, the newer half is looked up in it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    older = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(True))
    marked = exact_dedup.deduplicate(docs.where(older), docs.where(~older))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose five-word shingles are similar."""
    return ngram_join.similar_documents(read(spark, folder, "documents"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of all documents, preferring those that resemble the benchmark's texts."""
    drawn = importance.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), DRAWN_PERCENT)
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training and restore them, with digests of both texts."""
    return fill_middle.output_digests(read(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.lower(F.hex("output_digest")).alias("output_sha256"),
        F.lower(F.hex("restored_digest")).alias("restored_sha256"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of the benchmark in all documents."""
    found = decontaminate.find_passages(decontaminate.index_documents(read(spark, folder, "documents")),
                                        read(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
