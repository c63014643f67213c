"""Reading the raw input tables.

Every input is one Parquet table per name inside a folder
(``<folder>/<name>.parquet``). Batch jobs read them with ``spark.read``;
streaming jobs read the same files with ``readStream`` and a fixed schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Fixed schemas of the raw inputs, used wherever a reader must not infer one.
SCHEMAS = {
    "feed_messages": "delivery_id bigint, analysis_id string, received_at timestamp, payload string",
    "wire_lines": "source string, seq bigint, analysis_id string, line string, arrived_at timestamp",
    "score_writes": ("analysis_id string, post_id string, sentiment double, run_id bigint, "
                     "batch_id bigint, written_at timestamp"),
    "analyses": ("analysis_id string, name string, mode string, method string, keywords_text string, "
                 "notes_text string, status string, created_at timestamp, started_at timestamp, "
                 "stopped_at timestamp, updated_at timestamp"),
    "report_requests": "report_id string, analysis_id string, name string, kind string, requested_at timestamp",
    "corpus_rows": ("row_id bigint, dataset string, polarity string, ref string, posted string, "
                    "query string, handle string, text string"),
    "lexicon_lines": "list_name string, line_no bigint, line string",
    "vector_lines": "line_no bigint, line string",
}


# Session setting: partitions that inputs are spread over (unset: as stored).
INPUT_PARTITIONS = "spark.sentiscope.inputPartitions"

# Bytes of new files that one micro-batch reads at most (at least one file).
TRIGGER_BYTES = 16 * 2 ** 30


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one input table.

    A table stored in a few large row groups is scanned by as few tasks. The
    session setting ``spark.sentiscope.inputPartitions`` spreads every input
    over so many partitions before the parsing; it is unset by default, as
    inputs of many files need no such shuffle.
    """
    return _spread(spark, spark.read.parquet(table_path(folder, name)))


def _spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every ``<name>*.parquet`` file of a folder.

    A folder holding one file per arriving chunk (``feed_messages.parquet``,
    or ``feed_messages-0001.parquet`` ...) is read in file order, up to
    ``TRIGGER_BYTES`` or the given number of files per micro-batch.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(TRIGGER_BYTES))
    return _spread(spark, reader.parquet(folder))
