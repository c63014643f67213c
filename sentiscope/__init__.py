"""Sentiment analytics for short social posts on Apache Spark.

The package turns a keyword feed of posts into stored posts, cleans and
tokenizes their text, trains and applies text classifiers, keeps a versioned
log of sentiment scores, and aggregates everything into per-analysis reports,
in batch and as Structured Streaming jobs.

Layout:

* ``sources``   readers that turn raw tables (feed payloads, corpus rows,
                lexicon and vector lines, relay lines) into typed DataFrames;
* ``functions`` column expressions (text cleaning, keyword words, vector math,
                formatting) that stay inside the JVM;
* ``operators`` DataFrame -> DataFrame jobs (scores, reports, features,
                models, lexicon, frames);
* ``sinks``     idempotent, versioned table writes;
* ``streaming`` Structured Streaming jobs;
* ``plans``     end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
