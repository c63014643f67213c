"""Token and feature tables of stored posts and corpus rows.

Hashed features use Spark ML's ``HashingTF``: a token's bucket is the
non-negative remainder of the 32-bit MurmurHash3 (x86, seed 42) of its UTF-8
bytes.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, StringIndexer, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiscope.functions.text import tokenize
from sentiscope.sinks.versioned import publish
from sentiscope.sources.feed import is_blank
from pyspark.ml import Pipeline

SCORING_FEATURES = 1_500_000
PLAIN_FEATURES = 65_536
PLAIN_MIN_DOC_FREQ = 5


def sparse_entries(vector_col: str) -> Column:
    """struct(indices, values) of a sparse ML vector column."""
    return F.unwrap_udt(F.col(vector_col))


def post_tokens(posts: DataFrame, keep_negations: bool = False) -> DataFrame:
    """(analysis_id, post_id, tokens) for every non-blank stored post."""
    return (posts.where(~is_blank(F.col("text")))
            .select("analysis_id", "post_id", tokenize("text", keep_negations).alias("tokens")))


def _counted(words: Column) -> Column:
    """Each distinct word of an array with the number of its places: sorted, they stand in a row."""
    def runs(w: Column) -> Column:
        begins = F.filter(F.transform(w, lambda x, i: F.when((i == 0) | ~x.eqNullSafe(F.get(w, i - 1)), i)), lambda i: i.isNotNull())
        return F.transform(F.array(begins), lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(w, i).alias("term"), (F.coalesce(F.get(at, k + 1), F.size(w)) - i).cast("bigint").alias("tf"))))[0]
    return F.transform(F.array(F.array_sort(words)), runs)[0]


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """(analysis_id, post_id, term, tf): occurrences of each term in a post.

    Terms are counted within their post's row, so a task never holds those of all its posts.
    """
    return (tokens.groupBy("analysis_id", "post_id").agg(F.flatten(F.collect_list("tokens")).alias("tokens"))
            .select("analysis_id", "post_id", F.inline(_counted(F.col("tokens")))))


def hashed_term_frequencies(tokens: DataFrame, num_features: int = SCORING_FEATURES,
                            keys: tuple[str, ...] = ("analysis_id", "post_id")) -> DataFrame:
    """(analysis_id, post_id, bucket, tf): token counts per hashed bucket, or by other keys of a text."""
    vec = HashingTF(inputCol="tokens", outputCol="tf_vec", numFeatures=num_features).transform(tokens)
    e = vec.select(*keys, sparse_entries("tf_vec").alias("e"))
    return (e.select(*keys, F.explode(F.arrays_zip("e.indices", "e.values")).alias("z"))
             .select(*keys, F.col("z.indices").alias("bucket"),
                     F.col("z.values").cast("bigint").alias("tf")))


def tf_idf_weights(tokens: DataFrame, fit_on: DataFrame | None = None, min_doc_freq: int = 0) -> DataFrame:
    """Term counts weighted by ln((N+1)/(df+1)).

    N and the document frequencies come from ``fit_on`` (the same documents
    by default); a term held by fewer than ``min_doc_freq`` of them weighs 0.
    The tokens are stored first, as they are read three times: to count the
    documents, for the document frequencies (one aggregation per term), and for
    the counts that these are joined to.
    """
    tokens = publish(tokens.sparkSession, tokens, "tokens")
    docs = tokens if fit_on is None else publish(tokens.sparkSession, fit_on, "tokens")
    n_docs = docs.count()
    tf = term_frequencies(tokens)
    doc_terms = tf if fit_on is None else term_frequencies(docs)
    df = doc_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("term", F.when(F.col("df") >= min_doc_freq,
                                   F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1.0))).otherwise(F.lit(0.0)).alias("idf"))
    joined = tf.join(idf, "term", "left").withColumn(
        "idf", F.coalesce(F.col("idf"), F.lit(0.0) if min_doc_freq > 0 else F.log(F.lit(n_docs + 1.0))))
    return joined.select("analysis_id", "post_id", "term", F.col("tf").cast("bigint"), "idf",
                         (F.col("tf") * F.col("idf")).alias("weight"))


def plain_feature_stages(num_features: int = PLAIN_FEATURES, min_doc_freq: int = PLAIN_MIN_DOC_FREQ):
    """Whitespace tokens of the lower-cased text (no cleaning), hashed counts,
    IDF with a minimum document frequency, and the label index."""
    return [
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        StringIndexer(inputCol="label_text", outputCol="label_index_d", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
    ]


def plain_hashed_features(corpus: DataFrame) -> DataFrame:
    """Plain feature set of every accepted corpus row, fitted on training rows."""
    rows = corpus.withColumn("label_text", F.col("label").cast("string"))
    model = Pipeline(stages=plain_feature_stages()).fit(rows.where(F.col("dataset") == "train"))
    out = model.transform(rows)
    return out.select("row_id", "dataset", F.col("label_index_d").cast("int").alias("label_index"),
                      sparse_entries("features").alias("e")) \
              .select("row_id", "dataset", "label_index", F.col("e.indices").alias("buckets"),
                      F.col("e.values").alias("weights"))
