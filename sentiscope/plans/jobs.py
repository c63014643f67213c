"""End-to-end batch jobs over a folder of input tables.

Each job takes ``(spark, folder)`` - the folder holding ``feed_messages``,
``score_writes``, ``analyses``, ``report_requests``, ``corpus_rows``,
``lexicon_lines``, ``vector_lines`` and ``wire_lines`` as Parquet - and
returns a DataFrame. Jobs that persist something (models, quarantines,
exports, reports) write under the session's work folder
(``spark.checkpoint.dir``) in a fresh sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.functions.text import normalize_text, repair_escapes, tokenize, tokens_sql
from sentiscope.functions.text import strip_emoji as strip_emoji_text
from sentiscope.operators import analyses as an
from sentiscope.operators import authors as au
from sentiscope.operators import corpus as co
from sentiscope.operators import features as fe
from sentiscope.operators import feed_stats as fs
from sentiscope.operators import frames as fr
from sentiscope.operators import lexicon as lx
from sentiscope.operators import naive_bayes as nb
from sentiscope.operators import calibration as cal
from sentiscope.operators import languages as la
from sentiscope.operators import reports as rp
from sentiscope.operators import scores as sc
from sentiscope.operators import suggestions as su
from sentiscope.operators import trends as tr
from sentiscope.operators.classifiers import linear_svc_metrics, neural_metrics
from sentiscope.operators.incremental import update_counted_model
from sentiscope.operators.tuning import cross_validate
from sentiscope.operators.word_vectors import learn_word_vectors as learn_vectors
from sentiscope.session import scratch_path
from sentiscope.sinks import models
from sentiscope.sinks.batches import append_new, exists
from sentiscope.sinks.purge import purge_deleted
from sentiscope.sinks.versioned import publish
from sentiscope.sources import corpus as src_corpus
from sentiscope.sources import feed as src_feed
from sentiscope.sources import lexicon as src_lex
from sentiscope.sources.feed import is_blank
from sentiscope.sources.tables import read_table, table_path
from sentiscope.streaming.backfill import backfill_pending

# ------------------------------------------------------------------ inputs


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_messages")


def stored_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored posts, one per (analysis, post), with parsed helper columns."""
    return src_feed.stored_posts(feed(spark, folder))


def score_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_writes")


def post_bank(spark: SparkSession, folder: str) -> DataFrame:
    return sc.resolve_post_bank(stored_posts(spark, folder), score_log(spark, folder))


def analysis_table(spark: SparkSession, folder: str) -> DataFrame:
    return an.define_analyses(read_table(spark, folder, "analyses"))


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return src_corpus.load_labelled_corpus(read_table(spark, folder, "corpus_rows"))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return src_lex.read_lexicon(read_table(spark, folder, "lexicon_lines"))


def word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return src_lex.read_word_vectors(read_table(spark, folder, "vector_lines"))


def tokens(spark: SparkSession, folder: str, keep_negations: bool = False) -> DataFrame:
    return fe.post_tokens(stored_posts(spark, folder), keep_negations)


def wire(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wire_lines")


# ------------------------------------------------------------------ feed


def feed_rejects(spark, folder):
    """Deliveries that cannot yield a stored post, written to a quarantine."""
    path = scratch_path(spark, "quarantine/feed")
    rejects = src_feed.feed_rejects(feed(spark, folder))
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def split_concatenated_payloads(spark, folder):
    return src_feed.split_concatenated_payloads(feed(spark, folder))


def language_mix_by_analysis(spark, folder):
    return fs.language_mix(feed(spark, folder))


def delivery_lag_percentiles(spark, folder):
    return fs.delivery_lag_percentiles(src_feed.accepted_deliveries(feed(spark, folder)))


def approx_distinct_authors(spark, folder):
    return fs.approx_distinct_authors(stored_posts(spark, folder))


def top_hashtags_per_analysis(spark, folder):
    return fs.top_hashtags(stored_posts(spark, folder))


def preview_head_rows(spark, folder):
    top = rp.head_rows(stored_posts(spark, folder), ["received_at", "delivery_id"], 20)
    return top.select("position", "analysis_id", "post_id", "text", "received_at")


def score_latency_percentiles(spark, folder):
    return fs.score_latency_percentiles(stored_posts(spark, folder), score_log(spark, folder))


def stored_posts_batch(spark, folder):
    """The stored posts table computed in one batch (same rows as the stream)."""
    return stored_posts(spark, folder).select(*src_feed.POST_COLUMNS)


# ------------------------------------------------------------------ text


def normalize_post_text(spark, folder):
    return stored_posts(spark, folder).select("analysis_id", "post_id", normalize_text("text").alias("normalized"))


def tokenize_posts(spark, folder):
    return tokens(spark, folder)


def tokenize_posts_keep_negations(spark, folder):
    return tokens(spark, folder, keep_negations=True)


def strip_emoji(spark, folder):
    return stored_posts(spark, folder).select("analysis_id", "post_id", strip_emoji_text(F.col("text")).alias("text"))


def repair_corpus_escapes(spark, folder):
    rows = read_table(spark, folder, "corpus_rows").where(F.col("text").isNotNull())
    return rows.select("row_id", repair_escapes(F.col("text")).alias("text"))


# ------------------------------------------------------------------ scores and reports


def compact_score_log(spark, folder):
    """Current row per key of the score log, published as a new version."""
    compacted = sc.compact_score_log(score_log(spark, folder))
    return publish(spark, compacted, "compacted_scores")


def resolve_post_bank(spark, folder):
    """The post bank, published as a new version of the bank table. It is a
    pure function of the posts and the append-only score log, so publishing
    it again from the same inputs changes nothing."""
    bank = post_bank(spark, folder)
    return publish(spark, bank.select("analysis_id", "post_id", "text", "sentiment", "version_run", "version_batch"),
                   "post_bank")


def select_pending_posts(spark, folder):
    return sc.select_pending(post_bank(spark, folder))


def rescore_flips(spark, folder):
    return sc.rescore_flips(stored_posts(spark, folder), score_log(spark, folder))


def sentiment_counts(spark, folder):
    return rp.sentiment_counts(post_bank(spark, folder))


def sentiment_summary(spark, folder):
    return rp.sentiment_summary(rp.sentiment_counts(post_bank(spark, folder)))


def sentiment_shares(spark, folder):
    return rp.sentiment_shares(rp.sentiment_counts(post_bank(spark, folder)))


def hourly_sentiment_by_analysis(spark, folder):
    return fs.hourly_sentiment(post_bank(spark, folder))


def sentiment_change_points(spark, folder):
    """Each analysis's history, cut into periods of steady sentiment."""
    return tr.sentiment_change_points(fs.hourly_sentiment(post_bank(spark, folder)))


def author_sessions(spark, folder):
    """Runs of posts by one author, to show accounts whose rapid posting tilts the counts."""
    return au.author_sessions(post_bank(spark, folder))


def mention_influence(spark, folder):
    """Accounts by their influence in the network of mentions."""
    return au.mention_influence(src_feed.distinct_posts(stored_posts(spark, folder)))


def create_reports(spark, folder, store: str | None = None):
    """Freeze report counts, keep rejected requests aside, append the reports
    and write one summary file per text report. A request that ``store`` already
    holds is left as it is, so the job can be repeated on the same store."""
    requests = read_table(spark, folder, "report_requests")
    reports = rp.create_reports(requests, stored_posts(spark, folder), score_log(spark, folder))
    store = store or scratch_path(spark, "reports")
    _, rejected = rp.split_report_requests(requests)
    append_new(rejected, f"{store}/rejected_requests", "report_id")
    append_new(reports, f"{store}/reports", "report_id")
    written = spark.read.schema(reports.schema).parquet(f"{store}/reports")
    summaries = rp.report_summaries(written)
    if exists(spark, f"{store}/summaries"):
        summarised = spark.read.schema("value string, report_id string").text(f"{store}/summaries").select("report_id")
        summaries = summaries.join(summarised.distinct(), "report_id", "left_anti")
    # A folder for each report takes time but few bytes, so the number of tasks can't follow from the size.
    tasks = spark.sparkContext.defaultParallelism
    summaries.repartition(tasks, "report_id").write.mode("append").partitionBy("report_id").text(f"{store}/summaries")
    return written


def report_details(spark, folder):
    requests = read_table(spark, folder, "report_requests")
    reports = rp.create_reports(requests, stored_posts(spark, folder), score_log(spark, folder))
    return rp.report_details(reports, analysis_table(spark, folder))


def select_reports_of_analysis(spark, folder):
    return an.select_reports_of_analysis(read_table(spark, folder, "analyses"),
                                         read_table(spark, folder, "report_requests"))


def paginate_analyses(spark, folder, page: str | None = None):
    page_df = rp.paginate(analysis_table(spark, folder), ["created_at", "analysis_id"], page)
    return page_df.select("page_no", "position", "analysis_id", "name", "status")


# ------------------------------------------------------------------ analyses


def define_analyses(spark, folder):
    return analysis_table(spark, folder)


def route_posts_by_keywords(spark, folder):
    return an.route_posts_by_keywords(stored_posts(spark, folder), analysis_table(spark, folder))


def keyword_hit_counts(spark, folder):
    return an.keyword_hit_counts(stored_posts(spark, folder), analysis_table(spark, folder))


def analysis_overview(spark, folder):
    counts = rp.sentiment_counts(post_bank(spark, folder), F.max("received_at").alias("last_received"))
    return an.analysis_overview(analysis_table(spark, folder), counts)


def keyword_sentiment_counts(spark, folder):
    return an.keyword_sentiment_counts(post_bank(spark, folder), analysis_table(spark, folder))


def analysis_overlap(spark, folder):
    return an.analysis_overlap(stored_posts(spark, folder))


def suggest_keywords(spark, folder):
    """Word sets far more common in an analysis's posts than in those of the others."""
    return su.suggest_keywords(stored_posts(spark, folder), analysis_table(spark, folder))


def keyword_bursts(spark, folder):
    """Hours in which a keyword took a much larger share of all posts than usual."""
    return tr.keyword_bursts(src_feed.distinct_posts(stored_posts(spark, folder)), analysis_table(spark, folder))


def backtest_analyses(spark, folder):
    """Try each analysis's keywords on every stored post, to see what it would collect before it starts."""
    model = nb.load_model(trained_model_path(spark, folder))
    posts = stored_posts(spark, folder).select("analysis_id", "post_id", "text", "delivery_id")
    return an.backtest_analyses(posts, analysis_table(spark, folder), lambda texts: nb.predict_sentiment(texts, model))


# ------------------------------------------------------------------ upkeep of the post store


def recover_skipped_posts(spark, folder, store: str | None = None):
    """Store the English posts of payloads that held several messages, as pending.

    ``<store>/posts`` first gets the posts of the feed that it doesn't hold
    yet, then the recovered ones. A second run on the same store finds none.
    """
    store = store or scratch_path(spark, "recovery")
    posts = f"{store}/posts"
    append_new(stored_posts(spark, folder).select(*src_feed.POST_COLUMNS), posts, "analysis_id", "post_id")
    found = src_feed.skipped_posts(feed(spark, folder))
    stored = spark.read.parquet(posts).select("analysis_id", "post_id")
    recovered = publish(spark, found.join(stored, ["analysis_id", "post_id"], "left_anti"), "recovered",
                        base=f"{store}/recovered")
    append_new(recovered.select(*src_feed.POST_COLUMNS), posts, "analysis_id", "post_id")
    return recovered


def purge_deleted_posts(spark, folder, store: str | None = None):
    """Remove the posts that delete notices name, with their scores, and list them."""
    return purge_deleted(spark, stored_posts(spark, folder).select(*src_feed.POST_COLUMNS), score_log(spark, folder),
                         src_feed.delete_notices(feed(spark, folder)), store or scratch_path(spark, "purge"))


# ------------------------------------------------------------------ corpus


def load_labelled_corpus(spark, folder):
    """Accepted corpus rows; rejected rows go to a quarantine with a reason."""
    rows = read_table(spark, folder, "corpus_rows")
    src_corpus.corpus_rejects(rows).write.parquet(scratch_path(spark, "quarantine/corpus"))
    return src_corpus.load_labelled_corpus(rows)


def split_by_polarity(spark, folder):
    return co.split_by_polarity(corpus(spark, folder))


def binarize_labels(spark, folder):
    return co.binarize_labels(corpus(spark, folder))


def corpus_dataset_sizes(spark, folder):
    return co.dataset_sizes(read_table(spark, folder, "corpus_rows"), corpus(spark, folder))


def corpus_label_conflicts(spark, folder):
    return co.label_conflicts(corpus(spark, folder))


def index_labels(spark, folder):
    return co.index_labels(corpus(spark, folder))


def top_terms_by_polarity(spark, folder):
    return co.top_terms_by_polarity(co.binarize_labels(corpus(spark, folder)))


def export_corpus_by_class(spark, folder):
    lines = co.corpus_lines(corpus(spark, folder))
    co.export_by_class(lines, scratch_path(spark, "exports/corpus_by_class"))
    return lines


# ------------------------------------------------------------------ features


def term_frequencies(spark, folder):
    return fe.term_frequencies(tokens(spark, folder))


def hashed_term_frequencies(spark, folder):
    return fe.hashed_term_frequencies(tokens(spark, folder))


def tf_idf_weights(spark, folder):
    return fe.tf_idf_weights(tokens(spark, folder))


def plain_hashed_features(spark, folder):
    return fe.plain_hashed_features(corpus(spark, folder))


# ------------------------------------------------------------------ models


def binary_training(spark, folder) -> DataFrame:
    return nb.training_rows(co.binarize_labels(corpus(spark, folder)))


MODEL_NAME = "naive_bayes_hashed"


def _model_key(spark, folder) -> str:
    return models.fingerprint(spark, [table_path(folder, "corpus_rows")],
                              f"binary hashed tf-idf {fe.SCORING_FEATURES} {tokens_sql('text')}")


def fit_and_register_model(spark, folder) -> str:
    """Fit the hashed TF-IDF Naive Bayes model on the binary training rows,
    save it (training IDF included) as a new registered version and return
    its path."""
    model = nb.fit_naive_bayes(binary_training(spark, folder))
    return models.register(spark, model, MODEL_NAME, _model_key(spark, folder))


def trained_model_path(spark, folder) -> str:
    """Path of the saved model for the current corpus: the registered one
    when this corpus version already has one, else a newly fitted one."""
    return models.registered(spark, MODEL_NAME, _model_key(spark, folder)) or fit_and_register_model(spark, folder)


def train_naive_bayes_model(spark, folder):
    """Fit, save and register the model; return its parameter table."""
    fit_and_register_model(spark, folder)
    return nb.model_parameters(binary_training(spark, folder), "binary_label", [0, 1])


def score_stored_posts(spark, folder):
    model = nb.load_model(trained_model_path(spark, folder))
    posts = stored_posts(spark, folder).select("analysis_id", "post_id", "text")
    return nb.predict_sentiment(posts, model).select("analysis_id", "post_id", "sentiment")


def score_agreement_by_analysis(spark, folder):
    """Audit the score log against the saved model's current predictions."""
    return nb.score_agreement(post_bank(spark, folder), nb.load_model(trained_model_path(spark, folder)))


def test_rows(spark, folder) -> DataFrame:
    c = corpus(spark, folder)
    return c.where((F.col("dataset") == "test") & ~is_blank(F.col("text")))


def _scored_test_rows(spark, folder) -> DataFrame:
    model = nb.load_model(trained_model_path(spark, folder))
    return nb.predict_sentiment(test_rows(spark, folder).select("row_id", "label", "text"), model)


def evaluate_naive_bayes(spark, folder):
    return nb.binary_metrics(_scored_test_rows(spark, folder))


def confusion_counts(spark, folder):
    return nb.confusion_counts(_scored_test_rows(spark, folder))


def score_posts_tf_only(spark, folder):
    """Legacy scoring: raw hashed counts in 150,000 buckets, no IDF."""
    model = nb.fit_naive_bayes(binary_training(spark, folder), num_features=nb.TF_ONLY_FEATURES, use_idf=False)
    posts = stored_posts(spark, folder).select("analysis_id", "post_id", "text")
    return nb.predict_sentiment(posts, model).select("analysis_id", "post_id", "sentiment")


def train_naive_bayes_three_class(spark, folder):
    c = corpus(spark, folder)
    train = c.where((F.col("dataset") == "train") & ~is_blank(F.col("text"))).withColumn("cls", F.col("label") / 2)
    model = nb.fit_naive_bayes(train, label_col="cls")
    scored = nb.predict_sentiment(test_rows(spark, folder).select("row_id", "label", "text"), model)
    return scored.select("row_id", "label", (F.col("sentiment") * 2).cast("int").alias("predicted_label"))


def train_naive_bayes_vocab(spark, folder):
    """Naive Bayes over the exact training vocabulary, saved and reloaded."""
    train = binary_training(spark, folder)
    vocab = nb.top_vocabulary(nb.tokenizer_stage().transform(train))
    model = nb.fit_naive_bayes(train, vocabulary=vocab)
    path = nb.persist_model(model, scratch_path(spark, "models/naive_bayes_vocab"))
    posts = stored_posts(spark, folder).select("analysis_id", "post_id", "text")
    return nb.predict_sentiment(posts, nb.load_model(path)).select("analysis_id", "post_id", "sentiment")


def train_evaluate_from_csv(spark, train_path: str, test_path: str, model_base: str) -> DataFrame:
    """Train from a header CSV file or folder, save the model as the current
    version of ``model_base``, and evaluate it on a second such file."""
    def labelled(path: str) -> DataFrame:
        rows = src_corpus.read_labeled_csv(spark, path)
        return rows.where(F.col("label").isin(*src_corpus.POLARITY_NAMES) & ~is_blank(F.col("text")))

    train = labelled(train_path).where("label != 2").withColumn("binary_label", (F.col("label") == 4).cast("int"))
    path = models.save_version(spark, nb.fit_naive_bayes(train), model_base)
    metrics = nb.binary_metrics(nb.predict_sentiment(labelled(test_path), nb.load_model(path)))
    return metrics.select(F.lit(train.count()).cast("bigint").alias("train_rows"), "*")


def tune_naive_bayes(spark, folder, model_base: str | None = None):
    """Compare model settings by cross-validation; save the model with the best ones."""
    rows = binary_training(spark, folder)
    compared = publish(spark, cross_validate(rows), "tuning")
    best = compared.where("chosen").first()
    model = nb.fit_naive_bayes(rows, smoothing=best["smoothing"], min_doc_freq=best["min_doc_freq"])
    models.save_version(spark, model, model_base or scratch_path(spark, "models/tuned"))
    return compared


def update_and_evaluate(rows: DataFrame, test: DataFrame, model_base: str) -> DataFrame:
    """Fold new training rows into the model saved in ``model_base`` and test it: one row with its size and outcomes.

    ``rows`` has row_id, text and binary_label, ``test`` has row_id, text and label.
    """
    model, new_rows = update_counted_model(rows, model_base)
    metrics = nb.binary_metrics(model.predict(test, "row_id").join(test.select("row_id", "label"), "row_id"))
    return metrics.select(F.lit(new_rows).cast("bigint").alias("new_rows"), F.lit(sum(model.class_rows)).cast("bigint").alias("train_rows"),
                          "tp", "tn", "fp", "fn", "accuracy")


def calibrate_scores(spark, folder):
    """How likely each stored post is positive, by the saved model as calibrated on the test rows."""
    labelled = test_rows(spark, folder).where("label in (0, 4)").select("text", (F.col("label") == 4).cast("int").alias("positive"))
    posts = stored_posts(spark, folder).select("analysis_id", "post_id", "text")
    return cal.calibrated(posts, trained_model_path(spark, folder), labelled).select("analysis_id", "post_id", "probability")


def sentiment_drivers(spark, folder):
    return cal.sentiment_drivers(tokens(spark, folder), nb.load_model(trained_model_path(spark, folder)))


def detect_language(spark, folder):
    """Compare each post's language tag with the language of its text, learned from the documents."""
    model = la.learn_languages(read_table(spark, folder, "documents").select("text", "lang"))
    posts = publish(spark, src_feed.posts_in_any_language(feed(spark, folder)), "posts_in_any_language")
    return la.detect_language(posts, model).select("analysis_id", "post_id", F.col("lang").alias("tag"), "detected")


def train_evaluate_linear_svc(spark, folder):
    return linear_svc_metrics(binary_training(spark, folder), test_rows(spark, folder))


def train_evaluate_neural(spark, folder):
    return neural_metrics(corpus(spark, folder), test_rows(spark, folder))


def backfill_pending_scores(spark, folder, store: str | None = None):
    model_path = trained_model_path(spark, folder)
    return backfill_pending(spark, stored_posts(spark, folder), score_log(spark, folder), model_path,
                            store or scratch_path(spark, "backfill"))


# ------------------------------------------------------------------ lexicon and vectors


def read_lexicon(spark, folder):
    return lexicon(spark, folder)


def read_word_vectors(spark, folder):
    """Word vectors as a table; malformed lines are reported with line_no."""
    lines = read_table(spark, folder, "vector_lines")
    dims = src_lex.vector_dims(lines)
    src_lex.vector_rejects(lines, dims).write.parquet(scratch_path(spark, "quarantine/vectors"))
    return publish(spark, src_lex.read_word_vectors(lines, dims), "word_vectors")


def learn_word_vectors(spark, folder):
    """Vectors learned from the stored posts, published as a table like the pretrained ones."""
    posts = src_feed.distinct_posts(stored_posts(spark, folder)).where(~is_blank(F.col("text")))
    return publish(spark, learn_vectors(posts.select(tokenize("text").alias("tokens"))), "learned_word_vectors")


def attach_word_vectors(spark, folder):
    return lx.attach_word_vectors(tokens(spark, folder), word_vectors(spark, folder))


def word_similarity(spark, folder):
    return lx.word_similarity(tokens(spark, folder), word_vectors(spark, folder))


def lexicon_in_vocabulary(spark, folder):
    return lx.lexicon_in_vocabulary(lexicon(spark, folder), word_vectors(spark, folder))


def lexicon_polarity_words(spark, folder):
    return lx.lexicon_polarity_words(tokens(spark, folder), lexicon(spark, folder), word_vectors(spark, folder))


def lexicon_polarity_posts(spark, folder):
    return lx.lexicon_polarity_posts(tokens(spark, folder), lexicon(spark, folder), word_vectors(spark, folder))


def nearest_lexicon_word(spark, folder):
    return lx.nearest_lexicon_word(spark, lexicon(spark, folder), word_vectors(spark, folder))


def lexicon_hits_by_analysis(spark, folder):
    return lx.lexicon_hits_by_analysis(stored_posts(spark, folder), lexicon(spark, folder))


# ------------------------------------------------------------------ relay frames


def reassemble_frames(spark, folder):
    return fr.reassemble_frames(wire(spark, folder))


def decode_wire_posts(spark, folder):
    return fr.decode_frames(fr.reassemble_frames(wire(spark, folder)))


def frame_loss_audit(spark, folder):
    return fr.frame_loss_audit(wire(spark, folder))


def encode_frames(spark, folder):
    """Encode stored posts as frames and write them as text files."""
    encoded = fr.encode_frames(stored_posts(spark, folder))
    fr.write_frames(encoded, scratch_path(spark, "exports/frames"))
    return encoded
