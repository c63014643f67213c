"""Feed payloads: classification, stored posts and quarantine.

A delivery yields a stored post when its payload, apart from surrounding
white space, is exactly one JSON object whose ``id_str``, ``text`` and
``lang`` are present and not null, with ``lang`` equal to ``en``. Everything
else is rejected with the first reason that applies:

    blank, several_objects, not_json, notice, missing_field, not_english

The payload is parsed once, with an explicit schema, into an array of post
structs (see ``functions.jsonparse``); the same parse serves the stored posts,
the reject reasons, the language mix and the back-to-back object splitter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiscope.functions.jsonparse import object_texts, parse_object_sequence
from sentiscope.sources.tables import TRIGGER_BYTES

# Fields read from a post object. Values that aren't JSON strings are read as their text.
POST_FIELDS = "created_at string, id_str string, text string, lang string, user struct<id_str: string>"

# The fields that have to be JSON strings in a stored post.
STRING_FIELDS = ("id_str", "text", "lang")

# Found in every payload where such a field may have another value: one that begins neither with a quote nor like null,
# or an escaped ASCII character, which could hide the field's name.
_OTHER_VALUE = r'"(?:id_str|text|lang)"[ \t\r\n]*+:[ \t\r\n]*+[^"n]|\\u00[2-7]'

REJECT_REASONS = ("blank", "several_objects", "not_json", "notice", "missing_field", "not_english")


def strings_only(post: Column, payload: Column) -> Column:
    """The post with its id, text and language null unless they are JSON strings.

    Only payloads that may hold other values are parsed once more for their types.
    """
    def typed(value: Column) -> Column:
        strict = post
        for f in STRING_FIELDS:
            is_string = F.schema_of_variant(F.try_variant_get(value, f"$.{f}", "variant")) == "STRING"
            strict = strict.withField(f, F.when(is_string, post[f]))
        return strict
    return (F.when(post.isNotNull() & payload.rlike(_OTHER_VALUE), F.transform(F.array(F.try_parse_json(payload)), typed)[0])
            .otherwise(post))


def classify_feed(feed: DataFrame) -> DataFrame:
    """Add ``objects`` (parsed array), ``post`` (the single object or null) and
    ``reason`` (null when accepted) to every feed delivery."""
    payload = F.col("payload")
    objects, boundaries = parse_object_sequence(payload, POST_FIELDS)
    # The parse runs inside a generator: filters and projections on its
    # output cannot be pushed below it, so the optimizer never copies the
    # (expensive) parse into each predicate and field reference.
    df = feed.select("*", F.inline(F.array(F.struct(objects.alias("objects"), boundaries.alias("_boundaries")))))
    n = F.size("objects")
    complete = F.col("objects").isNotNull() & ~F.exists("objects", lambda o: o.isNull())
    single = F.when(complete & (n == 1) & (F.col("_boundaries") == 0), F.col("objects")[0])
    df = df.select("*", F.inline(F.array(F.struct(strings_only(single, payload).alias("post")))))
    p, keys = F.col("post"), F.json_object_keys(payload)
    notice = ~F.array_contains(keys, "id_str") & F.arrays_overlap(keys, F.array(F.lit("limit"), F.lit("delete")))
    reason = (
        F.when(payload.rlike(r"(?U)^\s*$"), F.lit("blank"))
        .when(complete & (F.col("_boundaries") > 0) & (n == F.col("_boundaries") + 1), F.lit("several_objects"))
        .when(p.isNull(), F.lit("not_json"))
        .when(p["id_str"].isNull(), F.when(notice, F.lit("notice")).otherwise(F.lit("missing_field")))
        .when(p["text"].isNull() | p["lang"].isNull(), F.lit("missing_field"))
        .when(p["lang"] != F.lit("en"), F.lit("not_english"))
    )
    return df.withColumn("reason", reason).drop("_boundaries")


def accepted_deliveries(feed: DataFrame) -> DataFrame:
    """Every accepted delivery, redeliveries included, with its parsed fields."""
    c = classify_feed(feed).where(F.col("reason").isNull())
    return c.select(
        "analysis_id", "delivery_id", "received_at", F.col("payload").alias("raw_json"),
        F.col("post.id_str").alias("post_id"), F.col("post.text").alias("text"),
        F.col("post.created_at").alias("created_at_text"),
        F.col("post.user.id_str").alias("author_id"))


def stored_posts(feed: DataFrame) -> DataFrame:
    """One row per (analysis_id, post_id): the accepted delivery with the
    smallest delivery_id. Extra parsed columns (created_at_text, author_id)
    ride along so later jobs never parse the payload again.

    The dedup is an aggregation with a map-side partial step, so redeliveries
    collapse before the shuffle and a hot analysis does not land in one task
    (the key includes the post id). Every column is an aggregate of its own,
    so a job only shuffles those that it uses.
    """
    kept = ["raw_json", "text", "received_at", "created_at_text", "author_id"]
    return (accepted_deliveries(feed).groupBy("analysis_id", "post_id")
            .agg(*[F.min_by(c, "delivery_id").alias(c) for c in kept], F.min("delivery_id").alias("delivery_id"))
            .select("analysis_id", "post_id", "raw_json", "text", "received_at", "delivery_id", "created_at_text",
                    "author_id"))


def posts_in_any_language(feed: DataFrame) -> DataFrame:
    """(analysis_id, post_id, text, lang) of every post with an id and a text, whatever its language tag, from its smallest delivery."""
    c = classify_feed(feed).where(F.col("post.id_str").isNotNull() & F.col("post.text").isNotNull())
    return (c.groupBy("analysis_id", F.col("post.id_str").alias("post_id"))
            .agg(*[F.min_by(f"post.{f}", "delivery_id").alias(f) for f in ("text", "lang")]))


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Each stored post once, however many analyses hold it: post_id, and text, raw_json and time of its smallest delivery."""
    return posts.groupBy("post_id").agg(*[F.min_by(c, "delivery_id").alias(c) for c in ("text", "raw_json", "created_at_text")])


POST_COLUMNS = ["analysis_id", "post_id", "raw_json", "text", "received_at", "delivery_id"]


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Deliveries that cannot yield a stored post, with the first reason."""
    return (classify_feed(feed).where(F.col("reason").isNotNull())
            .select("delivery_id", "analysis_id", "received_at", "reason"))


def split_concatenated_payloads(feed: DataFrame) -> DataFrame:
    """One row per object of payloads holding two or more objects back to back."""
    c = classify_feed(feed).where(F.col("reason") == "several_objects")
    return (c.select("delivery_id", "analysis_id", F.posexplode("objects").alias("pos", "o"))
             .select("delivery_id", "analysis_id", (F.col("pos") + 1).cast("int").alias("position"),
                     F.col("o.id_str").alias("post_id"), F.col("o.text").alias("text"),
                     F.col("o.lang").alias("lang")))


def skipped_posts(feed: DataFrame) -> DataFrame:
    """English posts inside payloads that hold several objects, which yield no
    stored post: one row per (analysis_id, post_id), from the smallest
    delivery and position, with the object's own characters as ``raw_json``."""
    c = classify_feed(feed).where(F.col("reason") == "several_objects")
    found = (c.select("analysis_id", "delivery_id", "received_at",
                      F.posexplode(F.arrays_zip("objects", object_texts(F.col("payload")).alias("texts"))).alias("pos", "o"))
             .withColumn("post", strings_only(F.col("o.objects"), F.col("o.texts")))
             .where((F.col("post.lang") == "en") & F.col("post.id_str").isNotNull() & F.col("post.text").isNotNull())
             .select("analysis_id", F.col("post.id_str").alias("post_id"), F.col("o.texts").alias("raw_json"),
                     F.col("post.text").alias("text"), "received_at", "delivery_id",
                     (F.col("pos") + 1).cast("int").alias("position")))
    kept = F.min_by(F.struct("raw_json", "text", "received_at", "delivery_id", "position"),
                    F.struct("delivery_id", "position"))
    return found.groupBy("analysis_id", "post_id").agg(kept.alias("kept")).select("analysis_id", "post_id", "kept.*")


def delete_notices(feed: DataFrame) -> DataFrame:
    """(post_id, notified_at): the posts that delete notices name, with the first notice's arrival."""
    notice = F.try_parse_json("payload")
    post_id = F.try_variant_get(notice, "$.delete.status.id_str", "variant")
    return (classify_feed(feed).where(F.col("reason") == "notice").select("received_at", post_id.alias("id"))
            .where(F.schema_of_variant("id") == "STRING")
            .groupBy(F.variant_get("id", "$", "string").alias("post_id")).agg(F.min("received_at").alias("notified_at")))


def is_blank(text: Column) -> Column:
    """A blank post: '' or exactly one space (two spaces are not blank)."""
    return text.isin("", " ")


def parse_created_at(created_at_text: Column) -> Column:
    """Read 'Mon Mar 02 00:27:57 +0000 2026' as an instant; null when unreadable.

    The weekday is skipped: Spark's parser does not accept day-name fields,
    and the weekday carries no information beyond the date.
    """
    rest = F.regexp_extract(created_at_text, r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$", 1)
    return F.try_to_timestamp(F.nullif(rest, F.lit("")), F.lit("MMM dd HH:mm:ss Z yyyy"))


def read_concatenated_json(spark, path: str, fields: str = POST_FIELDS):
    """Files holding JSON objects back to back (``{...}{...}``) as one row per
    object, in file order. Files are read whole and in parallel; string
    contents that look like boundaries are left alone."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    objects, _ = parse_object_sequence(F.col("value"), fields)
    parsed = files.select("file", F.inline(F.array(F.struct(objects.alias("objects")))))
    return parsed.select("file", F.posexplode("objects").alias("position", "o")).select("file", "position", "o.*")


def stream_lines(spark, path: str, by_source: bool = False, max_files_per_trigger: int | None = None):
    """An unbounded stream of text lines (column ``value``) from files arriving
    in ``path``, each with its file and the offset of the part of the file
    that it was read with. ``by_source`` reads folders ``<path>/source=<name>``
    and adds ``source``."""
    reader = spark.readStream.schema("value string, source string" if by_source else "value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(TRIGGER_BYTES))
    return reader.text(path).select("*", F.col("_metadata.file_path").alias("file"),
                                    F.col("_metadata.file_block_start").alias("part_start"))


def filter_language(posts: DataFrame, lang: str = "en", lang_col: str = "lang") -> DataFrame:
    """Rows whose language tag equals ``lang`` exactly (case-sensitive, no
    detection): 'EN' and 'en-gb' are not 'en'."""
    return posts.where(F.col(lang_col) == F.lit(lang))


def drop_blank(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text is not null, '' or one space (two spaces are kept)."""
    return posts.where(F.col(text_col).isNotNull() & ~is_blank(F.col(text_col)))
