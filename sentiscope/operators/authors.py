"""Who speaks: sessions of busy authors, and influence in the network of mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.sinks.versioned import publish
from sentiscope.sources.feed import parse_created_at

# The longest pause within a session: just under 30 minutes.
PAUSE = "1799999999 microseconds"

# "@name", unless it goes on from a word, as in an e-mail address.
MENTION = r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]+)"

# Part of an account's influence that goes on to the accounts it mentions.
DAMPING = 0.85

# Influence is settled when a round adds less than this part to every account.
SETTLED = 1e-5


def author_sessions(bank: DataFrame) -> DataFrame:
    """Each author's posts under an analysis, grouped until a pause of 30 minutes, with their sentiment.

    Posts without an author or a readable time are left out. Posts of the same
    second are counted first, so that a very busy author is at most one row per
    second of the history when its sessions are formed.
    """
    s = F.col("sentiment")
    counts = ["posts", "positive", "negative", "pending"]
    seconds = (bank.select("analysis_id", "author_id", parse_created_at(F.col("created_at_text")).alias("at"), "sentiment")
               .where("author_id is not null and at is not null").groupBy("analysis_id", "author_id", "at")
               .agg(F.count(F.lit(1)).alias("posts"), F.count_if(s == 1.0).alias("positive"),
                    F.count_if(s == 0.0).alias("negative"), F.count_if(s == -2.0).alias("pending")))
    return (seconds.groupBy("analysis_id", "author_id", F.session_window("at", PAUSE))
            .agg(F.min("at").alias("session_start"), F.max("at").alias("session_end"), *[F.sum(c).alias(c) for c in counts])
            .drop("session_window"))


def mentions(posts: DataFrame) -> DataFrame:
    """(author, account, n): how many posts of an author mention another account."""
    names = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(MENTION), 1), lambda name: F.lower(name)))
    return (posts.select("author", F.explode(names).alias("account")).where("author != account")
            .groupBy("author", "account").agg(F.count(F.lit(1)).alias("n")))


def mention_influence(posts: DataFrame) -> DataFrame:
    """Influence of every author and mentioned account; all influence adds up to 1.

    ``posts`` has raw_json and text, each post once. An account passes 85 % of
    its influence on to those it mentions, by how many of its posts do; the
    rest, and all of accounts that mention nobody, goes to everyone alike. What
    goes to everyone only scales the result, so each round just follows the
    mentions one step further and the sum is brought to 1 at the end. Rounds
    are written as tables, so a lost executor repeats one round at most.
    """
    spark = posts.sparkSession
    written = posts.select(F.lower(F.get_json_object("raw_json", "$.user.screen_name")).alias("author"), "text").where("author is not null")
    links = publish(spark, mentions(written), "mentions")
    given = links.groupBy("author").agg(F.sum("n").alias("given"))
    shares = publish(spark, links.join(given, "author").select("author", "account", (DAMPING * F.col("n") / F.col("given")).alias("share")),
                     "mention_shares")
    counts = (written.groupBy(F.col("author").alias("account")).agg(F.count(F.lit(1)).alias("posts"), F.lit(0).cast("bigint").alias("mentioned_by"))
              .unionAll(links.groupBy("account").agg(F.lit(0).cast("bigint"), F.count(F.lit(1))))
              .groupBy("account").agg(F.sum("posts").alias("posts"), F.sum("mentioned_by").alias("mentioned_by")))
    accounts = publish(spark, counts.withColumns({"step": F.lit(1.0), "influence": F.lit(1.0)}), "mention_influence")
    while (accounts.agg(F.max(F.col("step") / F.col("influence"))).first()[0] or 0.0) > SETTLED:
        passed = (shares.join(accounts.where("step > 0").select(F.col("account").alias("author"), "step"), "author")
                  .groupBy("account").agg(F.sum(F.col("share") * F.col("step")).alias("passed")))
        step = F.coalesce("passed", F.lit(0.0))
        accounts = publish(spark, accounts.join(passed, "account", "left")
                           .select("account", "posts", "mentioned_by", step.alias("step"), (F.col("influence") + step).alias("influence")),
                           "mention_influence")
    total = accounts.agg(F.sum("influence")).first()[0]
    return accounts.select("account", "posts", "mentioned_by", (F.col("influence") / F.lit(total)).alias("influence"))
