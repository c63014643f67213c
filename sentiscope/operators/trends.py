"""What happened when: bursts of a keyword, and changes of an analysis's mood.

Posts are counted per hour by Spark. What is left of a keyword or an analysis
is at most one row per hour of its history, however many posts there are, and
one task finds the cheapest way to cut these hours into periods.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiscope.operators.analyses import analysis_phrases, words_of
from sentiscope.session import ship_by_value
from sentiscope.sources.feed import parse_created_at

ship_by_value(sys.modules[__name__])


def _log_cost(counts, rates):
    """-counts * ln(rates), where no count costs nothing."""
    return -np.where(counts > 0, counts * np.log(np.where(counts > 0, rates, 1.0)), 0.0)


# ------------------------------------------------------------------ keyword bursts


def burst_states(matching: np.ndarray, posts: np.ndarray, hours: np.ndarray) -> list[bool]:
    """Whether each stretch of time is part of a burst.

    A stretch has some hours, posts, and posts that match. Calm stretches match
    at the overall rate, bursts at twice that rate or halfway to 1, whichever
    is less. The states are the most likely ones when each burst's start costs
    ln(hours); of equally likely ones, those with the fewest hours in bursts.
    """
    rate, start = matching.sum() / posts.sum(), float(np.log(hours.sum()))
    calm_cost, burst_cost = (_log_cost(matching, p) + _log_cost(posts - matching, 1 - p)
                             for p in (rate, min(2 * rate, (1 + rate) / 2)))
    calm, burst, came_from = (0.0, 0), (np.inf, 0), []
    for c, b, n in zip(calm_cost.tolist(), burst_cost.tolist(), hours.tolist()):
        started = (calm[0] + start, calm[1])
        came_from.append((burst < calm, burst <= started))
        calm, burst = min(calm, burst), min(burst, started)
        calm, burst = (calm[0] + c, calm[1]), (burst[0] + b, burst[1] + n)
    states, state = [], burst < calm
    for before in reversed(came_from):
        states.append(state)
        state = before[state]
    return states[::-1]


def keyword_bursts(posts: DataFrame, analyses: DataFrame) -> DataFrame:
    """Calm and burst periods of every keyword phrase that some post matches.

    ``posts`` has post_id, text and created_at_text, each post once; those
    without a readable time are left out. Periods cover all hours from the
    first post to the last one, whatever it matches.
    """
    hour = F.floor(F.unix_seconds(parse_created_at(F.col("created_at_text"))) / 3600)
    timed = posts.select("post_id", "text", hour.alias("hour")).where("hour is not null")
    phrases = (analysis_phrases(analyses).select("phrase", "words", "n_words").dropDuplicates(["phrase"])
               .select("phrase", "n_words", F.explode("words").alias("word")))
    matching = (timed.select("post_id", "hour", F.explode(words_of(F.col("text"))).alias("word")).join(phrases, "word")
                .groupBy("post_id", "hour", "phrase", "n_words").agg(F.count("*").alias("found")).where("found = n_words")
                .groupBy("phrase", "hour").agg(F.count("*").alias("matching")))
    by_hour = timed.groupBy("hour").agg(F.count("*").alias("posts")).orderBy("hour").toPandas()  # one row per hour

    # Hours without posts between two others are one stretch.
    first = by_hour["hour"].to_numpy()
    gaps = first[:-1][np.diff(first) > 1] + 1
    starts = np.sort(np.concatenate([first, gaps]))
    lasts = np.append(starts[1:], starts[-1:] + 1) - 1
    posts_then = pd.Series(by_hour["posts"].to_numpy(), first).reindex(starts, fill_value=0).to_numpy()

    def periods(pdf: pd.DataFrame) -> pd.DataFrame:
        found = pd.Series(pdf["matching"].to_numpy(), pdf["hour"]).reindex(starts, fill_value=0).to_numpy()
        burst = np.array(burst_states(found, posts_then, lasts - starts + 1))
        begins = np.flatnonzero(np.append(True, burst[1:] != burst[:-1]))
        return pd.DataFrame({"phrase": pdf["phrase"].iloc[0], "first_hour": starts[begins], "last_hour": lasts[np.append(begins[1:], len(burst)) - 1],
                             "burst": burst[begins], "matching": np.add.reduceat(found, begins), "posts": np.add.reduceat(posts_then, begins)})

    found = matching.groupBy("phrase").applyInPandas(
        periods, "phrase string, first_hour bigint, last_hour bigint, burst boolean, matching bigint, posts bigint")
    return found.withColumns({c: F.timestamp_seconds(F.col(c) * 3600) for c in ("first_hour", "last_hour")})


# ------------------------------------------------------------------ changes of mood


def steady_periods(positive: np.ndarray, negative: np.ndarray) -> list[int]:
    """Where to cut hours into periods of steady sentiment: the first hour of each period.

    A period is as costly as its posts are unlikely under one common share of
    positive ones, and every cut costs ln(posts). Of all ways to cut, the
    cheapest is found; of equally cheap ones, one with the fewest cuts. A start
    that is already dearer than a new cut here can't win later and is dropped.
    """
    p, q = (np.concatenate([[0], np.cumsum(x)]) for x in (positive, negative))
    penalty, hours = np.log(p[-1] + q[-1]), len(positive)
    cost, cuts, start = np.zeros(hours + 1), np.zeros(hours + 1, dtype=int), np.zeros(hours + 1, dtype=int)
    cost[0], cuts[0] = -penalty, -1
    open_starts = np.array([0])
    for end in range(1, hours + 1):
        a, b = p[end] - p[open_starts], q[end] - q[open_starts]
        whole = cost[open_starts] + _log_cost(a, a / (a + b)) + _log_cost(b, b / (a + b))
        near = open_starts[whole <= whole.min() + 1e-11 * (1 + abs(whole.min()))]
        best = near[np.argmin(cuts[near])]
        start[end], cuts[end], cost[end] = best, cuts[best] + 1, whole.min() + penalty
        open_starts = np.append(open_starts[whole <= cost[end] + 1e-9 * (1 + abs(cost[end]))], end)
    firsts, at = [], hours
    while at:
        at = start[at]
        firsts.append(int(at))
    return firsts[::-1]


def _periods_of_analysis(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("hour", ignore_index=True)
    begins = np.array(steady_periods(pdf["positive"].to_numpy(), pdf["negative"].to_numpy()))
    hour, ends = pdf["hour"].to_numpy(), np.append(begins[1:], len(pdf)) - 1
    p, q = (np.add.reduceat(pdf[c].to_numpy(), begins) for c in ("positive", "negative"))
    return pd.DataFrame({"analysis_id": pdf["analysis_id"].iloc[0], "first_hour": hour[begins], "last_hour": hour[ends],
                         "positive": p, "negative": q, "positive_pct": 100 * p / (p + q)})


def sentiment_change_points(hourly: DataFrame) -> DataFrame:
    """Periods of steady sentiment of each analysis, from its positive and negative posts per hour.

    Hours without a scored post, and posts without an hour, don't count.
    """
    found = (hourly.where("hour is not null and positive + negative > 0")
             .select("analysis_id", F.unix_seconds("hour").alias("hour"), "positive", "negative")
             .groupBy("analysis_id").applyInPandas(_periods_of_analysis, "analysis_id string, first_hour bigint, last_hour bigint, "
                                                                         "positive bigint, negative bigint, positive_pct double"))
    return found.withColumns({c: F.timestamp_seconds(c) for c in ("first_hour", "last_hour")})
