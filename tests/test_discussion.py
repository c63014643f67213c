"""Sessions, influence, suggested keywords, bursts and changes of mood against plain-Python statements."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sentiscope.operators import authors, suggestions, trends
from sentiscope.plans import jobs
from tests import brute
from tests.compare import assert_same_rows
from tests.test_brute_force import table

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def stored(folder):
    return brute.stored_posts(table(folder, "feed_messages"))


@pytest.fixture(scope="module")
def once(stored):
    """Each post's smallest delivery, by post_id."""
    best = {}
    for (_, post), r in stored.items():
        if post not in best or r["delivery_id"] < best[post]["delivery_id"]:
            best[post] = r
    return best


@pytest.fixture(scope="module")
def scores(folder):
    versions = {}
    for w in table(folder, "score_writes"):
        key, version = (w["analysis_id"], w["post_id"]), (w["run_id"], w["batch_id"])
        if key not in versions or version > versions[key][0]:
            versions[key] = version, w["sentiment"]
    return {k: s for k, (_, s) in versions.items()}


def created(row):
    try:
        return dt.datetime.strptime(row["created_at"], "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def hour_of(row):
    at = created(row)
    return at and at.replace(minute=0, second=0)


def test_author_sessions(spark, folder, stored, scores):
    posts = defaultdict(list)
    for k, r in stored.items():
        if r["author_id"] is not None and created(r):
            posts[k[0], r["author_id"]].append((created(r), scores.get(k, -2.0)))
    expected = []
    for key, rows in posts.items():
        sessions = []
        for at, sentiment in sorted(rows):
            if not sessions or at - sessions[-1][-1][0] >= dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append((at, sentiment))
        for s in sessions:
            n = Counter(x for _, x in s)
            expected.append((*key, s[0][0], s[-1][0], len(s), n[1.0], n[0.0], n[-2.0]))
    assert_same_rows(jobs.author_sessions(spark, folder).collect(), expected)


def test_a_pause_of_exactly_half_an_hour_ends_a_session(spark):
    times = ["Mon Mar 02 10:00:00 +0000 2026", "Mon Mar 02 10:29:59 +0000 2026", "Mon Mar 02 10:59:59 +0000 2026",
             "Mon Mar 02 10:29:59 +0000 2026", None]
    rows = spark.createDataFrame([("a", "x", t, 1.0) for t in times] + [("a", None, times[0], 0.0)],
                                 "analysis_id string, author_id string, created_at_text string, sentiment double")
    assert sorted(r.posts for r in authors.author_sessions(rows).collect()) == [1, 3]


def influence(posts):
    """Influence by solving the linear equations directly."""
    links, n = defaultdict(Counter), Counter()
    for author, text in posts:
        n[author] += 1
        for name in {m.lower() for m in re.findall(r"(?<![^\W_])(?<!_)@([A-Za-z0-9_]+)", text)} - {author}:
            links[author][name] += 1
    names = sorted(set(n) | {b for c in links.values() for b in c})
    place = {a: i for i, a in enumerate(names)}
    m = np.full((len(names), len(names)), 1 / len(names))
    for a, c in links.items():
        m[:, place[a]] = 0
        for b, k in c.items():
            m[place[b], place[a]] = k / c.total()
    x = np.linalg.solve(np.eye(len(names)) - 0.85 * m, np.full(len(names), 0.15 / len(names)))
    return {a: (n[a], sum(a in c for c in links.values()), x[place[a]]) for a in names}


def check_influence(found, expected):
    assert {r.account: (r.posts, r.mentioned_by) for r in found} == {a: v[:2] for a, v in expected.items()}
    assert all(math.isclose(r.influence, expected[r.account][2], rel_tol=1e-3) for r in found)


def test_mention_influence(spark, sf0001):
    best = {}
    for (_, post), r in brute.stored_posts(table(sf0001, "feed_messages")).items():
        if post not in best or r["delivery_id"] < best[post]["delivery_id"]:
            best[post] = r
    said = [((json.loads(r["payload"]).get("user") or {}).get("screen_name"), r["text"]) for r in best.values()]
    check_influence(jobs.mention_influence(spark, sf0001).collect(), influence([(a.lower(), t) for a, t in said if a is not None]))


def test_influence_in_a_circle(spark):
    # made up: a closed circle, a mention of oneself, a repeated mention and an e-mail address
    said = [("Ann", "@bob @BOB hi"), ("bob", "@cy"), ("cy", "@ann @cy"), ("dee", "mail x@ann.org, .@bob!"), ("eve", ""), ("ann", "@dee")]
    rows = spark.createDataFrame([(json.dumps({"user": {"screen_name": a}}), t) for a, t in said] + [("{}", "@ann")], "raw_json string, text string")
    check_influence(authors.mention_influence(rows).collect(), influence([(a.lower(), t) for a, t in said]))
    assert authors.mention_influence(rows.limit(0)).count() == 0


def test_suggest_keywords(spark, folder, stored, once):
    stop = brute.STOP | {"rt"}
    held = {p: frozenset(brute.words(re.sub(r"@\S+", "", re.sub(r"(?:www\.|https?://)\S+", "", r["text"].lower())))) - stop for p, r in once.items()}
    own_posts = defaultdict(set)
    for a, p in stored:
        own_posts[a].add(p)
    keywords = {r["analysis_id"]: [set(brute.phrase_words(k)) for k in r["keywords_text"].split(",")] for r in table(folder, "analyses")}
    expected = []
    for a, own in own_posts.items():
        least = max(5, len(own) / 100)
        single = {w for w, n in Counter(w for p in own for w in held[p]).items() if n >= least}
        counts = Counter(c for p in own for k in (1, 2, 3) for c in itertools.combinations(sorted(held[p] & single), k))
        ranked, rest = [], len(held) - len(own)
        for words, n in counts.items():
            if n < least or any(k and k <= set(words) for k in keywords.get(a, [])):
                continue
            other = sum(set(words) <= held[p] for p in held) - n
            if other * len(own) >= n * rest:
                continue
            score = 0
            for o, row, column in ((n, n + other, len(own)), (other, n + other, rest), (len(own) - n, len(held) - n - other, len(own)),
                                   (rest - other, len(held) - n - other, rest)):
                score += 2 * o * math.log(o * len(held) / (row * column)) if o else 0
            ranked.append((-round(score, 6), " ".join(words), n, other))
        expected += [(a, i, w, n, o, -s) for i, (s, w, n, o) in enumerate(sorted(ranked)[:10], 1)]
    assert expected
    found = jobs.suggest_keywords(spark, folder).collect()
    assert_same_rows([r[:5] for r in found], [r[:5] for r in expected])
    assert_same_rows(found, expected, digits=4)


def test_suggestions_for_a_single_analysis(spark):
    posts = spark.createDataFrame([("a", str(i), "good coffee", i) for i in range(9)], "analysis_id string, post_id string, text string, delivery_id long")
    analyses = spark.createDataFrame([("a", ["tea"])], "analysis_id string, keywords array<string>")
    assert suggestions.suggest_keywords(posts, analyses).count() == 0  # there are no other posts to compare with
    assert suggestions.suggest_keywords(posts.limit(0), analyses).count() == 0


def cost(counts, rates):
    return -sum(c * math.log(r) for c, r in zip(counts, rates) if c)


def burst_cost(matching, posts, states):
    rate = sum(matching) / sum(posts)
    rates = {False: rate, True: min(2 * rate, (1 + rate) / 2)}
    total = sum(cost((r, d - r), (rates[s], 1 - rates[s])) for r, d, s in zip(matching, posts, states))
    return total + math.log(len(posts)) * sum(s and not b for b, s in zip([False, *states], states))


def test_burst_states_are_the_cheapest():
    random = np.random.default_rng(5)
    for _ in range(60):
        posts = random.integers(0, 30, 9)
        posts[0] += 1
        matching = random.binomial(posts, random.choice([0.05, 0.1, 0.7], 9))
        matching[0] = max(matching[0], 1)
        found = trends.burst_states(matching, posts, np.ones(9, dtype=int))
        best = min((round(burst_cost(matching, posts, s), 9), sum(s)) for s in itertools.product([False, True], repeat=9))
        assert (round(burst_cost(matching, posts, found), 9), sum(found)) == best


def test_keyword_bursts(spark, folder, once):
    posts = [(hour_of(r), brute.words(r["text"])) for r in once.values() if hour_of(r)]
    hours = [min(posts, key=lambda p: p[0])[0] + i * HOUR for i in range((max(p[0] for p in posts) - min(p[0] for p in posts)) // HOUR + 1)]
    all_posts = Counter(h for h, _ in posts)
    phrases = {" ".join(brute.phrase_words(k)) for r in table(folder, "analyses") for k in r["keywords_text"].split(",")} - {""}
    found = defaultdict(list)
    for r in jobs.keyword_bursts(spark, folder).orderBy("first_hour").collect():
        found[r.phrase].append(r)
    for phrase in phrases:
        matching = Counter(h for h, words in posts if set(phrase.split()) <= words)
        assert bool(matching) == (phrase in found)
        if not matching:
            continue
        states = []
        for r in found[phrase]:
            span = hours[len(states):len(states) + (r.last_hour - r.first_hour) // HOUR + 1]
            assert (r.first_hour, r.last_hour) == (span[0], span[-1]) and (not states or states[-1] != r.burst)
            assert (r.matching, r.posts) == (sum(matching[h] for h in span), sum(all_posts[h] for h in span))
            states += [r.burst] * len(span)
        counts = [matching[h] for h in hours], [all_posts[h] for h in hours]
        expected = trends.burst_states(*map(np.array, counts), np.ones(len(hours), dtype=int))
        assert math.isclose(burst_cost(*counts, states), burst_cost(*counts, expected), rel_tol=1e-9)
    assert set(found) <= phrases


def period_cost(positive, negative, firsts):
    ends = [*firsts[1:], len(positive)]
    total = math.log(sum(positive) + sum(negative)) * (len(firsts) - 1)
    for a, b in zip(firsts, ends):
        p, q = sum(positive[a:b]), sum(negative[a:b])
        total += cost((p, q), (p / (p + q), q / (p + q)))
    return total


def test_steady_periods_are_the_cheapest():
    random = np.random.default_rng(6)
    for _ in range(60):
        positive, negative = random.integers(0, 12, 9) * random.integers(0, 2, 9), random.integers(1, 9, 9)
        found = trends.steady_periods(positive, negative)
        ways = [[0, *c] for k in range(9) for c in itertools.combinations(range(1, 9), k)]
        best = min((round(period_cost(positive, negative, w), 9), len(w)) for w in ways)
        assert (round(period_cost(positive, negative, found), 9), len(found)) == best
        assert trends.steady_periods(negative, positive) == found


def test_sentiment_change_points(spark, folder, stored, scores):
    hourly = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for k, r in stored.items():
        if hour_of(r) and scores.get(k) in (0.0, 1.0):
            hourly[k[0]][hour_of(r)][scores[k] == 0.0] += 1
    found = defaultdict(list)
    for r in jobs.sentiment_change_points(spark, folder).orderBy("first_hour").collect():
        found[r.analysis_id].append(r)
    assert set(found) == set(hourly)
    for a, periods in found.items():
        hours = sorted(hourly[a])
        positive, negative = ([hourly[a][h][i] for h in hours] for i in (0, 1))
        firsts = [hours.index(r.first_hour) for r in periods]
        for r, i, j in zip(periods, firsts, [*firsts[1:], len(hours)]):
            p, q = sum(positive[i:j]), sum(negative[i:j])
            assert (r.last_hour, r.positive, r.negative) == (hours[j - 1], p, q) and math.isclose(r.positive_pct, 100 * p / (p + q))
        # Without pruning: the least cost up to each hour.
        p, q, least = np.cumsum([0, *positive]), np.cumsum([0, *negative]), [-math.log(sum(positive) + sum(negative))]
        for end in range(1, len(hours) + 1):
            x, y = p[end] - p[:end], q[end] - q[:end]
            costs = least + trends._log_cost(x, x / (x + y)) + trends._log_cost(y, y / (x + y)) - least[0]
            least.append(costs.min())
        assert firsts[0] == 0 and math.isclose(period_cost(positive, negative, firsts), least[-1], rel_tol=1e-9, abs_tol=1e-9)


def test_bursts_and_sessions_of_an_empty_feed(spark):
    analyses = spark.createDataFrame([("a", ["tea"])], "analysis_id string, keywords array<string>")
    posts = spark.createDataFrame([], "post_id string, text string, created_at_text string")
    assert trends.keyword_bursts(posts, analyses).count() == 0
    bank = spark.createDataFrame([], "analysis_id string, author_id string, created_at_text string, sentiment double")
    assert authors.author_sessions(bank).count() == 0


def test_suggestions_list_the_sets_of_a_post_once(spark, monkeypatch):
    listed, publish = [], suggestions.publish

    def publish_and_note(session, rows, name):
        rows = publish(session, rows, name)
        if name == "longer_word_sets":
            listed.append(rows.count())
        return rows

    monkeypatch.setattr(suggestions, "publish", publish_and_note)
    posts = spark.createDataFrame([(a, str(i), "green lantern glows" if a != "c" else "harbour", i) for a, i in
                                   [*((a, i) for a in "ab" for i in range(6)), *(("c", i) for i in range(10, 20))]],
                                  "analysis_id string, post_id string, text string, delivery_id bigint")
    analyses = spark.createDataFrame([("a", ["lantern"]), ("b", ["x"]), ("c", ["x"])], "analysis_id string, keywords array<string>")
    found = {(r.analysis_id, r.phrase, r.own, r.other) for r in suggestions.suggest_keywords(posts, analyses).collect()}
    phrases = ["green", "lantern", "glows", "green lantern", "glows green", "glows lantern", "glows green lantern"]
    assert found == {("a", p, 6, 0) for p in phrases if "lantern" not in p} | {("b", p, 6, 0) for p in phrases} | {("c", "harbour", 10, 0)}
    # Three pairs and one set of three words for each of six posts, though two analyses hold them.
    assert listed == [18, 6]
