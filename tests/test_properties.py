"""Laws that hold for any input."""

from __future__ import annotations
from hypothesis import strategies as st
from sentiscope.plans import jobs

TEXT = st.text(alphabet=st.characters(blacklist_characters="<\r", blacklist_categories=("Cs",)), max_size=40)


def test_count_laws(spark, folder):
    for r in jobs.sentiment_counts(spark, folder).collect():
        assert r["positive"] + r["negative"] <= r["processed"] <= r["total"]
    shares = jobs.sentiment_shares(spark, folder).collect()
    per = {}
    for r in shares:
        per.setdefault(r["analysis_id"], 0.0)
        per[r["analysis_id"]] += r["pct"] or 0.0
    assert all(abs(v - 100.0) <= 0.15 or v == 0.0 for v in per.values())
