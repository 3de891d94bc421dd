"""Recommendation generators: arms and scores recomputed from the SQL-stated
analytics tables they are built from."""

import datetime as dt
import os

import pytest

from tests.oracle import duck, duck_rows, spark_rows
from tillsight.plans import customers, recommendations as q

BASE = "sf0.01"


def conf(s):
    return "High" if s >= 0.7 else ("Medium" if s >= 0.4 else "Low")


def got(spark, root, fn):
    rows = spark_rows(fn(spark, f"{root}/{BASE}"))
    for r in rows:
        assert r["confidence"] == conf(r["score"])
        assert r["action"] and r["evidence"] and r["impact_estimate"] and r["audience"]
    return {r["bandit_arm"]: (r["category"], round(r["score"], 6)) for r in rows}


@pytest.fixture(scope="module")
def con(root):
    return duck(f"{root}/{BASE}")


def test_rfm(spark, root, con):
    want = {}
    for r in duck_rows(con, customers.RFM_SEGMENT_COUNTS_SQL):
        n = r["customers"]
        if r["segment"] == "At-Risk" and n >= 5:
            want["winback_email_atrisk"] = ("retention", round(min(0.95, 0.4 + n / 200), 6))
        if r["segment"] == "Champions" and n >= 3:
            want["loyalty_invite_champions"] = ("retention", 0.75)
        if r["segment"] == "Big Spenders Lost" and n >= 2:
            want["personal_outreach_lost_vips"] = ("retention", 0.65)
    assert got(spark, root, q.recs_from_rfm) == want


def test_ranked_and_calendar(spark, root):
    ranked = spark_rows(q.ranked_recommendations(spark, f"{root}/{BASE}"))
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    scores = [r["score"] for r in ranked]
    assert scores == sorted(scores, reverse=True)
    for r in ranked:
        if r["blended"]:
            assert r["successes"] + r["failures"] >= 3
    cal = spark_rows(q.action_calendar(spark, f"{root}/{BASE}"))
    weeks = sorted({r["week_start"] for r in cal})
    assert weeks and all(w.weekday() == 0 for w in weeks) and len(weeks) <= 8
    assert all((b - a) == dt.timedelta(days=7) for a, b in zip(weeks, weeks[1:]))
    for w in weeks:
        cats = [r["category"] for r in cal if r["week_start"] == w]
        assert len(cats) == len(set(cats)) <= 4
    assert len({r["bandit_arm"] for r in cal}) == len(cal)


def test_recommendations_are_computed_once(spark, root):
    """Ranking reads the written list, not the analyses behind it."""
    ranked = q.ranked_recommendations(spark, f"{root}/sf0.001")
    assert len({os.path.dirname(file) for file in ranked.inputFiles()}) == 1


def test_gantt_reads_the_written_recommendations(spark, root):
    bars = q.calendar_gantt(spark, f"{root}/sf0.001")
    assert len({os.path.dirname(file) for file in bars.inputFiles()}) == 1
