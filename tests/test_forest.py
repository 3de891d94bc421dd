"""Isolation-forest scores: an injected spike ranks first, small segments fall
back to z-scores, and the scores are reproducible."""

import random

from tests.oracle import spark_rows
from tillsight.operators.forest import isolation_forest_scores

SCHEMA = "seq long, region string, product_id string, orders int, inventory int, revenue double"


def _feed(spark):
    # made-up live rows: two steady segments, one spike, one small segment
    rng = random.Random(7)
    rows, seq = [], 0
    for region, product in [("East", "P1"), ("West", "P2")]:
        for _ in range(120):
            seq += 1
            rows.append((seq, region, product, rng.randint(3, 9), rng.randint(80, 120), rng.gauss(500, 40)))
    rows.append((seq + 1, "East", "P1", 6, 100, 5000.0))
    for i in range(12):
        rows.append((seq + 2 + i, None, "P3", 5, 50, 100.0 + i))
    return spark.createDataFrame(rows, SCHEMA)


def test_spike_first_and_fallback(spark):
    out = spark_rows(isolation_forest_scores(_feed(spark)))
    revenue = sorted((r for r in out if r["metric"] == "revenue" and r["method"] == "forest"),
                     key=lambda r: -r["score"])
    assert revenue[0]["value"] == 5000.0 and revenue[0]["is_anomaly"]
    small = [r for r in out if r["product_id"] == "P3" and r["metric"] == "revenue"]
    assert small and all(r["method"] == "zscore" for r in small)
    assert {r["method"] for r in out if r["product_id"] == "P3" and r["metric"] == "orders"} == {"none"}


def test_reproducible(spark):
    a = {(r["seq"], r["metric"]): r["score"] for r in spark_rows(isolation_forest_scores(_feed(spark)))}
    b = {(r["seq"], r["metric"]): r["score"] for r in spark_rows(isolation_forest_scores(_feed(spark)))}
    assert a == b
