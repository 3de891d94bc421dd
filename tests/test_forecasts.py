"""Forecast laws: non-negative ordered band, anomaly flag, fit quality and
coverage; backtest folds and errors against a direct recomputation."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, duck_rows, spark_rows
from tillsight.operators import forecast
from tillsight.plans import forecasts as q


def _laws(rows, horizon):
    hist = [r for r in rows if r["y_actual"] is not None]
    ahead = [r for r in rows if r["y_actual"] is None]
    assert len(ahead) == horizon
    for r in rows:
        assert 0 <= r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]
        outside = r["y_actual"] is not None and not (r["yhat_lower"] <= r["y_actual"] <= r["yhat_upper"])
        assert r["anomaly"] == outside
    mean = sum(r["y_actual"] for r in hist) / len(hist)
    mae = sum(abs(r["yhat"] - r["y_actual"]) for r in hist) / len(hist)
    assert mae <= sum(abs(mean - r["y_actual"]) for r in hist) / len(hist)
    inside = sum(not r["anomaly"] for r in hist) / len(hist)
    assert 0.6 <= inside <= 0.95
    return hist


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_revenue_laws(spark, root, folder):
    rows = spark_rows(q.forecast_revenue(spark, f"{root}/{folder}"))
    hist = _laws(rows, 10)
    days = [r["ds"] for r in rows]
    assert days == sorted(days) and len(set(days)) == len(days)
    if folder == "sf0.1":
        pos = [r for r in hist if r["y_actual"] > 0]
        assert sum(abs(r["yhat"] - r["y_actual"]) / r["y_actual"] for r in pos) / len(pos) < 0.25


def test_demand_forecast_per_segment_laws(spark, root):
    rows = spark_rows(q.demand_forecast_per_segment(spark, f"{root}/sf0.01"))
    segs = {}
    for r in rows:
        segs.setdefault((r["region"], r["product_id"]), []).append(r)
    assert 0 < len(segs) <= 6
    for seg_rows in segs.values():
        _laws(seg_rows, 14)


def test_backtest_folds_match_recount(spark, root):
    base = f"{root}/sf0.01"
    rows = spark_rows(q.forecast_backtest(spark, base))
    con = duck(base)
    top = duck_rows(con, """SELECT region, product_id FROM live_ops GROUP BY ALL
        ORDER BY coalesce(sum(revenue), 0) DESC, region NULLS FIRST, product_id NULLS FIRST LIMIT 6""")
    assert {(r["region"], r["product_id"]) for r in rows} == {(t["region"], t["product_id"]) for t in top}
    for r in rows:
        daily = duck_rows(con, f"""WITH d AS (SELECT CAST(ts AS DATE) AS ds, sum(coalesce(revenue, 0)) AS y FROM live_ops
              WHERE ts IS NOT NULL AND region = '{r["region"]}' AND product_id = '{r["product_id"]}' GROUP BY 1),
            s AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM d)
            SELECT coalesce(y, 0) AS y FROM s LEFT JOIN d USING (ds) ORDER BY s.ds""")
        y = [d["y"] for d in daily]
        kept = [k for k in range(3) if len(y) - (k + 1) * 3 >= 14
                and any(v != 0 for v in y[len(y) - (k + 1) * 3: len(y) - k * 3])]
        assert r["n_folds"] == len(kept) and r["points"] == 3 * len(kept)
        assert r["smape"] >= 0 and r["rmse"] >= 0


def test_backtest_regular_series_mape(spark):
    import datetime as dt
    import math
    import random

    from tillsight.operators import forecast

    # made-up regular series: 120 days of trend plus a weekly cycle with 5% noise
    rng = random.Random(42)
    start = dt.date(2025, 1, 1)
    rows = []
    for seg in ["A", "B"]:
        for d in range(120):
            base = 1000 + 8 * d + 150 * math.sin(2 * math.pi * d / 7)
            rows.append((seg, start + dt.timedelta(days=d), base * (1 + rng.gauss(0, 0.05))))
    series = spark.createDataFrame(rows, "seg string, ds date, y double")
    out = spark_rows(forecast.backtest(series, ["seg"], horizon=5, folds=3, min_train=14))
    assert len(out) == 2
    for r in out:
        assert r["n_folds"] == 3 and r["points"] == 15
        assert r["mape"] < 0.25


def test_series_are_computed_once(spark, scratch_dir):
    """Made-up daily revenue: level, weekdays, trend and band read the written series."""
    folder = f"{scratch_dir}/series-once"
    spark.range(40).select(
        F.lit("a").alias("shop"), F.expr("date_add(DATE'2025-01-01', cast(id AS int))").alias("ds"), (F.col("id") % 7).cast("double").alias("y")
    ).write.parquet(folder)
    out = forecast.fit_and_forecast(spark.read.parquet(folder), ["shop"], horizon=3)
    assert out.count() == 43
    assert not [file for file in out.inputFiles() if "series-once" in file]
