"""Stock cover, forecasts and action results of the live feed."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from tillsight.operators import live as operators
from tillsight.plans import live

START = dt.datetime(2025, 3, 3)


def test_late_counts_do_not_replace_newer_ones(spark):
    rows = [(1, START, " East", "P", 4, 9), (2, START + dt.timedelta(days=1), "east", "P", 2, 6), (3, START, "EAST", "P", None, 1),
            (4, START + dt.timedelta(days=1), "east", "P", None, 5), (5, START, None, None, None, 7), (6, START, "west", "P", None, None)]
    feed = spark.createDataFrame(rows, "seq long, ts timestamp, region string, product_id string, orders int, inventory int")
    found = {(r.region, r.product_id): (r.on_hand, r.daily_demand, r.days_to_stockout, r.risk) for r in operators.live_stock_cover(feed).collect()}
    assert found == {("east", "P"): (5, 3.0, 1.7, "Critical"), (None, None): (7, None, None, "Unknown")}


def made_up_feed(spark):
    """Regular revenue with noise in segments that span weeks, days and hours."""
    rng, rows = random.Random(2), []
    for product, step, count in (("day", 86_400, 90), ("hour", 3_600, 24 * 12), ("quarter", 900, 96 * 2)):
        for i in range(count):
            at = START + dt.timedelta(seconds=i * step + rng.randint(0, 600))
            level = 100 + (60 if (at.weekday() if step == 86_400 else at.hour) % 7 >= 5 else 0)
            rows.append((at, " North", product, level + rng.gauss(0, 12)))
    rows += [(START, "north", "short", 5.0), (START + dt.timedelta(days=40), None, None, 5.0), (START, None, None, 5.0)]
    return spark.createDataFrame(rows, "ts timestamp, region string, product_id string, revenue double")


def test_forecasts_choose_their_buckets(spark):
    feed = made_up_feed(spark)
    whole = operators.segment_forecasts(feed).toPandas()
    assert whole.groupby("product_id").bucket.unique().explode().to_dict() == {"day": "D", "hour": "h", "quarter": "15min"}
    assert (whole.product_id.isna().sum(), "short" in set(whole.product_id)) == (41 + 10, False)
    assert ((0 <= whole.yhat_lower) & (whole.yhat_lower <= whole.yhat) & (whole.yhat <= whole.yhat_upper)).all()
    for product in ("day", "hour", "quarter"):
        series = whole[whole.product_id == product]
        past = series[series.y_actual.notna()]
        assert len(series) == len(past) + 10
        inside = ((past.y_actual >= past.yhat_lower) & (past.y_actual <= past.yhat_upper)).mean()
        assert 0.7 <= inside <= 0.9 and past.anomaly.mean() == pytest.approx(1 - inside)
        assert ((past.y_actual - past.yhat) ** 2).sum() < 0.7 * ((past.y_actual - past.y_actual.mean()) ** 2).sum()

    # what lies ahead of a shorter history is covered as well
    hits = []
    for product, step in (("day", 86_400), ("hour", 3_600), ("quarter", 900)):
        own = feed.where(F.col("product_id") == product)
        last = own.agg(F.max("ts")).first()[0]
        cut = dt.datetime.fromtimestamp((last.timestamp() // step - 9) * step)
        ahead = operators.segment_forecasts(own.where(F.col("ts") < F.lit(cut))).where("y_actual is null").toPandas().set_index("ds")
        actual = whole[(whole.product_id == product) & whole.y_actual.notna()].set_index("ds").y_actual
        joined = ahead.join(actual.rename("seen"), how="inner")
        hits += ((joined.seen >= joined.yhat_lower) & (joined.seen <= joined.yhat_upper)).tolist()
    assert len(hits) >= 25 and 0.6 <= sum(hits) / len(hits) <= 0.97
