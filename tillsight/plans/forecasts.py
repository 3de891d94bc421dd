"""Revenue forecasts and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.persist import materialize
from tillsight.operators import forecast
from tillsight.plans.common import order_lines, table

# Stand-in for a null segment value while series are keyed and joined.
_NULL_KEY = "\u0000null"


def forecast_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Daily revenue with an 80% band, ten days ahead."""
    lines = order_lines(spark, base).where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    series = forecast.daily_series(lines.withColumn("series", F.lit("all")), ["series"], "order_date", "amount")
    out = forecast.fit_and_forecast(series, ["series"], horizon=10)
    return out.drop("series").orderBy("ds")


def demand_forecast_per_segment(spark: SparkSession, base: str) -> DataFrame:
    """Fourteen-day forecasts for the six region-product segments with most revenue."""
    keys = ["region", "product_id"]
    lines = order_lines(spark, base).where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())
    lines = lines.select(forecast.segment_column("region"), forecast.segment_column("product_id"), "order_date", "amount")
    lines = materialize(lines)[0]
    top = forecast.top_segments(lines, keys, "amount", 6)
    chosen = lines.join(F.broadcast(top), keys)
    series = forecast.daily_series(chosen, keys, "order_date", "amount")
    series = materialize(series)[0]
    long_enough = series.groupBy(*keys).agg(F.count(F.lit(1)).alias("days")).where(F.col("days") >= 10).drop("days")
    out = forecast.fit_and_forecast(series.join(long_enough, keys), keys, horizon=14)
    return out.orderBy(*keys, "ds")


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Walk-forward backtest of the six largest live segments."""
    keys = ["region", "product_id"]
    live = table(spark, base, "live_ops").where(F.col("ts").isNotNull())
    top = forecast.top_segments(table(spark, base, "live_ops"), keys, "revenue", 6)
    tagged = [F.coalesce(F.col(k), F.lit(_NULL_KEY)).alias(k) for k in keys]
    chosen = live.select(*tagged, "ts", F.coalesce("revenue", F.lit(0.0)).alias("revenue")).join(
        F.broadcast(top.select(*tagged)), keys
    )
    series = forecast.daily_series(chosen, keys, "ts", "revenue")
    out = forecast.backtest(series, keys, horizon=3, folds=3, min_train=14)
    untag = [F.when(F.col(k) == _NULL_KEY, F.lit(None)).otherwise(F.col(k)).alias(k) for k in keys]
    return out.select(*untag, "n_folds", "points", "mape", "smape", "rmse")
