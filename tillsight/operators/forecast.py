"""Daily revenue forecasts with an 80% band, per series, and walk-forward
backtests.

Model (additive, per series): level = 7-day centred moving average of the
daily values; weekday effect = mean of (value - level) per weekday; fitted
value = level + weekday effect. Forecast days extend a straight line fitted to
the last ``trend_days`` de-seasonalised days, plus the weekday effect. The band
adds the 10% and 90% quantiles of the history residuals (80% nominal
coverage). Values and band are clipped at 0.

Everything is windows and aggregates partitioned by the series key over one
row per day, so the work per series is bounded by its number of days, and any
number of series (segments, backtest folds) is fitted in the same job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import utc_day
from tillsight.functions.persist import materialize


def daily_series(rows: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """Sum of ``value`` per key and UTC day, every day from the key's first to
    last day present (missing days as 0)."""
    daily = rows.groupBy(*keys, utc_day(ts).alias("ds")).agg(F.sum(value).alias("y"))
    bounds = daily.groupBy(*keys).agg(F.min("ds").alias("d0"), F.max("ds").alias("d1"))
    spine = bounds.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.explode(F.sequence("d0", "d1")).alias("_s_ds"))
    cond = [F.col(f"_s_{k}").eqNullSafe(F.col(k)) for k in keys] + [F.col("_s_ds") == F.col("ds")]
    return spine.join(daily, cond, "left").select(
        *[F.col(f"_s_{k}").alias(k) for k in keys], F.col("_s_ds").alias("ds"), F.coalesce(F.col("y"), F.lit(0.0)).alias("y")
    )


def fit_and_forecast(series: DataFrame, keys: list[str], horizon: int, trend_days: int = 28) -> DataFrame:
    """For every series (``keys``, ds, y): fitted history rows and ``horizon``
    forecast rows with yhat, yhat_lower, yhat_upper (y_actual null ahead).

    The series are written once, as level, weekdays, trend and band each read them."""
    series = materialize(series)[0]
    by_key = Window.partitionBy(*keys).orderBy("ds")
    t = F.datediff("ds", F.lit("1970-01-01"))
    hist = series.withColumn("t", t).withColumn("dow", F.weekday("ds"))
    hist = hist.withColumn("level", F.avg("y").over(by_key.rowsBetween(-3, 3)))
    effects = hist.groupBy(*keys, "dow").agg(F.avg(F.col("y") - F.col("level")).alias("s"))
    hist = hist.join(effects, [*keys, "dow"]).withColumn("fit", F.col("level") + F.col("s"))

    last = hist.groupBy(*keys).agg(F.max("t").alias("t_end"))
    recent = hist.join(last, keys).where(F.col("t") > F.col("t_end") - trend_days)
    line = recent.groupBy(*keys).agg(
        F.regr_slope(F.col("y") - F.col("s"), F.col("t")).alias("b"),
        F.regr_intercept(F.col("y") - F.col("s"), F.col("t")).alias("a"),
        F.avg(F.col("y") - F.col("s")).alias("mean_d"),
        F.max("t").alias("t_end"),
        F.max("ds").alias("ds_end"),
    )
    band = hist.groupBy(*keys).agg(
        F.percentile_approx(F.col("y") - F.col("fit"), [0.1, 0.9], 10_000).alias("q")
    ).select(*keys, F.col("q")[0].alias("q_lo"), F.col("q")[1].alias("q_hi"))

    future = line.select(
        *keys, "a", "b", "mean_d", "t_end",
        F.explode(F.sequence(F.date_add("ds_end", 1), F.date_add("ds_end", horizon))).alias("ds"),
    ).withColumn("t", t).withColumn("dow", F.weekday("ds"))
    future = future.join(effects, [*keys, "dow"], "left").select(
        *keys, "ds",
        F.lit(None).cast("double").alias("y"),
        (F.coalesce(F.col("a") + F.col("b") * F.col("t"), F.col("mean_d")) + F.coalesce(F.col("s"), F.lit(0.0))).alias("fit"),
    )
    both = hist.select(*keys, "ds", "y", "fit").unionByName(future).join(band, keys)
    yhat = F.greatest(F.col("fit"), F.lit(0.0))
    lo = F.least(F.greatest(F.col("fit") + F.col("q_lo"), F.lit(0.0)), yhat)
    hi = F.greatest(F.col("fit") + F.col("q_hi"), yhat)
    out = both.select(
        *keys, "ds", F.col("y").alias("y_actual"), yhat.alias("yhat"), lo.alias("yhat_lower"), hi.alias("yhat_upper"),
    )
    outside = (F.col("y_actual") < F.col("yhat_lower")) | (F.col("y_actual") > F.col("yhat_upper"))
    return out.withColumn("anomaly", F.coalesce(outside, F.lit(False)))


def top_segments(rows: DataFrame, keys: list[str], value: str, k: int) -> DataFrame:
    """The k key combinations with most summed ``value`` (ties by keys,
    nulls first)."""
    totals = rows.groupBy(*keys).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("_total"))
    return totals.orderBy(F.col("_total").desc(), *[F.col(c).asc_nulls_first() for c in keys]).limit(k).select(*keys)


def backtest(series: DataFrame, keys: list[str], horizon: int = 3, folds: int = 3, min_train: int = 14) -> DataFrame:
    """Walk-forward backtest per series: fold k trains on the days before
    cutoff = n - (k + 1) * horizon and forecasts the next ``horizon`` days;
    folds with cutoff < ``min_train`` or all-zero actuals are left out. Errors
    are pooled over the kept points of all folds."""
    w = Window.partitionBy(*keys).orderBy("ds")
    indexed = series.withColumn("i", F.row_number().over(w) - 1).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )
    with_folds = indexed.select("*", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    with_folds = with_folds.withColumn("cutoff", F.col("n") - (F.col("fold") + 1) * horizon).where(
        F.col("cutoff") >= min_train
    )
    train = with_folds.where(F.col("i") < F.col("cutoff")).select(*keys, "fold", "ds", "y")
    fk = [*keys, "fold"]
    actual = with_folds.where((F.col("i") >= F.col("cutoff")) & (F.col("i") < F.col("cutoff") + horizon)).select(
        *[F.col(k).alias(f"_a_{k}") for k in fk], F.col("ds").alias("_a_ds"), F.col("y").alias("y_true")
    )
    predicted = fit_and_forecast(train, fk, horizon).where(F.col("y_actual").isNull())
    cond = [F.col(k).eqNullSafe(F.col(f"_a_{k}")) for k in fk] + [F.col("ds") == F.col("_a_ds")]
    points = predicted.join(actual, cond).select(*fk, "ds", "yhat", "y_true")
    nonzero = points.groupBy(*fk).agg(F.max(F.abs("y_true")).alias("m")).where(F.col("m") > 0).drop("m")
    kept = points.join(nonzero, fk)
    err = F.abs(F.col("yhat") - F.col("y_true"))
    denom = (F.abs("y_true") + F.abs("yhat")) / 2
    return kept.groupBy(*keys).agg(
        F.countDistinct("fold").cast("int").alias("n_folds"),
        F.count(F.lit(1)).cast("int").alias("points"),
        F.avg(F.when(F.col("y_true") != 0, err / F.abs("y_true"))).alias("mape"),
        F.avg(F.when(denom != 0, err / denom)).alias("smape"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def segment_column(c: str, default: str = "all") -> Column:
    return F.coalesce(F.col(c), F.lit(default)).alias(c)
