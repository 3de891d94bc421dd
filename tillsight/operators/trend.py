"""Revenue over time: weekly trend, monthly revenue, category by month,
weekday/month means and seasonality.

Inputs are order lines with one row per line (see ``sources.tables.unique_lines``).
Every time series is aggregated first, so the windows that follow (lag, rolling
mean) run over one row per period: their size is bounded by the time span, not
by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import (
    MONTH_NAMES,
    WEEKDAY_NAMES,
    month_start,
    weekday_index,
    week_ending_sunday,
)


def _dated_amounts(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull() & F.col("amount").isNotNull())


def _gap_filled(per_period: DataFrame, period: str, step: str) -> DataFrame:
    """Left-join a period series onto a complete spine from its first to last
    period. The spine is generated from two scalars, so it is tiny."""
    spine = per_period.agg(
        F.explode(F.sequence(F.min(period), F.max(period), F.expr(f"INTERVAL {step}"))).alias(period)
    )
    return spine.join(per_period, period, "left")


def revenue_trend(lines: DataFrame) -> DataFrame:
    """Weekly revenue (weeks Monday..Sunday labelled by their Sunday), empty
    weeks as 0, week-over-week change (3 dp, null after a 0 week) and the mean
    of the last four weeks (2 dp)."""
    weekly = (
        _dated_amounts(lines)
        .groupBy(week_ending_sunday("order_date").alias("week"))
        .agg(F.sum("amount").alias("revenue"))
    )
    filled = _gap_filled(weekly, "week", "1 WEEK").fillna(0.0, ["revenue"])
    ordered = Window.orderBy("week")
    prev = F.lag("revenue").over(ordered)
    return filled.select(
        F.col("week").cast("timestamp").alias("period"),
        F.col("revenue"),
        F.round(F.try_divide(F.col("revenue") - prev, prev), 3).alias("pct_change"),
        F.round(F.avg("revenue").over(ordered.rowsBetween(-3, 0)), 2).alias("rolling_4"),
    ).orderBy("period")


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and line count per calendar month (labelled by its first day),
    months without lines as 0."""
    monthly = (
        _dated_amounts(lines)
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    return (
        _gap_filled(monthly, "month", "1 MONTH")
        .fillna(0.0, ["revenue"])
        .fillna(0, ["lines"])
        .select("month", "revenue", "lines")
        .orderBy("month")
    )


def revenue_by_category_month(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, lines and distinct products per (month, catalog category);
    products missing from the catalog or without category are 'unknown'.

    The catalog is a fixed-size dimension; Spark's size-checked broadcast
    (autoBroadcastJoinThreshold, AQE at run time) decides how to join it.
    """
    categories = catalog.select("product_id", "category")
    joined = _dated_amounts(lines).join(categories, "product_id", "left")
    return (
        joined.groupBy(
            month_start("order_date").alias("month"),
            F.coalesce(F.col("category"), F.lit("unknown")).alias("category"),
        )
        .agg(
            F.sum("amount").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("product_id").alias("products"),
        )
        .orderBy("month", "category")
    )


def mean_by_weekday(lines: DataFrame) -> DataFrame:
    """Mean line amount per weekday (0 = Monday) and per calendar month, in one
    aggregation over two grouping sets."""
    base = _dated_amounts(lines).select(
        weekday_index("order_date").alias("wd"), F.month("order_date").alias("mo"), "amount"
    )
    grouped = base.groupingSets([["wd"], ["mo"]], "wd", "mo").agg(
        F.avg("amount").alias("mean_amount"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.select(
        F.when(F.col("wd").isNotNull(), F.lit("weekday")).otherwise(F.lit("month")).alias("grain"),
        F.coalesce("wd", "mo").cast("int").alias("bucket"),
        "mean_amount",
        "lines",
    ).orderBy("grain", "bucket")


def seasonality(lines: DataFrame, min_rows: int = 14, flag_at: float = 1.4) -> DataFrame:
    """Weekly and yearly seasonality of line amounts, one row.

    strength = highest bucket mean / lowest (0 when the lowest is <= 0);
    flagged when strength >= ``flag_at``; the peak weekday or month is named
    only when flagged. Fewer than ``min_rows`` lines gives no seasonality.
    """
    means = mean_by_weekday(lines)
    weekday_names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    month_names = F.array(*[F.lit(n) for n in MONTH_NAMES])

    def grain_stats(grain: str):
        sel = F.col("grain") == grain
        hi = F.max(F.when(sel, F.col("mean_amount")))
        lo = F.min(F.when(sel, F.col("mean_amount")))
        peak = F.min_by(F.when(sel, F.col("bucket")), F.when(sel, -F.col("mean_amount")))
        return hi, lo, peak

    w_hi, w_lo, w_peak = grain_stats("weekday")
    m_hi, m_lo, m_peak = grain_stats("month")
    agg = means.agg(
        F.sum(F.when(F.col("grain") == "weekday", F.col("lines"))).alias("n"),
        w_hi.alias("w_hi"), w_lo.alias("w_lo"), w_peak.alias("w_peak"),
        m_hi.alias("m_hi"), m_lo.alias("m_lo"), m_peak.alias("m_peak"),
    )
    enough = F.coalesce(F.col("n"), F.lit(0)) >= min_rows

    def strength(hi: str, lo: str):
        return F.when(~enough | (F.col(lo) <= 0), F.lit(0.0)).otherwise(F.col(hi) / F.col(lo))

    out = agg.select(
        strength("w_hi", "w_lo").alias("weekly_strength"),
        strength("m_hi", "m_lo").alias("monthly_strength"),
        F.col("w_peak"),
        F.col("m_peak"),
    )
    weekly_flag = F.col("weekly_strength") >= flag_at
    monthly_flag = F.col("monthly_strength") >= flag_at
    return out.select(
        "weekly_strength",
        weekly_flag.alias("weekly_flag"),
        F.when(weekly_flag, F.element_at(weekday_names, F.col("w_peak") + 1)).alias("peak_weekday"),
        "monthly_strength",
        monthly_flag.alias("monthly_flag"),
        F.when(monthly_flag, F.element_at(month_names, F.col("m_peak"))).alias("peak_month"),
    )
