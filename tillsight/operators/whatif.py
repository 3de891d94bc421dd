"""What-if projections: price moves, promotions and reorders.

Each scenario is a projection of an already aggregated table (one row per
product or per week), so it costs no extra scan of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Price moves in percent evaluated for every product.
PRICE_MOVES = [-20.0, -10.0, -5.0, 5.0, 10.0, 20.0]


def price_change(elasticity: DataFrame, moves: list[float] = PRICE_MOVES) -> DataFrame:
    """Projected quantity and revenue per product and price move from its
    rounded elasticity row; the uncertainty band widens as R^2 falls."""
    pct = F.explode(F.array(*[F.lit(float(m)) for m in moves])).alias("pct")
    rows = elasticity.select("product", "mean_price", "mean_qty", "elasticity", "r2", pct)
    p0, q0, e, r2, m = (F.col(c) for c in ("mean_price", "mean_qty", "elasticity", "r2", "pct"))
    new_price = p0 * (1 + m / 100)
    new_qty = q0 * (1 + e * m / 100)
    new_rev = new_price * new_qty
    base = p0 * q0
    delta = new_rev - base
    band = F.abs(delta) * (1 - r2) / 2
    return rows.select(
        "product",
        m.alias("pct_price_change"),
        (100 * e * m / 100).alias("pct_qty_change"),
        F.round(new_price, 2).alias("new_price"),
        F.round(new_qty, 2).alias("new_qty"),
        F.round(new_rev, 2).alias("new_revenue"),
        F.round(base, 2).alias("baseline_revenue"),
        F.round(delta, 2).alias("delta_revenue"),
        F.round(delta - band, 2).alias("delta_low"),
        F.round(delta + band, 2).alias("delta_high"),
    )


def promo(trend: DataFrame, lift_pct: float = 10.0, weeks: int = 4) -> DataFrame:
    """Incremental revenue of a promotion lifting weekly revenue by
    ``lift_pct`` for ``weeks`` weeks, from the mean of the last 2 x weeks."""
    recent = trend.orderBy(F.col("period").desc()).limit(2 * weeks)
    baseline = F.avg("revenue")
    per_period = baseline * lift_pct / 100
    return recent.agg(
        F.lit(weeks).cast("int").alias("weeks"),
        F.lit(float(lift_pct)).alias("lift_pct"),
        F.round(baseline, 2).alias("baseline_avg_per_period"),
        F.round(per_period, 2).alias("incremental_per_period"),
        F.round(per_period * weeks, 2).alias("total_incremental"),
    )


def reorder(horizon: DataFrame, units: int = 100) -> DataFrame:
    """New stock cover per product if ``units`` more are ordered."""
    dd = F.when(F.col("daily_demand") > 0, F.col("daily_demand"))
    new_on_hand = (F.col("on_hand") + units).cast("double")
    return horizon.where(F.col("on_hand").isNotNull()).select(
        "product",
        F.col("on_hand").cast("double").alias("old_on_hand"),
        new_on_hand.alias("new_on_hand"),
        dd.alias("daily_demand"),
        F.col("days_to_stockout").alias("old_days"),
        F.round(new_on_hand / dd, 1).alias("new_days"),
    )
