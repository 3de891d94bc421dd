"""Queries on the live operations feed by region and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import live
from tillsight.plans.common import table


def live_stock_cover(spark: SparkSession, base: str) -> DataFrame:
    """Days until each region runs out of each product."""
    return live.live_stock_cover(table(spark, base, "live_ops"))


def live_segment_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Revenue forecasts of every region and product, in buckets that suit its history."""
    return live.segment_forecasts(table(spark, base, "live_ops"))


def action_impact(spark: SparkSession, base: str) -> DataFrame:
    """Revenue in the day before and after each logged action."""
    return live.action_impact(table(spark, base, "action_log"), table(spark, base, "live_ops"))


LIVE_STOCK_COVER_SQL = """
WITH s AS (SELECT lower(trim(region)) AS region, product_id, seq, ts, orders, inventory FROM live_ops WHERE ts IS NOT NULL),
c AS (SELECT region, product_id, arg_max(inventory, (ts, seq)) AS on_hand, max(ts) AS counted_at
      FROM s WHERE inventory IS NOT NULL GROUP BY ALL),
d AS (SELECT region, product_id, CAST(ts AS DATE) AS day, sum(orders) AS n FROM s
      WHERE orders IS NOT NULL AND ts >= (SELECT max(ts) FROM s WHERE orders IS NOT NULL) - INTERVAL 14 DAY GROUP BY ALL),
m AS (SELECT region, product_id, avg(n) AS daily_demand FROM d GROUP BY ALL),
j AS (SELECT coalesce(c.region, m.region) AS region, coalesce(c.product_id, m.product_id) AS product_id, on_hand, counted_at, daily_demand,
             round(on_hand / nullif(daily_demand, 0), 1) AS days_to_stockout
      FROM c FULL JOIN m ON c.region IS NOT DISTINCT FROM m.region AND c.product_id IS NOT DISTINCT FROM m.product_id)
SELECT *, CASE WHEN on_hand IS NULL OR daily_demand IS NULL THEN 'Unknown'
               WHEN daily_demand = 0 THEN CASE WHEN on_hand > 0 THEN 'OK' WHEN on_hand < 0 THEN 'Critical' ELSE 'Unknown' END
               WHEN days_to_stockout <= 7 THEN 'Critical' WHEN days_to_stockout <= 21 THEN 'Warning' ELSE 'OK' END AS risk
FROM j
"""

ACTION_IMPACT_SQL = """
WITH o AS (SELECT action_id, min(ts) AS opened_at FROM action_log GROUP BY ALL),
a AS (SELECT l.action_id, min(action) AS action, min(region) AS region, min(product_id) AS product_id, any_value(opened_at) AS opened_at
      FROM action_log l JOIN o ON l.action_id = o.action_id AND l.ts = o.opened_at GROUP BY ALL),
e AS (SELECT min(ts) AS t0, max(ts) AS t1 FROM live_ops),
s AS (SELECT a.action_id, sum(revenue) FILTER (l.ts < opened_at) AS before, sum(revenue) FILTER (l.ts >= opened_at) AS after
      FROM a JOIN live_ops l ON lower(trim(a.region)) = lower(trim(l.region)) AND a.product_id = l.product_id
       AND l.ts >= opened_at - INTERVAL 24 HOUR AND l.ts < opened_at + INTERVAL 24 HOUR GROUP BY ALL),
r AS (SELECT a.*, CASE WHEN opened_at - INTERVAL 24 HOUR >= t0 THEN coalesce(before, 0.0) END AS revenue_before,
             CASE WHEN opened_at + INTERVAL 24 HOUR <= t1 THEN coalesce(after, 0.0) END AS revenue_after
      FROM a CROSS JOIN e LEFT JOIN s USING (action_id))
SELECT *, revenue_after / nullif(revenue_before, 0) AS ratio FROM r
"""
