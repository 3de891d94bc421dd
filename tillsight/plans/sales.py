"""Sales-over-time queries on the order lines.

Each function reads the tables below ``base`` and returns the lazy result. The
``*_SQL`` constants state the same results in DuckDB SQL over views named like
the tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import trend
from tillsight.plans.common import UNIQUE_LINES_CTE, order_lines, table


def revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Weekly revenue with week-over-week change and 4-week rolling mean."""
    return trend.revenue_trend(order_lines(spark, base))


def monthly_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per calendar month with empty months as zero."""
    return trend.monthly_revenue(order_lines(spark, base))


def revenue_by_category_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue per catalog category."""
    return trend.revenue_by_category_month(order_lines(spark, base), table(spark, base, "product_catalog"))


def mean_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Average line amount per weekday and per calendar month."""
    return trend.mean_by_weekday(order_lines(spark, base))


def seasonality(spark: SparkSession, base: str) -> DataFrame:
    """Weekly and yearly seasonality strength, flags and peaks."""
    return trend.seasonality(order_lines(spark, base))


REVENUE_TREND_SQL = f"""
WITH {UNIQUE_LINES_CTE},
w AS (SELECT CAST(date_trunc('week', CAST(order_date AS DATE)) AS DATE) + 6 AS week,
             sum(amount) AS revenue
      FROM l WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM w),
f AS (SELECT s.week, coalesce(w.revenue, 0.0) AS revenue FROM s LEFT JOIN w USING (week))
SELECT CAST(week AS TIMESTAMP) AS period, revenue,
       round(CASE WHEN lag(revenue) OVER o = 0 THEN NULL
                  ELSE (revenue - lag(revenue) OVER o) / lag(revenue) OVER o END, 3) AS pct_change,
       round(avg(revenue) OVER (ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 2) AS rolling_4
FROM f WINDOW o AS (ORDER BY week)
"""

MONTHLY_REVENUE_SQL = f"""
WITH {UNIQUE_LINES_CTE},
m AS (SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month,
             sum(amount) AS revenue, count(*) AS lines
      FROM l WHERE order_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT s.month, coalesce(m.revenue, 0.0) AS revenue, coalesce(m.lines, 0) AS lines
FROM s LEFT JOIN m USING (month)
"""

REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {UNIQUE_LINES_CTE}
SELECT CAST(date_trunc('month', CAST(l.order_date AS DATE)) AS DATE) AS month,
       coalesce(c.category, 'unknown') AS category,
       sum(l.amount) AS revenue, count(*) AS lines, count(DISTINCT l.product_id) AS products
FROM l LEFT JOIN product_catalog c ON l.product_id = c.product_id
WHERE l.order_date IS NOT NULL AND l.amount IS NOT NULL
GROUP BY 1, 2
"""

MEAN_BY_WEEKDAY_SQL = f"""
WITH {UNIQUE_LINES_CTE},
d AS (SELECT isodow(CAST(order_date AS DATE)) - 1 AS wd, month(CAST(order_date AS DATE)) AS mo, amount
      FROM l WHERE order_date IS NOT NULL AND amount IS NOT NULL)
SELECT 'weekday' AS grain, wd AS bucket, avg(amount) AS mean_amount, count(*) AS lines FROM d GROUP BY wd
UNION ALL
SELECT 'month' AS grain, mo AS bucket, avg(amount) AS mean_amount, count(*) AS lines FROM d GROUP BY mo
"""

SEASONALITY_SQL = f"""
WITH {UNIQUE_LINES_CTE},
d AS (SELECT isodow(CAST(order_date AS DATE)) - 1 AS wd, month(CAST(order_date AS DATE)) AS mo, amount
      FROM l WHERE order_date IS NOT NULL AND amount IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
w AS (SELECT wd, avg(amount) AS m FROM d GROUP BY wd),
mo AS (SELECT mo, avg(amount) AS m FROM d GROUP BY mo),
ws AS (SELECT max(m) AS hi, min(m) AS lo, arg_max(wd, m) AS peak FROM w),
ms AS (SELECT max(m) AS hi, min(m) AS lo, arg_max(mo, m) AS peak FROM mo),
st AS (SELECT CASE WHEN n.n < 14 OR ws.lo <= 0 THEN 0.0 ELSE ws.hi / ws.lo END AS weekly_strength,
              CASE WHEN n.n < 14 OR ms.lo <= 0 THEN 0.0 ELSE ms.hi / ms.lo END AS monthly_strength,
              ws.peak AS wp, ms.peak AS mp
       FROM n, ws, ms)
SELECT weekly_strength, weekly_strength >= 1.4 AS weekly_flag,
       CASE WHEN weekly_strength >= 1.4 THEN ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][wp + 1] END AS peak_weekday,
       monthly_strength, monthly_strength >= 1.4 AS monthly_flag,
       CASE WHEN monthly_strength >= 1.4 THEN ['January','February','March','April','May','June','July','August','September','October','November','December'][mp] END AS peak_month
FROM st
"""
