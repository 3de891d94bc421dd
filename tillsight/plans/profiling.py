"""Profiling queries on the order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import eda, profile, trend
from tillsight.plans.common import UNIQUE_LINES_CTE, order_lines, raw_order_lines, shared_order_lines


def numeric_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distribution summary and histogram per numeric column."""
    return profile.numeric_profile(order_lines(spark, base))


def categorical_top_values(spark: SparkSession, base: str) -> DataFrame:
    """Top ten values per categorical column."""
    return profile.categorical_top_values(order_lines(spark, base))


def date_range_profile(spark: SparkSession, base: str) -> DataFrame:
    """Range and null share of the timestamp columns."""
    return profile.date_range_profile(order_lines(spark, base))


def correlation_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Strongest Pearson correlations between numeric columns."""
    return profile.correlation_pairs(order_lines(spark, base))


def outlier_counts(spark: SparkSession, base: str) -> DataFrame:
    """IQR and z-score outliers per numeric column."""
    return profile.outlier_counts(order_lines(spark, base))


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    """Type, null share and summary per column."""
    return profile.describe_columns(order_lines(spark, base))


def kpi_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of the order data."""
    return profile.kpi_tiles(order_lines(spark, base))


def issue_scan(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality issues of the raw order export."""
    return profile.issue_scan(raw_order_lines(spark, base), key="line_id")


def approx_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct counts and quartiles in one pass."""
    return profile.approx_column_profile(
        order_lines(spark, base),
        ["line_id", "order_id", "customer_id", "product_id", "region", "channel", "quantity", "unit_price", "amount"],
        ["quantity", "unit_price", "amount"],
    )


def signal_density_tips(spark: SparkSession, base: str) -> DataFrame:
    """Warnings when the order data is too thin."""
    return profile.signal_density_tips(order_lines(spark, base))


def eda_report(spark: SparkSession, base: str) -> DataFrame:
    """Full exploratory report with headline sentences."""
    lines = shared_order_lines(spark, base)
    return eda.eda_report(
        lines,
        profile.numeric_profile(lines),
        profile.categorical_top_values(lines),
        profile.date_range_profile(lines),
        profile.correlation_pairs(lines),
        profile.outlier_counts(lines),
        trend.seasonality(lines),
    )


_NUM_LONG = f"""{UNIQUE_LINES_CTE},
lg AS (UNPIVOT (SELECT line_id, CAST(quantity AS DOUBLE) AS quantity, unit_price, discount, amount FROM l)
       ON quantity, unit_price, discount, amount INTO NAME "column" VALUE value)"""

NUMERIC_PROFILE_SQL = f"""WITH {_NUM_LONG},
r AS (SELECT count(*) AS n FROM l),
m AS (SELECT "column", count(*) AS cnt, avg(value) AS mean, stddev_pop(value) AS std, min(value) AS mn,
             max(value) AS mx, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS p75, skewness(value) AS sk FROM lg GROUP BY 1),
k AS (SELECT "column", CAST(least(20, greatest(5, floor(sqrt(cnt)))) AS INTEGER) AS k,
             CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
      FROM m),
b1 AS (SELECT lg."column", value, k, lo, (hi - lo) / k AS w,
              CAST(least(greatest(floor((value - lo) * (k / (hi - lo))), 0), k - 1) AS INTEGER) AS g
       FROM lg JOIN k USING ("column")),
b2 AS (SELECT *, CASE WHEN value < g * w + lo THEN g - 1 ELSE g END AS d FROM b1),
hc AS (SELECT "column", CASE WHEN d <> k - 1 AND value >= (d + 1) * w + lo THEN d + 1 ELSE d END AS bin,
              count(*) AS c FROM b2 GROUP BY 1, 2),
gs AS (SELECT "column", unnest(range(k)) AS bin FROM k),
h AS (SELECT gs."column", list(coalesce(hc.c, 0) ORDER BY gs.bin) AS histogram
      FROM gs LEFT JOIN hc ON hc."column" = gs."column" AND hc.bin = gs.bin GROUP BY 1)
SELECT m."column", cnt AS count, mean, std, mn AS min, p25, median, p75, mx AS max,
       CASE WHEN cnt <= 2 OR std = 0 THEN 0.0 ELSE sk END AS skew, 1 - cnt / (SELECT n FROM r) AS null_pct,
       histogram
FROM m JOIN h USING ("column")"""

CATEGORICAL_TOP_VALUES_SQL = f"""WITH {UNIQUE_LINES_CTE},
lg AS (UNPIVOT (SELECT region, channel, product_id, customer_id FROM l)
       ON region, channel, product_id, customer_id INTO NAME "column" VALUE value),
f AS (SELECT "column", value, count(*) AS count FROM lg GROUP BY 1, 2),
pc AS (SELECT "column", sum(count) AS non_null, count(*) AS "distinct" FROM f GROUP BY 1),
rk AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS rank FROM f)
SELECT rk."column", CAST(rank AS INTEGER) AS rank, value, count, CAST(non_null AS BIGINT) AS non_null, "distinct",
       1 - non_null / (SELECT count(*) FROM l) AS null_pct
FROM rk JOIN pc USING ("column") WHERE rank <= 10"""

DATE_RANGE_PROFILE_SQL = f"""WITH {UNIQUE_LINES_CTE},
x AS (SELECT 'order_date' AS "column", min(order_date) AS min_ts, max(order_date) AS max_ts, count(order_date) AS n,
             count(*) AS rows FROM l
      UNION ALL
      SELECT 'ingested_at', min(ingested_at), max(ingested_at), count(ingested_at), count(*) FROM l)
SELECT "column", min_ts, max_ts, (epoch_us(max_ts) - epoch_us(min_ts)) / 86400000000.0 AS span_days,
       1 - n / rows AS null_pct FROM x WHERE n > 0"""

_PAIRS = [("quantity", "unit_price"), ("quantity", "discount"), ("quantity", "amount"),
          ("unit_price", "discount"), ("unit_price", "amount"), ("discount", "amount")]
_ORDER = {"quantity": 0, "unit_price": 1, "discount": 2, "amount": 3}

CORRELATION_PAIRS_SQL = f"""WITH {UNIQUE_LINES_CTE},
x AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_ORDER[a]} AS ia, {_ORDER[b]} AS ib, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs, "
    f"stddev_pop({a}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS sa, "
    f"stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS sb, "
    f"covar_pop({a}, {b}) AS cov FROM l" for a, b in _PAIRS)})
SELECT col_a, col_b, cov / (sa * sb) AS pearson, pairs FROM x
WHERE pairs >= 8 AND sa > 0 AND sb > 0 ORDER BY abs(cov / (sa * sb)) DESC, ia, ib LIMIT 10"""

OUTLIER_COUNTS_SQL = f"""WITH {_NUM_LONG},
cols AS (SELECT unnest(['quantity', 'unit_price', 'discount', 'amount']) AS "column"),
m AS (SELECT "column", count(*) AS n, avg(value) AS mean, stddev_samp(value) AS s,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM lg GROUP BY 1),
c AS (SELECT lg."column",
             count(*) FILTER (WHERE m.n >= 8 AND m.q3 - m.q1 > 0 AND (value < m.q1 - 1.5 * (m.q3 - m.q1)
                                  OR value > m.q3 + 1.5 * (m.q3 - m.q1))) AS iqr_outliers,
             count(*) FILTER (WHERE m.n >= 8 AND m.s > 0 AND abs(value - m.mean) / m.s > 3) AS z_outliers
      FROM lg JOIN m USING ("column") GROUP BY 1)
SELECT cols."column", coalesce(m.n, 0) AS n, coalesce(c.iqr_outliers, 0) AS iqr_outliers,
       coalesce(c.z_outliers, 0) AS z_outliers,
       CASE WHEN coalesce(m.n, 0) = 0 THEN 0.0 ELSE coalesce(c.iqr_outliers, 0) / m.n END AS outlier_share
FROM cols LEFT JOIN m USING ("column") LEFT JOIN c USING ("column")"""

_DESCRIBE_COLUMNS = [
    ("line_id", "bigint"), ("order_id", "string"), ("line_no", "int"), ("customer_id", "string"),
    ("product_id", "string"), ("order_date", "timestamp"), ("quantity", "int"), ("unit_price", "double"),
    ("discount", "double"), ("amount", "double"), ("region", "string"), ("channel", "string"),
    ("ingested_at", "timestamp"),
]


def _describe_select(position: int, column: str, dtype: str) -> str:
    head = (f"SELECT '{column}' AS \"column\", {position} AS position, '{dtype}' AS dtype, "
            f"round(100.0 * (count(*) - count({column})) / count(*), 3) AS null_pct, ")
    if dtype in ("bigint", "int", "double"):
        return head + (f"avg(CAST({column} AS DOUBLE)) AS mean, CAST(min({column}) AS DOUBLE) AS min, "
                       f"CAST(max({column}) AS DOUBLE) AS max, CAST(NULL AS BIGINT) AS \"distinct\" FROM l")
    return head + ("CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max, "
                   f"count(DISTINCT {column}) AS \"distinct\" FROM l")


DESCRIBE_COLUMNS_SQL = f"WITH {UNIQUE_LINES_CTE} " + " UNION ALL ".join(
    _describe_select(i + 1, c, t) for i, (c, t) in enumerate(_DESCRIBE_COLUMNS)
)

KPI_TILES_SQL = f"""WITH {UNIQUE_LINES_CTE}
SELECT sum(amount) AS revenue, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products, min(order_date) AS first_order, max(order_date) AS last_order,
       CAST(floor((epoch_us(max(order_date)) - epoch_us(min(order_date))) / 86400000000.0) AS INTEGER) AS span_days,
       count(*) AS lines FROM l"""

ISSUE_SCAN_SQL = f"""WITH r AS (SELECT * FROM order_lines),
n AS (SELECT count(*) AS rows, count(DISTINCT line_id) AS keys FROM r),
d AS (SELECT count(*) AS drows FROM (SELECT DISTINCT * FROM r)),
nulls AS (UNPIVOT (SELECT {", ".join(f"count(*) - count({c}) AS {c}" for c, _ in _DESCRIBE_COLUMNS)} FROM r)
          ON {", ".join(c for c, _ in _DESCRIBE_COLUMNS)} INTO NAME "column" VALUE nulls)
SELECT 'empty' AS issue, CAST(NULL AS VARCHAR) AS "column", CAST(0 AS BIGINT) AS affected FROM n WHERE rows = 0
UNION ALL SELECT 'mostly_null', "column", nulls FROM nulls, n WHERE nulls > rows * 0.5
UNION ALL SELECT 'duplicate_rows', NULL, rows - drows FROM n, d WHERE rows - drows > 0
UNION ALL SELECT 'duplicate_ids', 'line_id', rows - keys FROM n WHERE rows - keys > 0"""

SIGNAL_DENSITY_TIPS_SQL = f"""WITH {UNIQUE_LINES_CTE},
pc AS (SELECT customer_id, count(*) AS n FROM l WHERE customer_id IS NOT NULL GROUP BY 1),
f AS (SELECT CAST(count(DISTINCT customer_id) AS DOUBLE) AS few_customers,
             CAST(floor((epoch_us(max(order_date)) - epoch_us(min(order_date))) / 86400000000.0) AS DOUBLE) AS short_span,
             CAST(count(*) AS DOUBLE) AS few_rows, CAST(count(DISTINCT product_id) AS DOUBLE) AS few_products,
             (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE n > 1) / count(*) END FROM pc) AS low_repeat
      FROM l),
t AS (SELECT 'few_customers' AS tip, few_customers AS value, 50.0 AS threshold FROM f
      UNION ALL SELECT 'short_span', short_span, 30.0 FROM f
      UNION ALL SELECT 'few_rows', few_rows, 200.0 FROM f
      UNION ALL SELECT 'few_products', few_products, 8.0 FROM f
      UNION ALL SELECT 'low_repeat', low_repeat, 0.2 FROM f)
SELECT tip, value, CAST(threshold AS DOUBLE) AS threshold FROM t WHERE value < threshold"""


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Full correlation matrix of the numeric order-line columns, long form."""
    from tillsight.operators import charts

    return charts.correlation_matrix(order_lines(spark, base), profile.NUMERIC_COLUMNS)


CORRELATION_MATRIX_SQL = f"""WITH {UNIQUE_LINES_CTE},
cols AS (SELECT unnest(['quantity', 'unit_price', 'discount', 'amount']) AS c),
lg AS (SELECT line_id, 'quantity' AS c, CAST(quantity AS DOUBLE) AS v FROM l
       UNION ALL SELECT line_id, 'unit_price', unit_price FROM l
       UNION ALL SELECT line_id, 'discount', discount FROM l
       UNION ALL SELECT line_id, 'amount', amount FROM l),
pr AS (SELECT x.c AS "row", y.c AS col,
              CASE WHEN x.c = y.c THEN 1.0
                   WHEN stddev_pop(x.v) > 0 AND stddev_pop(y.v) > 0 THEN covar_pop(x.v, y.v) / (stddev_pop(x.v) * stddev_pop(y.v)) END AS pearson,
              count(*) AS pairs
       FROM lg x JOIN lg y ON x.line_id = y.line_id AND x.v IS NOT NULL AND y.v IS NOT NULL GROUP BY 1, 2)
SELECT * FROM pr"""
