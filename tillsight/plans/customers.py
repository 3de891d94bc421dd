"""Customer queries: RFM, churn, cohorts, profiles, city value and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import customers, leaders
from tillsight.plans.common import UNIQUE_LINES_CTE, order_lines, shared_order_lines, table


def rfm_segments(spark: SparkSession, base: str) -> DataFrame:
    """RFM quartile scores and segment per customer."""
    return customers.rfm(order_lines(spark, base))


def rfm_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Customers and share per RFM segment."""
    return customers.rfm_segment_counts(rfm_segments(spark, base))


def churn_scores(spark: SparkSession, base: str) -> DataFrame:
    """Churn probability and risk tier per customer."""
    return customers.churn_scores(order_lines(spark, base))


def churn_tier_counts(spark: SparkSession, base: str) -> DataFrame:
    """Customers per churn tier in tier order."""
    return customers.churn_tier_counts(churn_scores(spark, base))


def churn_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Twenty-bin histogram of churn probabilities."""
    return customers.churn_histogram(churn_scores(spark, base))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly cohort retention grid."""
    return customers.cohort_retention(order_lines(spark, base))


def customer_360(spark: SparkSession, base: str) -> DataFrame:
    """Profile row per shopper with value, segment and churn tier."""
    lines = shared_order_lines(spark, base)
    return customers.customer_profile(
        lines, table(spark, base, "shoppers"), customers.rfm(lines), customers.churn_scores(lines)
    )


def customer_value_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Customers, buyers and revenue per normalised city."""
    return customers.customer_value_by_city(order_lines(spark, base), table(spark, base, "shoppers"))


def repeat_purchase_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of customers with more than one line."""
    return customers.repeat_purchase_share(order_lines(spark, base))


def top_customers(spark: SparkSession, base: str) -> DataFrame:
    """Ten customers with most revenue."""
    return leaders.top_customers(order_lines(spark, base), table(spark, base, "shoppers"))


def top_products(spark: SparkSession, base: str) -> DataFrame:
    """Ten products with most revenue."""
    return leaders.top_products(order_lines(spark, base), table(spark, base, "product_catalog"))


def top_regions(spark: SparkSession, base: str) -> DataFrame:
    """Five regions with most revenue."""
    return leaders.top_regions(order_lines(spark, base))


_DAYS = "86400000000.0"

RFM_CTE = f"""{UNIQUE_LINES_CTE},
u AS (SELECT * FROM l WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL),
snap AS (SELECT max(order_date) + INTERVAL 1 DAY AS s FROM u),
m AS (SELECT customer_id AS customer,
             CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(order_date))) / {_DAYS}) AS INTEGER) AS recency_days,
             count(*) AS frequency, sum(amount) AS monetary
      FROM u GROUP BY customer_id),
rk AS (SELECT *, count(*) OVER () AS n,
              row_number() OVER (ORDER BY recency_days, customer) AS rr,
              row_number() OVER (ORDER BY frequency, customer) AS fr,
              row_number() OVER (ORDER BY monetary, customer) AS mr FROM m),
sc AS (SELECT customer, recency_days, frequency, monetary,
              CASE WHEN n <= 1 THEN 2 ELSE 5 - greatest(1, CAST(ceil(4.0 * (rr - 1) / (n - 1)) AS INTEGER)) END AS r_score,
              CASE WHEN n <= 1 THEN 2 ELSE greatest(1, CAST(ceil(4.0 * (fr - 1) / (n - 1)) AS INTEGER)) END AS f_score,
              CASE WHEN n <= 1 THEN 2 ELSE greatest(1, CAST(ceil(4.0 * (mr - 1) / (n - 1)) AS INTEGER)) END AS m_score
       FROM rk),
rfm AS (SELECT customer, recency_days, frequency, monetary, r_score, f_score, m_score,
               r_score * 100 + f_score * 10 + m_score AS rfm_score,
               CASE WHEN r_score = 4 AND f_score = 4 AND m_score = 4 THEN 'Champions'
                    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal'
                    WHEN r_score >= 4 AND f_score <= 2 THEN 'New'
                    WHEN r_score <= 2 AND f_score >= 3 THEN 'At-Risk'
                    WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 3 THEN 'Big Spenders Lost'
                    WHEN r_score <= 1 THEN 'Lost' ELSE 'Average' END AS segment
        FROM sc)"""

RFM_SEGMENTS_SQL = f"WITH {RFM_CTE} SELECT * FROM rfm"

RFM_SEGMENT_COUNTS_SQL = f"""WITH {RFM_CTE}
SELECT segment, count(*) AS customers, round(count(*) / (SELECT count(*) FROM rfm), 4) AS share
FROM rfm GROUP BY segment"""

CHURN_CTE = f"""{UNIQUE_LINES_CTE},
cu AS (SELECT customer_id AS customer, max(order_date) AS last_seen FROM l
       WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id),
cd AS (SELECT customer, last_seen,
              CAST(floor((epoch_us((SELECT max(last_seen) FROM cu)) - epoch_us(last_seen)) / {_DAYS}) AS INTEGER) AS days_since
       FROM cu),
cp AS (SELECT *, round(1.0 / (1.0 + exp(-0.1 * (days_since - 60))), 3) AS churn_prob FROM cd),
churn AS (SELECT customer, last_seen, days_since, churn_prob,
                 CASE WHEN churn_prob >= 0.8 THEN 'Churned' WHEN churn_prob >= 0.5 THEN 'At-Risk'
                      WHEN churn_prob >= 0.2 THEN 'Cooling' ELSE 'Active' END AS risk
          FROM cp)"""

CHURN_SCORES_SQL = f"WITH {CHURN_CTE} SELECT * FROM churn"

CHURN_TIER_COUNTS_SQL = f"""WITH {CHURN_CTE},
t AS (SELECT * FROM (VALUES ('Active', 1), ('Cooling', 2), ('At-Risk', 3), ('Churned', 4)) v(risk, tier_order))
SELECT t.risk, t.tier_order, CAST(count(c.customer) AS BIGINT) AS customers
FROM t LEFT JOIN churn c ON c.risk = t.risk GROUP BY t.risk, t.tier_order"""

CHURN_HISTOGRAM_SQL = f"""WITH {CHURN_CTE},
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
h AS (SELECT CAST(least(floor(churn_prob * 20), 19) AS INTEGER) AS bin, count(*) AS customers FROM churn GROUP BY 1)
SELECT b.bin, b.bin / 20.0 AS bin_start, coalesce(h.customers, 0) AS customers FROM b LEFT JOIN h USING (bin)"""

COHORT_RETENTION_SQL = f"""WITH {UNIQUE_LINES_CTE},
cm AS (SELECT DISTINCT customer_id AS customer, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS month
       FROM l WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer, min(month) AS cohort FROM cm GROUP BY customer),
cells AS (SELECT cohort, CAST((year(month) - year(cohort)) * 12 + month(month) - month(cohort) AS INTEGER) AS "offset",
                 count(*) AS customers FROM cm JOIN f USING (customer) GROUP BY 1, 2),
offs AS (SELECT DISTINCT "offset" FROM cells),
coh AS (SELECT cohort, customers AS base FROM cells WHERE "offset" = 0)
SELECT coh.cohort, offs."offset", coalesce(cells.customers, 0) AS customers,
       round(coalesce(cells.customers, 0) / coh.base, 3) AS retention
FROM coh CROSS JOIN offs LEFT JOIN cells ON cells.cohort = coh.cohort AND cells."offset" = offs."offset"
"""

CUSTOMER_360_SQL = f"""WITH {RFM_CTE},
{CHURN_CTE.replace(UNIQUE_LINES_CTE + ",", "", 1)},
pc AS (SELECT customer_id, count(*) AS lines, sum(amount) AS revenue, min(order_date) AS first_order,
              max(order_date) AS last_order FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT s.customer_id, s.customer_name, s.city, s.profile, coalesce(pc.lines, 0) AS lines,
       coalesce(pc.revenue, 0.0) AS revenue, pc.first_order, pc.last_order, rfm.segment, churn.risk
FROM shoppers s LEFT JOIN pc USING (customer_id)
LEFT JOIN rfm ON rfm.customer = s.customer_id LEFT JOIN churn ON churn.customer = s.customer_id"""

CUSTOMER_VALUE_BY_CITY_SQL = f"""WITH {UNIQUE_LINES_CTE},
pc AS (SELECT customer_id, count(*) AS lines, sum(amount) AS revenue FROM l WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT coalesce(lower(trim(s.city)), 'unknown') AS city, count(*) AS customers, count(pc.lines) AS buyers,
       coalesce(sum(pc.revenue), 0.0) AS revenue, coalesce(sum(pc.lines), 0) AS lines
FROM shoppers s LEFT JOIN pc USING (customer_id) GROUP BY 1"""

REPEAT_PURCHASE_SHARE_SQL = f"""WITH {UNIQUE_LINES_CTE},
pc AS (SELECT customer_id, count(*) AS n FROM l WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS customers, count(*) FILTER (WHERE n > 1) AS repeat_customers,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE n > 1) / count(*) END AS repeat_share FROM pc"""

TOP_CUSTOMERS_SQL = f"""WITH {UNIQUE_LINES_CTE},
t AS (SELECT customer_id AS customer, sum(amount) AS revenue FROM l
      WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1
      ORDER BY revenue DESC, customer LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer) AS INTEGER) AS rank, customer,
       coalesce(s.customer_name, customer) AS name, revenue
FROM t LEFT JOIN shoppers s ON s.customer_id = t.customer"""

TOP_PRODUCTS_SQL = f"""WITH {UNIQUE_LINES_CTE},
t AS (SELECT product_id AS product, sum(amount) AS revenue FROM l
      WHERE product_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1
      ORDER BY revenue DESC, product LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank, product,
       coalesce(c.product_name, product) AS name, revenue
FROM t LEFT JOIN product_catalog c ON c.product_id = t.product"""

TOP_REGIONS_SQL = f"""WITH {UNIQUE_LINES_CTE},
t AS (SELECT region, sum(amount) AS revenue FROM l WHERE region IS NOT NULL AND amount IS NOT NULL
      GROUP BY 1 ORDER BY revenue DESC, region LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, region) AS INTEGER) AS rank, region, revenue FROM t"""
