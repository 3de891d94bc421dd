"""Live-operations queries: anomalies, actions, bandit picks and alerts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import actions, alerts, anomaly, forest, passes, quality
from tillsight.plans.common import UNIQUE_LINES_CTE, order_lines, shared_order_lines, table
from tillsight.session import checkpoint_dir


def detect_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Segment and global z-score anomalies of the live feed."""
    return anomaly.detect_anomalies(table(spark, base, "live_ops"))


def top_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """The fifty strongest live anomalies."""
    return anomaly.top_anomalies(detect_anomalies(spark, base))


def global_zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with an extreme amount."""
    return anomaly.global_zscore(order_lines(spark, base))


def anomaly_action_shortlist(spark: SparkSession, base: str) -> DataFrame:
    """Candidate actions for every live anomaly."""
    return anomaly.action_shortlist(detect_anomalies(spark, base))


def anomaly_explanations(spark: SparkSession, base: str) -> DataFrame:
    """Explanation record for every live anomaly."""
    return anomaly.explanations(detect_anomalies(spark, base))


def segment_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Six live segments with most revenue."""
    return anomaly.segment_revenue(table(spark, base, "live_ops"))


def live_tail_latest(spark: SparkSession, base: str) -> DataFrame:
    """Newest 2000 rows of the live feed."""
    return anomaly.live_tail(table(spark, base, "live_ops"))


def current_action_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Current state of every logged action."""
    return actions.current_outcome(table(spark, base, "action_log"))


def arm_outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    """Successes and failures per user and action arm."""
    return actions.arm_outcome_counts(current_action_outcome(spark, base))


def action_success_rates(spark: SparkSession, base: str) -> DataFrame:
    """Success rate per action label."""
    return actions.action_success_rates(current_action_outcome(spark, base))


def newest_actions_per_user(spark: SparkSession, base: str) -> DataFrame:
    """The 500 newest log rows per user."""
    return actions.newest_per_user(table(spark, base, "action_log"))


def thompson_action_pick(spark: SparkSession, base: str) -> DataFrame:
    """One action per live anomaly picked by Thompson sampling."""
    log = table(spark, base, "action_log")
    shortlist = anomaly.action_shortlist(anomaly.detect_anomalies(table(spark, base, "live_ops")))
    counts = actions.arm_outcome_counts(actions.current_outcome(log))
    return actions.thompson_pick(shortlist, counts, actions.segment_owners(log))


def alert_cooldown(spark: SparkSession, base: str) -> DataFrame:
    """Fire/suppress decision per alert claim under a 30-minute cooldown."""
    return alerts.alert_cooldown(table(spark, base, "alert_attempts"))


def alert_channels(spark: SparkSession, base: str) -> DataFrame:
    """Chat and e-mail channels of every fired alert."""
    return alerts.alert_channels(table(spark, base, "alert_attempts"))


def question_rate_limit(spark: SparkSession, base: str) -> DataFrame:
    """Admit at most five questions per user per sliding minute."""
    return alerts.question_rate_limit(table(spark, base, "user_questions"))


def isolation_forest_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Per-segment isolation-forest scores of live metrics, z-score fallback."""
    return forest.isolation_forest_scores(table(spark, base, "live_ops"))


def operations_pass(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """One operations pass: detect, pick and log actions, alert under cooldown.
    Its log goes below ``target``; a log that later passes build on needs a folder of its own."""
    return passes.logged_pass(
        table(spark, base, "live_ops"), table(spark, base, "action_log"), table(spark, base, "alert_attempts"),
        target or f"{checkpoint_dir(spark)}/operations_log/{uuid.uuid4().hex}",
    )


def degenerate_result_flags(spark: SparkSession, base: str) -> DataFrame:
    """Flags for valid but uninformative analysis results."""
    from tillsight.operators import customers, leaders, products, trend

    lines = shared_order_lines(spark, base)
    Result = quality.Result
    return quality.result_flags([
        Result("revenue_by_period", trend.revenue_trend(lines), "revenue", "series"),
        Result("top_products", leaders.top_products(lines, table(spark, base, "product_catalog")), "revenue"),
        Result("top_customers", leaders.top_customers(lines, table(spark, base, "shoppers")), "revenue"),
        Result("segment_customers", customers.rfm_segment_counts(customers.rfm(lines)), "customers", "counts"),
        Result("product_quadrants", products.quadrant_counts(products.product_quadrants(lines)), "products", "counts"),
        Result("co_purchases", products.market_basket(lines), "lift", "rates"),
        Result("price_elasticity", products.price_elasticity(lines), "elasticity", "rates"),
        Result("churn_risk", customers.churn_tier_counts(customers.churn_scores(lines)), "customers", "counts"),
        Result("cohort_retention", customers.cohort_retention(lines).where("offset > 0"), "retention", "rates"),
    ])


_DETECT_CTE = """lg AS (SELECT seq, ts, region, product_id, orders AS o, inventory AS i, revenue AS r, 'orders' AS metric, CAST(orders AS DOUBLE) AS value FROM live_ops
       UNION ALL SELECT seq, ts, region, product_id, orders AS o, inventory AS i, revenue AS r, 'inventory' AS metric, CAST(inventory AS DOUBLE) AS value FROM live_ops
       UNION ALL SELECT seq, ts, region, product_id, orders AS o, inventory AS i, revenue AS r, 'revenue' AS metric, CAST(revenue AS DOUBLE) AS value FROM live_ops),
ss AS (SELECT region, product_id, metric, count(*) AS sr, count(value) AS sn, avg(value) AS sm, stddev_pop(value) AS sd
       FROM lg GROUP BY ALL),
gs AS (SELECT metric, count(*) AS gr, count(value) AS gn, avg(value) AS gm, stddev_pop(value) AS gd FROM lg GROUP BY 1),
z AS (SELECT lg.*, CASE WHEN sr >= 8 AND sn >= 3 AND sd > 0 THEN (value - sm) / sd END AS sz,
             CASE WHEN gr >= 20 AND gn >= 3 AND gd > 0 THEN (value - gm) / gd END AS gz
      FROM lg JOIN ss ON lg.region IS NOT DISTINCT FROM ss.region AND lg.product_id IS NOT DISTINCT FROM ss.product_id
                     AND lg.metric = ss.metric
              JOIN gs ON gs.metric = lg.metric),
hits AS (SELECT seq, metric, ts, region, product_id, value,
                CASE WHEN abs(sz) > 2.5 THEN sz ELSE gz END AS z_score,
                CASE WHEN abs(sz) > 2.5 THEN 'segment' ELSE 'global' END AS scope,
                CAST(coalesce(o, 0) AS INTEGER) AS orders, CAST(coalesce(i, 0) AS INTEGER) AS inventory,
                coalesce(r, 0.0) AS revenue
         FROM z WHERE coalesce(abs(sz) > 2.5, false) OR coalesce(abs(gz) > 2.5, false))"""

DETECT_ANOMALIES_SQL = f"WITH {_DETECT_CTE} SELECT * FROM hits"

TOP_ANOMALIES_SQL = f"""WITH {_DETECT_CTE}
SELECT CAST(row_number() OVER (ORDER BY abs(z_score) DESC, seq, metric) AS INTEGER) AS rank,
       seq, metric, ts, region, product_id, value, z_score, scope
FROM hits ORDER BY abs(z_score) DESC, seq, metric LIMIT 50"""

ANOMALY_ACTION_SHORTLIST_SQL = f"""WITH {_DETECT_CTE}
SELECT seq, metric, region, product_id, orders, inventory, revenue,
       CASE WHEN revenue > 1000 AND inventory < 20 THEN ['reroute_stock', 'boost_ads']
            WHEN revenue > 1000 AND orders > 15 THEN ['boost_ads', 'pricing_audit']
            WHEN revenue > 1000 THEN ['pricing_audit', 'boost_ads'] ELSE ['log_only'] END AS candidates
FROM hits"""

GLOBAL_ZSCORE_ANOMALIES_SQL = f"""WITH {UNIQUE_LINES_CTE},
s AS (SELECT count(amount) AS n, avg(amount) AS m, stddev_pop(amount) AS sd FROM l)
SELECT line_id, order_date, region, product_id, amount, (amount - m) / sd AS z_score
FROM l, s WHERE n >= 20 AND sd > 0 AND abs((amount - m) / sd) > 2.5"""

SEGMENT_REVENUE_SQL = """WITH s AS (SELECT region, product_id, coalesce(sum(revenue), 0.0) AS revenue, count(*) AS rows
                          FROM live_ops GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, region NULLS FIRST, product_id NULLS FIRST) AS INTEGER) AS rank,
       region, product_id, revenue, rows
FROM s ORDER BY revenue DESC, region NULLS FIRST, product_id NULLS FIRST LIMIT 6"""

LIVE_TAIL_LATEST_SQL = "SELECT * FROM live_ops ORDER BY seq DESC LIMIT 2000"

_CURRENT_CTE = """cf AS (SELECT action_id,
                  arg_min({'u': username, 'r': region, 'p': product_id, 'a': action},
                          (ts, username IS NOT NULL, username, region IS NOT NULL, region,
                           product_id IS NOT NULL, product_id, action IS NOT NULL, action)) AS f,
                  arg_max(outcome, (ts, outcome)) AS outcome, min(ts) AS opened_at, max(ts) AS decided_at
           FROM action_log GROUP BY action_id),
cur AS (SELECT action_id, f.u AS username, f.r AS region, f.p AS product_id, f.a AS action, outcome,
               opened_at, decided_at FROM cf)"""

CURRENT_ACTION_OUTCOME_SQL = f"WITH {_CURRENT_CTE} SELECT * FROM cur"

ARM_OUTCOME_COUNTS_SQL = f"""WITH {_CURRENT_CTE}
SELECT username, action, count(*) FILTER (WHERE outcome = 'success') AS successes,
       count(*) FILTER (WHERE outcome = 'failed') AS failures,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('success', 'failed')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE outcome = 'success') / count(*) FILTER (WHERE outcome IN ('success', 'failed'))
       END AS mean
FROM cur GROUP BY ALL"""

ACTION_SUCCESS_RATES_SQL = f"""WITH {_CURRENT_CTE}
SELECT action, count(*) AS decided, avg(CASE WHEN outcome = 'success' THEN 1.0 ELSE 0.0 END) AS success_rate
FROM cur WHERE outcome IN ('success', 'failed') GROUP BY 1"""

NEWEST_ACTIONS_PER_USER_SQL = """SELECT username, CAST(position AS INTEGER) AS position, action_id, ts, action, outcome FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY ts DESC, action_id DESC, outcome DESC) AS position
  FROM action_log WHERE username IS NOT NULL) WHERE position <= 500"""

# Sequential rules as recursive queries: each step decides the next row of a
# key from the state left by the previous one.
ALERT_COOLDOWN_SQL = """WITH RECURSIVE
a AS (SELECT attempt_id, dedupe_key, ts,
             row_number() OVER (PARTITION BY dedupe_key ORDER BY ts, attempt_id) AS rn
      FROM alert_attempts WHERE dedupe_key IS NOT NULL AND dedupe_key <> ''),
walk AS (SELECT dedupe_key, rn, attempt_id, ts, true AS fired, ts AS last_fire FROM a WHERE rn = 1
         UNION ALL
         SELECT a.dedupe_key, a.rn, a.attempt_id, a.ts,
                a.ts >= w.last_fire + INTERVAL 1800 SECOND,
                CASE WHEN a.ts >= w.last_fire + INTERVAL 1800 SECOND THEN a.ts ELSE w.last_fire END
         FROM walk w JOIN a ON a.dedupe_key = w.dedupe_key AND a.rn = w.rn + 1)
SELECT attempt_id, dedupe_key, ts, fired FROM walk
UNION ALL
SELECT attempt_id, dedupe_key, ts, true FROM alert_attempts WHERE dedupe_key IS NULL OR dedupe_key = ''"""

ALERT_CHANNELS_SQL = f"""WITH fired AS ({ALERT_COOLDOWN_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1)})
SELECT f.attempt_id, f.dedupe_key, a.severity,
       CAST(CASE a.severity WHEN 'low' THEN 0 WHEN 'medium' THEN 1 WHEN 'high' THEN 2 WHEN 'critical' THEN 3 ELSE 1 END AS INTEGER) AS severity_rank,
       true AS chat,
       CASE a.severity WHEN 'high' THEN true WHEN 'critical' THEN true ELSE false END AS email
FROM fired f JOIN alert_attempts a USING (attempt_id) WHERE f.fired"""

QUESTION_RATE_LIMIT_SQL = """WITH RECURSIVE
q AS (SELECT question_id, username, asked_at, epoch_us(asked_at) AS t,
             row_number() OVER (PARTITION BY username ORDER BY asked_at, question_id) AS rn
      FROM user_questions),
walk AS (SELECT username, rn, question_id, asked_at, t, true AS admitted, CAST(NULL AS BIGINT) AS retry_in_s,
                [t] AS win FROM q WHERE rn = 1
         UNION ALL
         SELECT q.username, q.rn, q.question_id, q.asked_at, q.t,
                len(list_filter(w.win, lambda x: x > q.t - 60000000)) < 5,
                CASE WHEN len(list_filter(w.win, lambda x: x > q.t - 60000000)) < 5 THEN NULL
                     ELSE greatest(1, CAST(floor((list_min(list_filter(w.win, lambda x: x > q.t - 60000000)) + 60000000 - q.t) / 1000000) AS BIGINT) + 1) END,
                CASE WHEN len(list_filter(w.win, lambda x: x > q.t - 60000000)) < 5
                     THEN list_append(list_filter(w.win, lambda x: x > q.t - 60000000), q.t)
                     ELSE list_filter(w.win, lambda x: x > q.t - 60000000) END
         FROM walk w JOIN q ON q.username = w.username AND q.rn = w.rn + 1)
SELECT question_id, username, asked_at, admitted, retry_in_s FROM walk"""
