"""Streaming queries: each runs its Structured Streaming job over the table
as available now (a fresh checkpoint per call) and returns the resulting
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.common import UNIQUE_LINES_CTE
from tillsight.sources.tables import SCHEMAS
from tillsight.streaming import jobs


def live_ops_stream_landing(spark: SparkSession, base: str) -> DataFrame:
    """Live feed landed by event date through a checkpointed stream."""
    out, ck = jobs.job_paths(spark, "live_ops_landing")
    jobs.land_live_ops(spark, base, out, ck)
    cols = [f.name for f in SCHEMAS["live_ops"].fields] + ["event_date"]
    return spark.read.parquet(out).select(*cols)


def order_lines_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Order lines passed on once per line_id by a stateful stream."""
    out, ck = jobs.job_paths(spark, "order_lines_dedup")
    jobs.dedup_order_lines(spark, base, out, ck)
    return spark.read.parquet(out)


def live_window_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen-minute window totals per region and product from a stream."""
    out, ck = jobs.job_paths(spark, "live_window_metrics")
    jobs.window_metrics(spark, base, out, ck)
    return jobs.read_window_metrics(spark, out)


def alert_cooldown_stream(spark: SparkSession, base: str) -> DataFrame:
    """Alert cooldown decided by a stateful stream."""
    out, ck = jobs.job_paths(spark, "alert_cooldown")
    jobs.alert_cooldown_stream(spark, base, out, ck)
    return spark.read.parquet(out)


def action_state_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Current action state kept up to date from the log stream."""
    out, ck = jobs.job_paths(spark, "action_state")
    jobs.action_state_stream(spark, base, out, ck)
    return jobs.read_action_state(spark, out)


def streaming_anomaly_detection(spark: SparkSession, base: str) -> DataFrame:
    """Live anomalies scored on arrival against running moments."""
    out, ck = jobs.job_paths(spark, "anomaly_stream")
    jobs.anomaly_stream(spark, base, out, ck)
    return jobs.read_stream_hits(spark, out)


LIVE_WINDOW_METRICS_SQL = """SELECT time_bucket(INTERVAL 15 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
  region, product_id, count(*) AS events, coalesce(sum(orders), 0) AS orders, coalesce(sum(revenue), 0.0) AS revenue
FROM live_ops WHERE ts IS NOT NULL GROUP BY ALL"""

STREAMING_ANOMALY_DETECTION_SQL = """WITH lg AS (
  SELECT seq, arrived_at, region, product_id, 'orders' AS metric, CAST(orders AS DOUBLE) AS value FROM live_ops
  UNION ALL SELECT seq, arrived_at, region, product_id, 'inventory', CAST(inventory AS DOUBLE) FROM live_ops
  UNION ALL SELECT seq, arrived_at, region, product_id, 'revenue', revenue FROM live_ops),
h AS (SELECT DISTINCT date_trunc('hour', arrived_at) AS bh FROM live_ops),
ss AS (SELECT h.bh, region, product_id, metric, count(*) AS sr, count(value) AS sn, avg(value) AS sm,
              stddev_pop(value) AS sd
       FROM h JOIN lg ON lg.arrived_at < h.bh + INTERVAL 1 HOUR GROUP BY ALL),
gs AS (SELECT h.bh, metric, count(*) AS gr, count(value) AS gn, avg(value) AS gm, stddev_pop(value) AS gd
       FROM h JOIN lg ON lg.arrived_at < h.bh + INTERVAL 1 HOUR GROUP BY ALL),
z AS (SELECT lg.*, date_trunc('hour', lg.arrived_at) AS batch_hour,
             CASE WHEN sr >= 8 AND sn >= 3 AND sd > 0 THEN (value - sm) / sd END AS sz,
             CASE WHEN gr >= 20 AND gn >= 3 AND gd > 0 THEN (value - gm) / gd END AS gz
      FROM lg JOIN ss ON ss.bh = date_trunc('hour', lg.arrived_at) AND lg.region IS NOT DISTINCT FROM ss.region
                     AND lg.product_id IS NOT DISTINCT FROM ss.product_id AND lg.metric = ss.metric
              JOIN gs ON gs.bh = date_trunc('hour', lg.arrived_at) AND gs.metric = lg.metric)
SELECT seq, metric, batch_hour, region, product_id, value,
       CASE WHEN abs(sz) > 2.5 THEN sz ELSE gz END AS z_score,
       CASE WHEN abs(sz) > 2.5 THEN 'segment' ELSE 'global' END AS scope
FROM z WHERE coalesce(abs(sz) > 2.5, false) OR coalesce(abs(gz) > 2.5, false)"""

LIVE_OPS_STREAM_LANDING_SQL = "SELECT *, CAST(ts AS DATE) AS event_date FROM live_ops"

ORDER_LINES_STREAM_DEDUP_SQL = f"WITH {UNIQUE_LINES_CTE} SELECT * FROM l"


def question_rate_limit_stream(spark: SparkSession, base: str) -> DataFrame:
    """The per-user sliding-minute rate limit decided by a stateful stream."""
    out, ck = jobs.job_paths(spark, "question_rate_limit")
    jobs.question_rate_limit_stream(spark, base, out, ck)
    return spark.read.parquet(out)
