"""User history, ingestion lateness and join-key queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import history, joins, profile
from tillsight.plans.common import UNIQUE_LINES_CTE, order_lines, raw_order_lines, table


def question_retention_prune(spark: SparkSession, base: str) -> DataFrame:
    """Pinned questions plus the 50 newest unpinned per user."""
    return history.retention_prune(table(spark, base, "user_questions"))


def user_history_feed(spark: SparkSession, base: str) -> DataFrame:
    """Per-user feed of uploads and questions, 50 entries at most."""
    return history.history_feed(table(spark, base, "upload_lines"), table(spark, base, "user_questions"))


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines and late lines per ingestion day."""
    return profile.late_arrival_report(order_lines(spark, base))


def join_key_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Best join columns between order lines and shoppers."""
    return joins.suggest_keys(raw_order_lines(spark, base), table(spark, base, "shoppers"))


def auto_join_orders_shoppers(spark: SparkSession, base: str) -> DataFrame:
    """Order lines joined to shoppers on the best suggested key."""
    return joins.auto_join(raw_order_lines(spark, base), table(spark, base, "shoppers"))


QUESTION_RETENTION_PRUNE_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY username, pinned = 1 ORDER BY asked_at DESC, question_id DESC) AS n
  FROM user_questions)
SELECT username, question_id, pinned, asked_at,
       CAST(row_number() OVER (PARTITION BY username ORDER BY pinned = 1 DESC, asked_at DESC, question_id DESC) AS INTEGER) AS position
FROM r WHERE pinned = 1 OR n <= 50"""

USER_HISTORY_FEED_SQL = """WITH u AS (
  SELECT arg_min(username, line_no) AS username, 'upload' AS kind, upload_id AS item_id,
         arg_min(file_name, line_no) AS title, arg_min(uploaded_at, line_no) AS ts, 0 AS pinned
  FROM upload_lines GROUP BY upload_id),
q AS (SELECT username, 'question' AS kind, question_id AS item_id, question AS title, asked_at AS ts, pinned
      FROM user_questions),
f AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY pinned = 1 DESC, ts DESC, kind, item_id DESC) AS position
      FROM (SELECT * FROM u UNION ALL SELECT * FROM q))
SELECT username, CAST(position AS INTEGER) AS position, kind, item_id, title, ts, CAST(pinned AS INTEGER) AS pinned
FROM f WHERE position <= 50"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {UNIQUE_LINES_CTE}
SELECT CAST(ingested_at AS DATE) AS ingest_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(order_date) > 86400000000) AS late_lines,
       max(epoch_us(ingested_at) - epoch_us(order_date)) / 86400000000.0 AS max_lag_days
FROM l GROUP BY 1"""
