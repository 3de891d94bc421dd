"""Readers over the operations logs: newest rows per user, the evaluation
run timeline, table previews and the import of older CSV logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.sources.tables import ACTION_LOG


def newest_rows(df: DataFrame, n: int, ts_col: str, id_col: str, username: str | None = None) -> DataFrame:
    """The n newest rows (ts, then id, descending), optionally of one user; a
    distributed top-k."""
    rows = df.where(F.col("username") == username) if username is not None else df
    return rows.orderBy(F.col(ts_col).desc(), F.col(id_col).desc()).limit(n)


def eval_run_timeline(report: DataFrame, limit: int = 60, backend: str | None = None) -> DataFrame:
    """The newest ``limit`` routing runs, returned oldest first for charts."""
    runs = report.where(F.col("backend") == backend) if backend else report
    newest = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(limit)
    return newest.orderBy("started_at", "run_id")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of a table, for a quick look."""
    return df.limit(n)


ANOMALY_LOG = T.StructType([
    T.StructField("timestamp", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("orders", T.StringType()),
    T.StructField("inventory", T.StringType()), T.StructField("revenue", T.StringType()),
    T.StructField("explanation", T.StringType()),
])


def import_anomaly_log(spark: SparkSession, path: str) -> DataFrame:
    """An older anomaly log kept as CSV (quoted, multi-line explanations) as a
    typed table; the metric defaults to revenue."""
    raw = spark.read.schema(ANOMALY_LOG).option("header", True).option("multiLine", True).option(
        "quote", '"').option("escape", '"').csv(path)
    return raw.select(
        F.try_to_timestamp("timestamp").alias("ts"), "region", "product_id",
        F.col("orders").try_cast("int").alias("orders"), F.col("inventory").try_cast("int").alias("inventory"),
        F.col("revenue").try_cast("double").alias("revenue"), F.lit("revenue").alias("metric"), "explanation",
    )


def import_action_log(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """An older action log kept as CSV (timestamp, region, product_id, action,
    outcome) in the action-log layout; a missing outcome is pending. Ids are
    assigned in (ts, region, product_id, action) order."""
    raw = spark.read.option("header", True).option("multiLine", True).csv(path)
    typed = raw.select(
        F.try_to_timestamp("timestamp").alias("ts"), F.lit(None).cast("string").alias("username"),
        "region", "product_id", "action",
        F.coalesce(F.nullif(F.trim("outcome"), F.lit("")), F.lit("pending")).alias("outcome"),
    )
    from tillsight.functions.ranking import global_row_number

    ranked = global_row_number(typed, ["ts", "region", "product_id", "action", "outcome"], "_n")
    return ranked.select(
        (F.col("_n") + first_id - 1).alias("action_id"), *[f.name for f in ACTION_LOG.fields if f.name != "action_id"]
    )
