"""The retail operations tables: explicit schemas and readers.

Tables are Parquet files named ``<table>.parquet`` below a base folder. They are
always read with an explicit schema so that a file written by another tool
cannot silently change a column type, and so that the same schema drives the
streaming readers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("line_id", _L), ("order_id", _S), ("line_no", _I), ("customer_id", _S),
    ("product_id", _S), ("order_date", _TS), ("quantity", _I), ("unit_price", _D),
    ("discount", _D), ("amount", _D), ("region", _S), ("channel", _S), ("ingested_at", _TS),
)
PRODUCT_CATALOG = _schema(
    ("product_id", _S), ("product_name", _S), ("category", _S), ("on_hand", _I),
    ("daily_demand_30d", _D), ("supplier_lead_days", _I), ("list_price", _D), ("updated_at", _TS),
)
SHOPPERS = _schema(
    ("customer_id", _S), ("customer_name", _S), ("email", _S), ("signup_date", _TS),
    ("city", _S), ("profile", _S),
)
LIVE_OPS = _schema(
    ("seq", _L), ("ts", _TS), ("arrived_at", _TS), ("region", _S), ("product_id", _S),
    ("orders", _I), ("inventory", _I), ("revenue", _D),
)
ACTION_LOG = _schema(
    ("action_id", _L), ("ts", _TS), ("username", _S), ("region", _S), ("product_id", _S),
    ("action", _S), ("outcome", _S),
)
ALERT_ATTEMPTS = _schema(
    ("attempt_id", _L), ("ts", _TS), ("username", _S), ("region", _S), ("product_id", _S),
    ("dedupe_key", _S), ("severity", _S),
)
USER_QUESTIONS = _schema(
    ("question_id", _L), ("username", _S), ("question", _S), ("backend", _S),
    ("actual_backend", _S), ("dataset_name", _S), ("pinned", _I), ("asked_at", _TS),
)
EVAL_CASES = _schema(
    ("case_id", _S), ("question", _S), ("expected_tools", T.ArrayType(_S)),
    ("forbidden_tools", T.ArrayType(_S)), ("expected_args", _S), ("must_succeed", T.ArrayType(_S)),
    ("tags", T.ArrayType(_S)), ("pass_threshold", _D), ("corpus", _S),
)
CASE_RUNS = _schema(
    ("result_id", _L), ("run_id", _L), ("case_id", _S), ("backend", _S), ("ran_at", _TS),
    ("planned_tools", T.ArrayType(_S)), ("planned_args", _S), ("succeeded_tools", T.ArrayType(_S)),
    ("latency_ms", _I),
)
UPLOAD_LINES = _schema(
    ("upload_id", _L), ("username", _S), ("file_name", _S), ("uploaded_at", _TS),
    ("line_no", _I), ("line", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "product_catalog": PRODUCT_CATALOG,
    "shoppers": SHOPPERS,
    "live_ops": LIVE_OPS,
    "action_log": ACTION_LOG,
    "alert_attempts": ALERT_ATTEMPTS,
    "user_questions": USER_QUESTIONS,
    "eval_cases": EVAL_CASES,
    "case_runs": CASE_RUNS,
    "upload_lines": UPLOAD_LINES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (Parquet, column pruning and
    filter pushdown apply)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None,
                 feed_dir: str | None = None):
    """Read one table as a file stream with its declared schema.

    By default the stream reads ``<name>.parquet`` below ``base``, be it one file
    or a folder of files. An append-only feed that lands as new Parquet files in
    a folder of its own is read with ``feed_dir`` instead."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if feed_dir:
        return reader.option("pathGlobFilter", "*.parquet").parquet(feed_dir)
    # a stream takes a path for a folder unless it is a pattern; this one matches a single file too
    return reader.parquet(table_path(base, name)[:-1] + "[t]")


def unique_lines(order_lines: DataFrame, lines_per_task: int = 500_000) -> DataFrame:
    """One row per ``line_id``.

    The order export re-delivers some lines as exact copies (same line_id, same
    content), so keeping any copy is exact. Nearly all lines are different, so
    dropping copies before the shuffle would only hold a whole file split in
    memory. The lines are dealt out by line_id first, about ``lines_per_task`` to
    a task at most, so a task needs no more memory when the table grows.
    """
    spark = order_lines.sparkSession
    tasks = max(math.ceil(order_lines.count() / lines_per_task), spark.sparkContext.defaultParallelism)
    return order_lines.repartition(tasks, "line_id").dropDuplicates(["line_id"])
