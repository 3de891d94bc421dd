"""Upload ingestion queries: typed tables, column roles and dataset kind."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.persist import materialize
from tillsight.operators import ingest, order_uploads
from tillsight.plans.common import table
from tillsight.session import checkpoint_dir
from tillsight.sources import typed_tables


def ingest_uploads(spark: SparkSession, base: str, typed_path: str | None = None) -> DataFrame:
    """Parse every upload, write its typed cells (partitioned by upload) and
    return the inferred logical type and fill of every column."""
    lines = table(spark, base, "upload_lines")
    headers, _ = materialize(ingest.upload_headers(lines))
    cells, counts = ingest.upload_cells(lines, headers)
    cells, _ = materialize(cells)
    types = ingest.infer_types(cells, headers, counts)
    target = typed_path or f"{checkpoint_dir(spark)}/typed_uploads/{uuid.uuid4().hex}"
    ingest.typed_cells(cells, types).write.mode("overwrite").partitionBy("upload_id").parquet(target)
    # how many lines of each upload were kept, and how many had the wrong number of fields
    counts.write.mode("overwrite").parquet(f"{target}-lines")
    return types


def upload_column_roles(spark: SparkSession, base: str) -> DataFrame:
    """Analysis role of each uploaded file's columns."""
    return ingest.column_roles(ingest.upload_headers(table(spark, base, "upload_lines")))


def upload_dataset_kind(spark: SparkSession, base: str) -> DataFrame:
    """Kind and confidence of each uploaded file."""
    return ingest.dataset_kind(ingest.upload_headers(table(spark, base, "upload_lines")))


def typed_upload_table(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write every upload as a table of its own below ``path``, with a typed column per
    header, and read the rows of all of them back."""
    lines = table(spark, base, "upload_lines")
    headers, _ = materialize(ingest.upload_headers(lines))
    cells, counts = ingest.upload_cells(lines, headers)
    types = ingest.infer_types(cells, headers, counts)
    rows = ingest.typed_rows(ingest.data_lines(lines, headers), types).withColumnRenamed("upload_id", "table_id")
    typed_tables.register(spark)
    path = path or f"{checkpoint_dir(spark)}/upload_tables/{uuid.uuid4().hex}"
    # a long file is shared by several tasks
    rows = rows.repartitionByRange("table_id", "line_no").sortWithinPartitions("table_id", "line_no")
    rows.write.format("typed_tables").mode("append").save(path)
    return spark.read.format("typed_tables").load(path).withColumnRenamed("table_id", "upload_id")


def _order_uploads(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """The order rows of all uploads and the roles that each misses."""
    lines = table(spark, base, "upload_lines")
    headers, _ = materialize(ingest.upload_headers(lines))
    roles = order_uploads.role_columns(headers)
    return order_uploads.order_rows(lines, headers, roles), order_uploads.missing_roles(roles)


def _note_beside(notes: DataFrame, name: str, path: str | None) -> None:
    """Write what a job leaves out to ``path``, or to a new folder below the checkpoints."""
    notes.write.parquet(path or f"{checkpoint_dir(notes.sparkSession)}/{name}/{uuid.uuid4().hex}")


def uploaded_order_lines(spark: SparkSession, base: str, rejected_path: str | None = None) -> DataFrame:
    """All uploaded order files as one typed table, whatever their headers are called.

    Uploads without a date or an amount give no rows; they are written to
    ``rejected_path`` with the roles they miss."""
    rows, missing = _order_uploads(spark, base)
    _note_beside(order_uploads.rejected(missing), "rejected_uploads", rejected_path)
    return order_uploads.accepted(rows, missing)


def upload_tool_readiness(spark: SparkSession, base: str) -> DataFrame:
    """Which analysis tools can run on each uploaded file, and what keeps the others from it."""
    return order_uploads.tool_readiness(*_order_uploads(spark, base))


def uploaded_orders_report(spark: SparkSession, base: str, skipped_path: str | None = None) -> DataFrame:
    """Weekly revenue, best products and customers, segments, churn, quadrants and price
    elasticity of every uploaded file.

    Tools that could not run on a file are written to ``skipped_path`` with the reason."""
    rows, missing = _order_uploads(spark, base)
    rows, _ = materialize(order_uploads.accepted(rows, missing))
    blocked = order_uploads.tool_readiness(rows, missing).where("status = 'blocked'").where(F.col("tool").isin(*order_uploads.TOOLS))
    _note_beside(blocked.select(
        "upload_id", "tool", F.concat(F.lit("no column for "), F.array_join("missing_roles", ", ")).alias("reason")), "skipped_tools", skipped_path)
    return order_uploads.run_tools(rows)
