"""Shared inputs of the query functions.

A query function takes ``(spark, base)`` where ``base`` is the folder holding
the Parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.tables import read_table, unique_lines

# DuckDB building block of the SQL statements of the results: order lines with one row per
# line_id (copies of a line are identical, so any copy will do).
UNIQUE_LINES_CTE = (
    "l AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY line_id) = 1)"
)


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines, one row per line_id."""
    return unique_lines(read_table(spark, base, "order_lines"))


def shared_order_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Order lines, one row per line_id, written once to the checkpoint folder
    for queries that feed many analyses from them: each analysis then reads
    the de-duplicated lines instead of repeating the scan and the shuffle.
    Name the ``columns`` that the analyses read, and no others are shuffled and
    written."""
    from tillsight.functions.persist import materialize

    lines = order_lines(spark, base)
    return materialize(lines.select(*columns) if columns else lines)[0]


def raw_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Order lines as delivered, copies included."""
    return read_table(spark, base, "order_lines")


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)
