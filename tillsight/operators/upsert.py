"""Day-by-day merge of order lines into a current table keyed by line.

Each ingestion day is one commit: its rows (latest per key within the day)
are written as the day's own partition with a dynamic partition overwrite, so
re-running a day replaces exactly that day and changes nothing else. After
the data is written, the day is appended to a commit log. A restart reads the
log and resumes at the first day not committed; a day that was written but
not logged is simply written again.

The current table resolves, per key, the row with the latest ``order_col``
over all committed days (one grouped aggregation). Several days are written
by one Spark job (``days_per_job``) so a long history does not turn into one
job per day; each day still lands as its own partition and log entry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _committed_days(spark: SparkSession, target: str) -> set[dt.date]:
    try:
        return {r[0] for r in spark.read.parquet(f"{target}/_commits").select("day").distinct().collect()}
    except AnalysisException:
        return set()


def merge_by_day(
    source: DataFrame,
    target: str,
    key: str = "line_id",
    order_col: str = "ingested_at",
    days_per_job: int = 92,
    stop_after_days: int | None = None,
) -> list[dt.date]:
    """Merge the source into ``target`` one ingestion day at a time, in day
    order, skipping committed days. ``stop_after_days`` ends the run early
    (as a stop would). Returns the days merged by this run."""
    spark = source.sparkSession
    day = F.to_date(order_col)
    done = _committed_days(spark, target)
    pending = sorted(d for (d,) in source.select(day.alias("d")).where("d is not null").distinct().collect()
                     if d not in done)
    if stop_after_days is not None:
        pending = pending[:stop_after_days]
    cols = source.columns
    merged = []
    for start in range(0, len(pending), days_per_job):
        chunk = pending[start:start + days_per_job]
        lo = dt.datetime.combine(chunk[0], dt.time())
        hi = dt.datetime.combine(chunk[-1] + dt.timedelta(days=1), dt.time())
        rows = source.where((F.col(order_col) >= F.lit(lo)) & (F.col(order_col) < F.lit(hi)))
        rows = rows.withColumn("ingest_day", day).where(F.col("ingest_day").isin(chunk))
        latest = rows.groupBy("ingest_day", key).agg(F.max(F.struct(order_col, *[c for c in cols if c != order_col])).alias("r"))
        latest.select("ingest_day", *[F.col(f"r.{c}").alias(c) for c in cols]).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("ingest_day").parquet(f"{target}/days")
        spark.createDataFrame([(d,) for d in chunk], "day date").coalesce(1).write.mode("append").parquet(
            f"{target}/_commits"
        )
        merged += chunk
    return merged


def current_table(spark: SparkSession, target: str, columns: list[str], key: str = "line_id",
                  order_col: str = "ingested_at") -> DataFrame:
    """The current row per key over all committed days."""
    done = sorted(_committed_days(spark, target))
    days = spark.read.parquet(f"{target}/days").where(F.col("ingest_day").isin(done))
    latest = days.groupBy(key).agg(F.max(F.struct(order_col, *[c for c in columns if c != order_col])).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in columns])
