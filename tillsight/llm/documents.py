"""The text tables and the row key under which work on a text finds its way back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NO_ID = 2**63 - 1
ROWS_PER_BATCH = 1_000


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``doc_key``, ``text_key`` and ``text`` of each row, and no
    other column.

    ``doc_key`` is the id, or the largest long where it is null. Together with
    ``text_key``, a hash of the text, it identifies a row even where an id
    occurs twice with different texts. A null text becomes an empty one.

    Texts travel to Python in batches of ``ROWS_PER_BATCH`` rows, set in the
    session, so that long ones fit in a worker's memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_key"),
        F.xxhash64(text).alias("text_key"),
        text.alias("text"),
    )
