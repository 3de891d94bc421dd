"""Materialising intermediate results that several jobs reuse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tillsight.session import checkpoint_dir


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` as a Parquet table below the session's checkpoint folder
    and return the table read back, with its row count.

    The written table survives lost executors and cuts the lineage, so the
    jobs that follow (counts, samples, ranks, several analyses) read it
    instead of recomputing the plan from the source tables; being Parquet,
    later reads still prune columns and push filters down.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    saved = spark.read.parquet(path)
    return saved, saved.count()
