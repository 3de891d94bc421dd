"""Spark session settings the library relies on.

Every operator assumes the session time zone is UTC: calendar days, weeks and
months of the retail tables are UTC days. ``build_session`` sets that together
with adaptive query execution (runtime coalescing of small shuffle partitions
and splitting of skewed join partitions), which the heavy joins depend on.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "tillsight",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset so the
    cluster's settings apply; AQE then sizes shuffle partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and state.

    Jobs that cut lineage or keep streaming state write below it, so it must be
    a location every executor can reach (HDFS, object store, shared mount).
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the SparkContext.

    ``DataFrame.checkpoint`` needs ``SparkContext.setCheckpointDir``; the
    folder itself always comes from the session setting.
    """
    path = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path + "/rdd")
    return path
