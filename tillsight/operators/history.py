"""Per-user question history: retention pruning and the combined feed of
uploads and questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.ranking import position_within


def retention_prune(questions: DataFrame, keep_unpinned: int = 50) -> DataFrame:
    """Every pinned question plus the ``keep_unpinned`` newest unpinned ones per
    user, numbered in display order (pinned first, newest first, ties by the
    larger question_id). The unpinned limit is a window group limit, applied
    map-side before the shuffle."""
    newest = Window.partitionBy("username").orderBy(F.col("asked_at").desc(), F.col("question_id").desc())
    unpinned = (
        questions.where(F.col("pinned") != 1)
        .withColumn("_n", F.row_number().over(newest))
        .where(F.col("_n") <= keep_unpinned)
        .drop("_n")
    )
    kept = questions.where(F.col("pinned") == 1).unionByName(unpinned)
    keyed = kept.select(
        "username", "question_id", "pinned", "asked_at",
        (F.col("pinned") != 1).alias("_unpinned"),
        (-F.unix_micros("asked_at")).alias("_age"),
        (-F.col("question_id")).alias("_qid"),
    )
    return position_within(keyed, ["username"], ["_unpinned", "_age", "_qid"]).select(
        "username", "question_id", "pinned", "asked_at", "position"
    )


def history_feed(upload_lines: DataFrame, questions: DataFrame, limit: int = 50) -> DataFrame:
    """Per user, uploads and questions in one feed: pinned first, then newest,
    then kind, then the larger item id; the first ``limit`` entries."""
    uploads = upload_lines.groupBy("upload_id").agg(
        F.min(F.struct("line_no", "username", "file_name", "uploaded_at")).alias("u")
    ).select(
        F.col("u.username").alias("username"), F.lit("upload").alias("kind"),
        F.col("upload_id").alias("item_id"), F.col("u.file_name").alias("title"),
        F.col("u.uploaded_at").alias("ts"), F.lit(0).alias("pinned"),
    )
    asked = questions.select(
        "username", F.lit("question").alias("kind"), F.col("question_id").alias("item_id"),
        F.col("question").alias("title"), F.col("asked_at").alias("ts"), F.col("pinned").cast("int").alias("pinned"),
    )
    order = Window.partitionBy("username").orderBy(
        (F.col("pinned") == 1).desc(), F.col("ts").desc(), F.col("kind").asc(), F.col("item_id").desc()
    )
    return (
        uploads.unionByName(asked)
        .withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= limit)
        .select("username", "position", "kind", "item_id", "title", "ts", "pinned")
    )
