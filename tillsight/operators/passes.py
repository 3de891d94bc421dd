"""One operations pass over the live feed: detect anomalies, keep the
strongest, shortlist and pick an action for each (Thompson sampling on the
segment owner's outcome history), log the picks as pending actions and raise
alert claims that go through the cooldown together with the alert history.

The pass is one lazy plan over the whole feed; instead of looping over users,
the user is a column (the owner of each segment), so all users are handled
by the same job.

``logged_pass`` keeps what each pass did. An action and its alert claim are one
row of the log, written in one commit under the id of the pass, so a stop never
leaves one without the other, and later passes build on both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillsight.operators import actions, alerts, anomaly
from tillsight.session import ensure_checkpoint_dir


def alert_severity(z: F.Column) -> F.Column:
    """Severity of an alert from the strength of its anomaly."""
    a = F.abs(z)
    return F.when(a >= 5, "critical").when(a >= 4, "high").when(a >= 3, "medium").otherwise("low")


def operations_pass(
    live: DataFrame,
    log: DataFrame,
    attempts: DataFrame,
    threshold: float = 2.5,
    top_k: int = 50,
    cooldown_s: int = 1800,
    seed: int = 42,
    handled: DataFrame | None = None,
) -> DataFrame:
    """The strongest anomalies with their actions and alerts, without those in
    ``handled`` (``seq``, ``metric``)."""
    hits = anomaly.detect_anomalies(live, threshold=threshold)
    if handled is not None:
        hits = hits.join(handled.select("seq", "metric"), ["seq", "metric"], "left_anti")
    top = anomaly.top_anomalies(hits, top_k).select("rank", "seq", "metric")
    chosen = anomaly.action_shortlist(hits).join(F.broadcast(top), ["seq", "metric"])
    counts = actions.arm_outcome_counts(actions.current_outcome(log))
    picks = actions.thompson_pick(chosen.drop("rank"), counts, actions.segment_owners(log), seed)
    picks = picks.join(F.broadcast(top), ["seq", "metric"]).join(
        hits.select("seq", "metric", "z_score", "scope"), ["seq", "metric"]
    )
    pass_time = live.select(F.max("arrived_at")).scalar()
    next_action = log.select(F.coalesce(F.max("action_id"), F.lit(0))).scalar()
    next_attempt = attempts.select(F.coalesce(F.max("attempt_id"), F.lit(0))).scalar()
    by_rank = Window.orderBy("rank")
    logged = picks.select(
        "*",
        (next_action + F.row_number().over(by_rank)).alias("action_id"),
        (next_attempt + F.row_number().over(by_rank)).alias("attempt_id"),
        F.lit(pass_time).alias("ts"),
        F.concat_ws(":", F.coalesce("username", F.lit("")), F.coalesce("region", F.lit("")),
                    F.coalesce("product_id", F.lit(""))).alias("dedupe_key"),
        alert_severity(F.col("z_score")).alias("severity"),
    )
    claims = logged.select("attempt_id", "ts", "dedupe_key", "severity")
    history = attempts.select("attempt_id", "ts", "dedupe_key", "severity")
    decided = alerts.cooldown_decisions(history.unionByName(claims), cooldown_s, extra=["severity"])
    fired = decided.join(claims.select("attempt_id"), "attempt_id", "left_semi").select("attempt_id", "fired")
    rank = alerts.severity_rank(F.col("severity"))
    return logged.join(fired, "attempt_id").select(
        "rank", "seq", "metric", "region", "product_id", "z_score", "scope", "username", "candidates",
        "action", "theta", "action_id", "ts", F.lit("pending").alias("outcome"), "attempt_id", "dedupe_key",
        "severity", "fired", (F.col("fired") & (rank >= 0)).alias("chat"), (F.col("fired") & (rank >= 2)).alias("email"),
    ).orderBy("rank")


def read_log(spark: SparkSession, target: str) -> DataFrame | None:
    """All rows of the passes logged below ``target``, with their ``pass_id``; None before the first."""
    try:
        return spark.read.parquet(target).withColumn("pass_id", F.col("pass_id").cast("long"))
    except AnalysisException:
        return None


def logged_pass(
    live: DataFrame,
    log: DataFrame,
    attempts: DataFrame,
    target: str,
    handler: Callable[[DataFrame, int], None] | None = None,
    **options,
) -> DataFrame:
    """Run one operations pass, log it below ``target`` and return its rows.

    A pass is known by the latest arrival in the feed (``pass_id``, microseconds;
    0 for an empty feed). A feed without news is not handled again: the logged
    rows come back. Earlier passes count as history, their picks as pending
    actions and their claims in the cooldown, and their anomalies are not taken
    up again.

    ``handler(rows, pass_id)`` gets the rows of a new pass before they are logged.
    If it fails, nothing is logged and the next run repeats the pass with the same id.
    ``options`` are those of ``operations_pass``.
    """
    spark = live.sparkSession
    pass_id = live.select(F.coalesce(F.unix_micros(F.max("arrived_at")), F.lit(0))).first()[0]
    done = read_log(spark, target)
    if done is not None:
        if not done.where(F.col("pass_id") == pass_id).isEmpty():
            return done.where(F.col("pass_id") == pass_id).drop("pass_id").orderBy("rank")
        done = done.where(F.col("pass_id") < pass_id)
        log = log.unionByName(done.select(*log.columns))
        attempts = attempts.select("attempt_id", "ts", "dedupe_key", "severity").unionByName(
            done.select("attempt_id", "ts", "dedupe_key", "severity"))
    rows = operations_pass(live, log, attempts, handled=done, **options)
    if handler:
        # the handler and the log have to see the same rows
        ensure_checkpoint_dir(spark)
        rows = rows.checkpoint()
        handler(rows, pass_id)
    # a pass has top_k rows at most, so its partition is a single file
    rows.coalesce(1).withColumn("pass_id", F.lit(pass_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("pass_id").parquet(target)
    done = read_log(spark, target)
    if done is None:  # nothing was ever found
        return rows
    return done.where(F.col("pass_id") == pass_id).drop("pass_id").orderBy("rank")
