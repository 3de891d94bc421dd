"""Structured Streaming jobs over the append-only tables.

Every job reads its table as a file stream with the table's explicit schema,
keeps its progress in a checkpoint folder (below the session's shared
checkpoint directory unless given) and can be stopped and restarted: Spark
replays an unfinished micro-batch with the same batch id, and every sink here
is either Spark's exactly-once file sink or a ``foreachBatch`` writer that
overwrites the output of its own batch id, so a replay never counts twice.

``run_available`` drives a job over everything available now and returns when
it is done; a scheduler can instead start the same query with a processing-
time trigger.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from tillsight.operators import anomaly
from tillsight.session import checkpoint_dir
from tillsight.sources.tables import stream_table


def job_paths(spark: SparkSession, job: str, root: str | None = None) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a job run."""
    root = root or f"{checkpoint_dir(spark)}/streams/{job}/{uuid.uuid4().hex}"
    return f"{root}/output", f"{root}/checkpoint"


def run_available(writer, once: bool = False) -> None:
    """Run a prepared ``DataStreamWriter`` over all data available now (or a
    single micro-batch when ``once``) and wait for it to finish."""
    trigger = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    query = trigger.start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def start_scheduled(writer, every: str = "30 seconds"):
    """Start a prepared ``DataStreamWriter`` on a processing-time schedule
    (the streaming form of a periodic operations loop); returns the running
    query for the caller to monitor or stop."""
    return writer.trigger(processingTime=every).start()


# -- landing ------------------------------------------------------------------

def land_live_ops(spark: SparkSession, base: str, out: str, checkpoint: str,
                  max_files: int | None = None, once: bool = False,
        feed_dir: str | None = None) -> None:
    """Land the live feed into a table partitioned by event date (UTC day of
    ts, null when ts is null). The file sink commits each micro-batch once."""
    stream = stream_table(spark, base, "live_ops", max_files, feed_dir).withColumn("event_date", F.to_date("ts"))
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("event_date").outputMode("append").option("path", out))
    run_available(writer, once)


# -- de-duplication -----------------------------------------------------------

def dedup_order_lines(spark: SparkSession, base: str, out: str, checkpoint: str,
                      max_files: int | None = None, once: bool = False,
        feed_dir: str | None = None) -> None:
    """Pass each order line on once: the ids already emitted are kept as
    streaming state (RocksDB-backed when the session enables it), so a copy is
    dropped however late it arrives."""
    stream = stream_table(spark, base, "order_lines", max_files, feed_dir).dropDuplicates(["line_id"])
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").option("path", out))
    run_available(writer, once)


# -- windowed metrics ---------------------------------------------------------

def _window_totals(events: DataFrame) -> DataFrame:
    return events.where(F.col("ts").isNotNull()).groupBy(
        F.window("ts", "15 minutes").start.alias("window_start"), "region", "product_id"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def window_metrics(spark: SparkSession, base: str, out: str, checkpoint: str,
                   max_files: int | None = None, once: bool = False, feed_dir: str | None = None) -> None:
    """Fifteen-minute tumbling windows per region and product on event time.
    Every micro-batch writes the totals of its own rows under its batch id;
    ``read_window_metrics`` adds them up. So no state is kept, and a row counts
    however late it arrives."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _window_totals(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    stream = stream_table(spark, base, "live_ops", max_files, feed_dir)
    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), once)


def read_window_metrics(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).groupBy("window_start", "region", "product_id").agg(
        F.sum("events").alias("events"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


# -- alert cooldown -----------------------------------------------------------

def _cooldown_state_fn(cooldown_us: int):
    def decide(key, batches: Iterator[pd.DataFrame], state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["_us", "attempt_id"])
        last = state.get[0] if state.exists else None
        times = rows["_us"].to_numpy()
        fired = np.zeros(len(rows), dtype=bool)
        pos = 0 if last is None else int(np.searchsorted(times, last + cooldown_us, side="left"))
        while pos < len(times):
            fired[pos] = True
            last = int(times[pos])
            pos = int(np.searchsorted(times, last + cooldown_us, side="left"))
        state.update((last,))
        expiry_ms = (last + cooldown_us) // 1000
        if expiry_ms > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(expiry_ms)
        yield pd.DataFrame({"attempt_id": rows["attempt_id"], "dedupe_key": rows["dedupe_key"],
                            "_us": rows["_us"], "fired": fired})

    return decide


def alert_cooldown_stream(spark: SparkSession, base: str, out: str, checkpoint: str, cooldown_s: int = 1800,
                          lateness: str = "1 hour", max_files: int | None = None, once: bool = False,
        feed_dir: str | None = None) -> None:
    """The alert cooldown as a stateful stream: per dedupe key the state is
    the last fire time, dropped once the watermark passes last fire +
    cooldown (a later claim of that key fires anyway). Empty and null keys
    always fire and bypass the state."""
    cooldown_us = cooldown_s * 1_000_000
    stream = stream_table(spark, base, "alert_attempts", max_files, feed_dir).withWatermark("ts", lateness)
    base_cols = stream.select("attempt_id", "dedupe_key", "ts", F.unix_micros("ts").alias("_us"))
    gated_key = F.col("dedupe_key").isNotNull() & (F.col("dedupe_key") != "")
    gated = base_cols.where(gated_key).groupBy("dedupe_key").applyInPandasWithState(
        _cooldown_state_fn(cooldown_us),
        outputStructType="attempt_id long, dedupe_key string, _us long, fired boolean",
        stateStructType="last long",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    bypass = base_cols.where(~gated_key).select("attempt_id", "dedupe_key", "_us", F.lit(True).alias("fired"))
    result = gated.unionByName(bypass).select(
        "attempt_id", "dedupe_key", F.timestamp_micros("_us").alias("ts"), "fired"
    )
    writer = (result.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").option("path", out))
    run_available(writer, once)


# -- current state of actions -------------------------------------------------

def _latest_version(spark: SparkSession, state: str, below: int) -> DataFrame | None:
    try:
        versions = spark.read.parquet(state).select("v").distinct().where(F.col("v") < below).collect()
    except AnalysisException:
        return None
    if not versions:
        return None
    v = max(r[0] for r in versions)
    return spark.read.parquet(f"{state}/v={v}")


def action_state_stream(spark: SparkSession, base: str, state: str, checkpoint: str,
                        max_files: int | None = None, once: bool = False,
        feed_dir: str | None = None) -> None:
    """Keep a current-state table of actions from the append-only log. Each
    micro-batch folds its rows into the previous version (earliest row keeps
    the identity, latest (ts, outcome) the outcome) and writes version
    ``v=<batch id>``; a replayed batch rebuilds the same version from the
    same predecessor, so it is idempotent."""
    stream = stream_table(spark, base, "action_log", max_files, feed_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("action_id").agg(
            F.min(F.struct("ts", "username", "region", "product_id", "action")).alias("f"),
            F.max(F.struct("ts", "outcome")).alias("c"),
        )
        prev = _latest_version(spark, state, batch_id)
        both = fresh if prev is None else fresh.unionByName(prev.select("action_id", "f", "c"))
        merged = both.groupBy("action_id").agg(F.min("f").alias("f"), F.max("c").alias("c"))
        merged.write.mode("overwrite").parquet(f"{state}/v={batch_id}")

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold), once)


def read_action_state(spark: SparkSession, state: str) -> DataFrame:
    latest = _latest_version(spark, state, 2**62)
    if latest is None:
        raise FileNotFoundError(f"no committed state under {state}")
    return latest.select(
        "action_id",
        F.col("f.username").alias("username"), F.col("f.region").alias("region"),
        F.col("f.product_id").alias("product_id"), F.col("f.action").alias("action"),
        F.col("c.outcome").alias("outcome"), F.col("f.ts").alias("opened_at"), F.col("c.ts").alias("decided_at"),
    )


# -- anomaly scoring as rows arrive ------------------------------------------

def anomaly_stream(spark: SparkSession, base: str, out: str, checkpoint: str,
                   max_files: int | None = None, once: bool = False,
        feed_dir: str | None = None) -> None:
    """Score the live feed as it arrives. An arrival hour closes with the first row
    of a later one; its rows are then scored once, against all rows that arrived
    up to its end, and their hits appended to ``hits``.

    From batch to batch go only the rows of the open hour (``open``) and the added
    up moments of each segment and metric (``moments``), so a batch costs the
    same however long the feed has run. Each batch writes its parts under its
    own id from those of the batch before: a replay changes nothing. A row that
    arrives after its hour closed is scored with the next hour that closes, against
    the rows closed before and those of its own hour."""
    stream = stream_table(spark, base, "live_ops", max_files, feed_dir)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        waiting, totals = (_latest_version(spark, f"{out}/{part}", batch_id) for part in ("open", "moments"))
        rows = batch.where(F.col("arrived_at").isNotNull())
        if waiting is not None:
            rows = rows.unionByName(waiting)
        taken = f"{out}/taken/v={batch_id}"
        rows.write.mode("overwrite").parquet(taken)
        rows = spark.read.schema(rows.schema).parquet(taken)
        hour = F.date_trunc("hour", "arrived_at")
        newest = rows.agg(F.max(hour)).first()[0]
        closed = rows.where(hour < F.lit(newest))
        moments = anomaly.hourly_moments(closed)
        if totals is not None:
            moments = moments.unionByName(totals)
        anomaly.score_by_arrival_hour(closed, moments).write.mode("overwrite").parquet(f"{out}/hits/v={batch_id}")
        anomaly.add_up_moments(moments).write.mode("overwrite").parquet(f"{out}/moments/v={batch_id}")
        rows.where(hour == F.lit(newest)).write.mode("overwrite").parquet(f"{out}/open/v={batch_id}")

    run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(take_in), once)


def read_stream_hits(spark: SparkSession, out: str, with_open_hour: bool = True) -> DataFrame:
    """The anomalies found so far. Those of the hour still open are scored at this
    reading and may change until its last row is in; ``with_open_hour=False``
    leaves them out."""
    waiting, totals = (_latest_version(spark, f"{out}/{part}", 2**62) for part in ("open", "moments"))
    if waiting is None:
        return spark.createDataFrame(
            [], "seq long, metric string, batch_hour timestamp, region string, product_id string, "
                "value double, z_score double, scope string")
    so_far = anomaly.score_by_arrival_hour(waiting, anomaly.hourly_moments(waiting).unionByName(totals))
    hits = spark.read.schema(so_far.schema).parquet(f"{out}/hits").drop("v")
    return hits.unionByName(so_far) if with_open_hour else hits


# -- question rate limit ------------------------------------------------------

def _rate_limit_state_fn(limit: int, window_us: int):
    def decide(key, batches: Iterator[pd.DataFrame], state: GroupState):
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["_us", "question_id"])
        admitted = list(state.get[0]) if state.exists else []
        ok, retry = [], []
        for t in rows["_us"].tolist():
            admitted = [a for a in admitted if a > t - window_us]
            if len(admitted) < limit:
                admitted.append(t)
                ok.append(True)
                retry.append(None)
            else:
                ok.append(False)
                retry.append(max(1, (admitted[0] + window_us - t) // 1_000_000 + 1))
        state.update((admitted,))
        yield pd.DataFrame({"question_id": rows["question_id"], "username": rows["username"], "_us": rows["_us"],
                            "admitted": ok, "retry_in_s": pd.array(retry, dtype="Int64")})

    return decide


def question_rate_limit_stream(spark: SparkSession, base: str, out: str, checkpoint: str, limit: int = 5,
                               window_s: int = 60, max_files: int | None = None,
                               once: bool = False, feed_dir: str | None = None) -> None:
    """The sliding-window rate limit as a stateful stream: per user the state
    is the last admitted times (at most ``limit``). It never expires, so a
    question is decided however late it arrives."""
    window_us = window_s * 1_000_000
    stream = stream_table(spark, base, "user_questions", max_files, feed_dir)
    decided = stream.select("question_id", "username", "asked_at", F.unix_micros("asked_at").alias("_us")).groupBy(
        "username"
    ).applyInPandasWithState(
        _rate_limit_state_fn(limit, window_us),
        outputStructType="question_id long, username string, _us long, admitted boolean, retry_in_s long",
        stateStructType="admitted array<long>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    ).select("question_id", "username", F.timestamp_micros("_us").alias("asked_at"), "admitted", "retry_in_s")
    writer = (decided.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append").option("path", out))
    run_available(writer, once)
