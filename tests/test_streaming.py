"""Streaming jobs: the final tables equal their batch definitions, also when
the job is stopped after one micro-batch and restarted from its checkpoint."""

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tillsight.operators import anomaly
from tillsight.plans import operations, streams
from tillsight.streaming import jobs

BASE = "sf0.001"


def _feed(spark, root, scratch_dir, table, order_col, parts=4):
    """Split a table into ``parts`` files in arrival order, as a landing
    folder would receive them."""
    feed = f"{scratch_dir}/feed-{table}"
    src = spark.read.parquet(f"{root}/{BASE}/{table}.parquet")
    src.repartitionByRange(parts, order_col).sortWithinPartitions(order_col).write.mode("overwrite").parquet(feed)
    return feed


def _in_folder(spark, root, scratch_dir, table, parts=3):
    """A tables folder in which ``table`` is a folder of several files."""
    base = tempfile.mkdtemp(prefix="tables-", dir=scratch_dir)
    spark.read.parquet(f"{root}/{BASE}/{table}.parquet").repartition(parts).write.parquet(f"{base}/{table}.parquet")
    return base


def _run_twice(fn, spark, root, paths, feed, **kw):
    """Run a job over the first file, then again, file by file, once the others have landed."""
    out, ck = paths
    landed = tempfile.mkdtemp(prefix="landed-", dir=os.path.dirname(feed))
    files = sorted(glob.glob(f"{feed}/part-*"))
    assert len(files) > 1
    for part in (files[:1], files[1:]):
        for at, file in enumerate(part):
            copy = shutil.copy(file, landed)
            os.utime(copy, (os.path.getmtime(copy) + at,) * 2)
        fn(spark, f"{root}/{BASE}", out, ck, max_files=1, feed_dir=landed, **kw)


def test_landing_restart(spark, root, scratch_dir):
    feed = _feed(spark, root, scratch_dir, "live_ops", "seq")
    paths = jobs.job_paths(spark, "t-landing", f"{scratch_dir}/landing")
    _run_twice(jobs.land_live_ops, spark, root, paths, feed)
    got = spark.read.parquet(paths[0])
    want = spark.read.parquet(f"{root}/{BASE}/live_ops.parquet").withColumn("event_date", F.to_date("ts"))
    cols = want.columns
    assert got.count() == want.count() == got.select("seq").distinct().count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_dedup_restart(spark, root, scratch_dir):
    feed = _feed(spark, root, scratch_dir, "order_lines", "ingested_at")
    paths = jobs.job_paths(spark, "t-dedup", f"{scratch_dir}/dedup")
    _run_twice(jobs.dedup_order_lines, spark, root, paths, feed)
    got = spark.read.parquet(paths[0])
    src = spark.read.parquet(f"{root}/{BASE}/order_lines.parquet")
    assert got.count() == src.select("line_id").distinct().count() == got.select("line_id").distinct().count()
    assert got.exceptAll(src.dropDuplicates(["line_id"])).count() == 0


def test_window_metrics_restart(spark, root, scratch_dir):
    feed = _feed(spark, root, scratch_dir, "live_ops", "seq")
    paths = jobs.job_paths(spark, "t-window", f"{scratch_dir}/window")
    _run_twice(jobs.window_metrics, spark, root, paths, feed)
    got = jobs.read_window_metrics(spark, paths[0])
    assert_same(got, duck(f"{root}/{BASE}"), streams.LIVE_WINDOW_METRICS_SQL, ["window_start", "region", "product_id"], {"revenue": 1e-6})


def test_cooldown_stream_restart(spark, root, scratch_dir):
    feed = _feed(spark, root, scratch_dir, "alert_attempts", "ts")
    paths = jobs.job_paths(spark, "t-cooldown", f"{scratch_dir}/cooldown")
    _run_twice(jobs.alert_cooldown_stream, spark, root, paths, feed)
    got = spark.read.parquet(paths[0])
    assert_same(got, duck(f"{root}/{BASE}"), operations.ALERT_COOLDOWN_SQL, ["attempt_id"])


def test_action_state_restart_and_replay(spark, root, scratch_dir):
    feed = _feed(spark, root, scratch_dir, "action_log", "ts")
    out, ck = jobs.job_paths(spark, "t-actions", f"{scratch_dir}/actions")
    _run_twice(jobs.action_state_stream, spark, root, (out, ck), feed)
    got = jobs.read_action_state(spark, out)
    assert_same(got, duck(f"{root}/{BASE}"), operations.CURRENT_ACTION_OUTCOME_SQL, ["action_id"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_arrival_hour_scoring_matches_definition(spark, root, folder):
    base = f"{root}/{folder}"
    got = anomaly.detect_by_arrival_hour(spark.read.parquet(f"{base}/live_ops.parquet"))
    assert_same(got, duck(base), streams.STREAMING_ANOMALY_DETECTION_SQL, ["seq", "metric"], {"z_score": 1e-9})


def test_anomaly_stream_equals_batch_when_files_split_hours(spark, root, scratch_dir):
    feed = _feed(spark, root, scratch_dir, "live_ops", "seq", parts=3)
    paths = jobs.job_paths(spark, "t-anomaly", f"{scratch_dir}/anomaly")
    _run_twice(jobs.anomaly_stream, spark, root, paths, feed)
    got = jobs.read_stream_hits(spark, paths[0])
    assert_same(got, duck(f"{root}/{BASE}"), streams.STREAMING_ANOMALY_DETECTION_SQL, ["seq", "metric"], {"z_score": 1e-9})
    closed = jobs.read_stream_hits(spark, paths[0], with_open_hour=False)
    last_hour = spark.read.parquet(feed).select(F.date_trunc("hour", F.max("arrived_at"))).first()[0]
    assert closed.exceptAll(got.where(F.col("batch_hour") < F.lit(last_hour))).count() == 0
    assert spark.read.parquet(f"{paths[0]}/hits").select("v").distinct().count() > 1
    # what goes from batch to batch: one hour's rows and one row per segment and metric
    held = spark.read.parquet(f"{paths[0]}/open").where("v = 2")
    assert held.select(F.date_trunc("hour", "arrived_at")).distinct().count() == 1
    totals = spark.read.parquet(f"{paths[0]}/moments").where("v = 2")
    assert totals.count() == totals.select("region", "product_id", "metric").distinct().count()


def test_arrival_hour_scores_of_large_values(spark):
    """Made-up revenue near a million: a small spread with one outlier, and a constant segment."""
    rows = [(i, f"2025-10-10 {i % 5:02}:10:00", "north", "p1", 1, 1, 1e6 + i % 2 * 0.01) for i in range(60)]
    rows += [(60, "2025-10-10 05:00:00", "north", "p1", 1, 1, 1e6 + 0.1)]
    rows += [(100 + i, f"2025-10-10 {i % 5:02}:20:00", "south", "p2", 1, 1, 1e6 + 0.1) for i in range(30)]
    live = spark.createDataFrame(
        rows, "seq long, arrived_at string, region string, product_id string, orders int, inventory int, revenue double"
    ).withColumn("arrived_at", F.to_timestamp("arrived_at")).withColumn("ts", F.col("arrived_at"))
    hits = [(r.seq, r.metric, r.scope) for r in anomaly.detect_by_arrival_hour(live).collect()]
    assert hits == [(60, "revenue", "segment")]


def test_rate_limit_stream_restart(spark, root, scratch_dir):
    feed = _feed(spark, root, scratch_dir, "user_questions", "asked_at")
    paths = jobs.job_paths(spark, "t-rate", f"{scratch_dir}/rate")
    _run_twice(jobs.question_rate_limit_stream, spark, root, paths, feed)
    got = spark.read.parquet(paths[0])
    assert_same(got, duck(f"{root}/{BASE}"), operations.QUESTION_RATE_LIMIT_SQL, ["question_id"])


def test_late_rows_count(spark, scratch_dir):
    """Made-up events and questions; the second file brings some from long before the first."""
    def feed(name, rows, schema):
        folder = f"{scratch_dir}/late-{name}"
        for part in rows:
            spark.createDataFrame(part, schema).select("*").withColumn("at", F.to_timestamp("at")).coalesce(1).write.mode("append").parquet(folder)
        return folder

    events = [[("2025-10-10 12:00:00", "north", 2)], [("2025-10-06 08:00:00", "north", 3), ("2025-10-10 12:01:00", "north", 5)]]
    folder = feed("events", events, "at string, region string, orders int")
    named = f"{scratch_dir}/late-events-named"
    for file in sorted(spark.read.parquet(folder).inputFiles()):
        spark.read.parquet(file).withColumnRenamed("at", "ts").write.mode("append").parquet(named)
    out, ck = jobs.job_paths(spark, "t-late", f"{scratch_dir}/late-windows")
    jobs.window_metrics(spark, scratch_dir, out, ck, max_files=1, feed_dir=named)
    got = sorted((str(r.window_start), r.events, r.orders) for r in jobs.read_window_metrics(spark, out).collect())
    assert got == [("2025-10-06 08:00:00", 1, 3), ("2025-10-10 12:00:00", 2, 7)]

    questions = [[(1, "2025-10-10 12:00:00", "ann")], [(2, "2025-10-10 11:30:00", "ann")]]
    folder = feed("questions", questions, "question_id long, at string, username string")
    named = f"{scratch_dir}/late-questions-named"
    for file in sorted(spark.read.parquet(folder).inputFiles()):
        spark.read.parquet(file).withColumnRenamed("at", "asked_at").write.mode("append").parquet(named)
    out, ck = jobs.job_paths(spark, "t-late-q", f"{scratch_dir}/late-limit")
    jobs.question_rate_limit_stream(spark, scratch_dir, out, ck, max_files=1, feed_dir=named)
    assert sorted((r.question_id, r.admitted) for r in spark.read.parquet(out).collect()) == [(1, True), (2, True)]


def test_action_state_of_a_table_in_several_files(spark, root, scratch_dir):
    got = streams.action_state_upsert_stream(spark, _in_folder(spark, root, scratch_dir, "action_log"))
    assert_same(got, duck(f"{root}/{BASE}"), operations.CURRENT_ACTION_OUTCOME_SQL, ["action_id"])


def test_anomaly_stream_of_a_table_in_several_files(spark, root, scratch_dir):
    got = streams.streaming_anomaly_detection(spark, _in_folder(spark, root, scratch_dir, "live_ops"))
    assert_same(got, duck(f"{root}/{BASE}"), streams.STREAMING_ANOMALY_DETECTION_SQL, ["seq", "metric"], {"z_score": 1e-9})


def test_cooldown_stream_of_a_table_in_several_files(spark, root, scratch_dir):
    got = streams.alert_cooldown_stream(spark, _in_folder(spark, root, scratch_dir, "alert_attempts"))
    assert_same(got, duck(f"{root}/{BASE}"), operations.ALERT_COOLDOWN_SQL, ["attempt_id"])


def test_landing_of_a_table_in_several_files(spark, root, scratch_dir):
    got = streams.live_ops_stream_landing(spark, _in_folder(spark, root, scratch_dir, "live_ops"))
    assert_same(got, duck(f"{root}/{BASE}"), streams.LIVE_OPS_STREAM_LANDING_SQL, ["seq"])


def test_window_metrics_of_a_table_in_several_files(spark, root, scratch_dir):
    got = streams.live_window_metrics(spark, _in_folder(spark, root, scratch_dir, "live_ops"))
    assert_same(got, duck(f"{root}/{BASE}"), streams.LIVE_WINDOW_METRICS_SQL, ["window_start", "region", "product_id"], {"revenue": 1e-6})


def test_dedup_of_a_table_in_several_files(spark, root, scratch_dir):
    got = streams.order_lines_stream_dedup(spark, _in_folder(spark, root, scratch_dir, "order_lines"))
    assert_same(got, duck(f"{root}/{BASE}"), streams.ORDER_LINES_STREAM_DEDUP_SQL, ["line_id"])


def test_rate_limit_stream_of_a_table_in_several_files(spark, root, scratch_dir):
    got = streams.question_rate_limit_stream(spark, _in_folder(spark, root, scratch_dir, "user_questions"))
    assert_same(got, duck(f"{root}/{BASE}"), operations.QUESTION_RATE_LIMIT_SQL, ["question_id"])
