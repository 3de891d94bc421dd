import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, duck_rows, spark_rows
from tillsight.operators import passes
from tillsight.plans import operations


def test_flags_of_the_order_analyses(spark, root):
    flags = spark_rows(operations.degenerate_result_flags(spark, f"{root}/sf0.001"))
    assert all(set(f) == {"tool", "flag", "message"} for f in flags)


def test_operations_pass_invariants(spark, root):
    base = f"{root}/sf0.01"
    rows = spark_rows(operations.operations_pass(spark, base))
    con = duck(base)
    top = duck_rows(con, operations.TOP_ANOMALIES_SQL)
    assert [(r["seq"], r["metric"]) for r in rows] == [(t["seq"], t["metric"]) for t in top]
    max_action = duck_rows(con, "SELECT max(action_id) AS m FROM action_log")[0]["m"]
    assert sorted(r["action_id"] for r in rows) == list(range(max_action + 1, max_action + 1 + len(rows)))
    for r in rows:
        assert r["action"] in r["candidates"] and r["outcome"] == "pending"
        assert r["email"] == (r["fired"] and r["severity"] in ("high", "critical"))
    seen = set()
    for r in sorted(rows, key=lambda r: r["attempt_id"]):
        if r["dedupe_key"] in seen:
            assert not r["fired"]  # a second claim of a key in the same pass is inside the cooldown
        seen.add(r["dedupe_key"])


def test_passes_are_logged_once(spark, root, scratch_dir):
    live, log, attempts = (spark.read.parquet(f"{root}/sf0.001/{name}.parquet") for name in ("live_ops", "action_log", "alert_attempts"))
    target, handled = f"{scratch_dir}/passes", []
    morning = live.where(F.col("arrived_at") < "2025-12-01")

    def fail(rows, pass_id):
        raise ConnectionError("no handler")

    with pytest.raises(ConnectionError):
        passes.logged_pass(morning, log, attempts, target, fail, top_k=5)
    assert passes.read_log(spark, target) is None

    note = lambda rows, pass_id: handled.extend((r.seq, r.metric, r.action_id) for r in rows.collect())
    first = spark_rows(passes.logged_pass(morning, log, attempts, target, note, top_k=5))
    again = spark_rows(passes.logged_pass(morning, log, attempts, target, note, top_k=5))
    assert first == again and len(first) == 5
    second = spark_rows(passes.logged_pass(live, log, attempts, target, note, top_k=5))
    both = [(r["seq"], r["metric"], r["action_id"]) for r in first + second]
    assert sorted(handled) == sorted(both)
    assert len({r[:2] for r in both}) == len({r[2] for r in both}) == len(both) == 10
    assert passes.read_log(spark, target).count() == 10
    nothing = passes.logged_pass(live.limit(0), log, attempts, f"{scratch_dir}/no-passes")
    assert nothing.count() == 0
