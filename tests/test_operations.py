import pytest

from tests.oracle import assert_same, duck, spark_rows
from tillsight.plans import evaluation as ev
from tillsight.plans import operations as q

CASES = [
    (q.detect_anomalies, q.DETECT_ANOMALIES_SQL, ["seq", "metric"], {"z_score": 1e-9}),
    (q.top_anomalies, q.TOP_ANOMALIES_SQL, ["rank"], {"z_score": 1e-9}),
    (q.anomaly_action_shortlist, q.ANOMALY_ACTION_SHORTLIST_SQL, ["seq", "metric"], {}),
    (q.global_zscore_anomalies, q.GLOBAL_ZSCORE_ANOMALIES_SQL, ["line_id"], {"z_score": 1e-9}),
    (q.segment_revenue, q.SEGMENT_REVENUE_SQL, ["rank"], {"revenue": 1e-6}),
    (q.live_tail_latest, q.LIVE_TAIL_LATEST_SQL, ["seq"], {}),
    (q.current_action_outcome, q.CURRENT_ACTION_OUTCOME_SQL, ["action_id"], {}),
    (q.arm_outcome_counts, q.ARM_OUTCOME_COUNTS_SQL, ["username", "action"], {"mean": 1e-12}),
    (q.action_success_rates, q.ACTION_SUCCESS_RATES_SQL, ["action"], {"success_rate": 1e-12}),
    (q.newest_actions_per_user, q.NEWEST_ACTIONS_PER_USER_SQL, ["username", "position"], {}),
    (q.alert_cooldown, q.ALERT_COOLDOWN_SQL, ["attempt_id"], {}),
    (q.alert_channels, q.ALERT_CHANNELS_SQL, ["attempt_id"], {}),
    (q.question_rate_limit, q.QUESTION_RATE_LIMIT_SQL, ["question_id"], {}),
    (ev.score_eval_cases, ev.SCORE_EVAL_CASES_SQL, ["result_id"], {}),
    (ev.eval_run_report, ev.EVAL_RUN_REPORT_SQL, ["run_id"], {}),
    (ev.eval_report_by_tool, ev.EVAL_REPORT_BY_TOOL_SQL, ["run_id", "tool"], {}),
    (ev.eval_report_by_tag, ev.EVAL_REPORT_BY_TAG_SQL, ["run_id", "tag"], {}),
    (ev.eval_regression_check, ev.EVAL_REGRESSION_CHECK_SQL, ["run_id"], {"delta": 1e-9}),
    (ev.select_eval_cases, ev.SELECT_EVAL_CASES_SQL, ["case_id"], {}),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, folder, query, sql, key, tol):
    base = f"{root}/{folder}"
    assert_same(query(spark, base), duck(base), sql, key, tol)


def test_explanations_name_region_product_and_revenue(spark, root):
    base = f"{root}/sf0.01"
    hits = {(r["seq"], r["metric"]): r for r in spark_rows(q.detect_anomalies(spark, base))}
    rows = spark_rows(q.anomaly_explanations(spark, base))
    assert len(rows) == len(hits)
    for r in rows:
        h = hits[(r["seq"], r["metric"])]
        assert r["severity"] == "medium" and len(r["bullets"]) == 3
        assert f"{h['revenue']:.2f}" in r["cause"]
        if h["region"] is not None:
            assert h["region"] in r["cause"] and h["region"] in r["bullets"][0]
        if h["product_id"] is not None:
            assert h["product_id"] in r["cause"] and h["product_id"] in r["bullets"][1]
