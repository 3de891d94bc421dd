"""Routing evaluation queries: scoring, reports, regressions, case
selection and bulk routing of logged questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import evals, routing
from tillsight.plans.common import table


def _scored(spark: SparkSession, base: str) -> DataFrame:
    return evals.score_cases(table(spark, base, "case_runs"), table(spark, base, "eval_cases"))


def score_eval_cases(spark: SparkSession, base: str) -> DataFrame:
    """Score every run result against its test case."""
    return _scored(spark, base).drop("ran_at")


def eval_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-run counts, mean sub-scores and pass rate."""
    return evals.run_report(_scored(spark, base))


def eval_report_by_tool(spark: SparkSession, base: str) -> DataFrame:
    """Per run and expected tool: cases, pass rate, mean overall."""
    return evals.report_by_tool(_scored(spark, base), table(spark, base, "eval_cases"))


def eval_report_by_tag(spark: SparkSession, base: str) -> DataFrame:
    """Per run and case tag: cases, pass rate, mean overall."""
    return evals.report_by_tag(_scored(spark, base), table(spark, base, "eval_cases"))


def eval_regression_check(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose pass rate fell more than 2 points below the backend's previous run."""
    return evals.regression_check(eval_run_report(spark, base))


def select_eval_cases(spark: SparkSession, base: str) -> DataFrame:
    """Test cases tagged pricing or churn."""
    return evals.select_cases(table(spark, base, "eval_cases"), tags=["pricing", "churn"])


def route_questions(spark: SparkSession, base: str) -> DataFrame:
    """Route every logged question to tools and arguments."""
    routed = routing.route(table(spark, base, "user_questions"))
    return routed.select("question_id", "username", "backend", "question", "tools", "planned_args", "steps")


_SCORE_CTE = """j AS (SELECT r.*, c.expected_tools, c.forbidden_tools, c.expected_args, c.must_succeed, c.pass_threshold
      FROM case_runs r JOIN eval_cases c USING (case_id)),
e AS (SELECT *, list_distinct(coalesce(expected_tools, [])) AS ex, list_distinct(coalesce(planned_tools, [])) AS pl,
             CAST(expected_args AS JSON) AS ea, CAST(planned_args AS JSON) AS pa FROM j),
slots AS (SELECT result_id, t.key AS tool, a.key AS arg, a.value AS want
          FROM e, json_each(e.ea) t, json_each(t.value) a),
am AS (SELECT s.result_id, count(*) AS total,
              count(*) FILTER (WHERE coalesce(((e.pa -> s.tool) ->> s.arg) = json_extract_string(s.want, '$'), false)) AS matched
       FROM slots s JOIN e USING (result_id) GROUP BY 1),
sc AS (SELECT e.result_id, e.run_id, e.case_id, e.backend, e.ran_at, e.pass_threshold,
              CASE WHEN len(ex) = 0 THEN 1.0 ELSE len(list_intersect(ex, pl)) / len(ex) END AS tm,
              CASE WHEN coalesce(am.total, 0) = 0 THEN 1.0 ELSE am.matched / am.total END AS amv,
              CASE WHEN len(list_intersect(coalesce(forbidden_tools, []), pl)) > 0 THEN 0.0 ELSE 1.0 END AS nf,
              CASE WHEN len(coalesce(must_succeed, [])) = 0 THEN 1.0
                   ELSE len(list_filter(must_succeed, lambda x: list_contains(coalesce(succeeded_tools, []), x))) / len(must_succeed) END AS sm
       FROM e LEFT JOIN am USING (result_id)),
scored AS (SELECT result_id, run_id, case_id, backend, ran_at, round(tm, 4) AS tool_match, round(amv, 4) AS args_match,
                  round(nf, 4) AS no_forbidden, round(sm, 4) AS success_match,
                  round((tm + amv + nf + sm) / 4, 4) AS overall,
                  tm >= pass_threshold AND sm >= pass_threshold AND nf = 1.0 AS passed
           FROM sc)"""

SCORE_EVAL_CASES_SQL = f"""WITH {_SCORE_CTE}
SELECT result_id, run_id, case_id, backend, tool_match, args_match, no_forbidden, success_match, overall, passed FROM scored"""

_REPORT_CTE = f"""{_SCORE_CTE},
rep AS (SELECT run_id, min(backend) AS backend, min(ran_at) AS started_at, count(*) AS n_cases,
               count(*) FILTER (WHERE passed) AS n_passed, count(*) FILTER (WHERE NOT passed) AS n_failed,
               round(avg(tool_match), 4) AS mean_tool_match, round(avg(args_match), 4) AS mean_args_match,
               round(avg(no_forbidden), 4) AS mean_no_forbidden, round(avg(success_match), 4) AS mean_success_match,
               round(avg(overall), 4) AS mean_overall,
               round(count(*) FILTER (WHERE passed) / count(*), 4) AS pass_rate
        FROM scored GROUP BY run_id)"""

EVAL_RUN_REPORT_SQL = f"WITH {_REPORT_CTE} SELECT * FROM rep"

EVAL_REPORT_BY_TOOL_SQL = f"""WITH {_SCORE_CTE},
t AS (SELECT case_id, unnest(list_distinct(expected_tools)) AS tool FROM eval_cases)
SELECT run_id, tool, count(*) AS n, round(count(*) FILTER (WHERE passed) / count(*), 4) AS pass_rate,
       round(avg(overall), 4) AS mean_overall
FROM scored JOIN t USING (case_id) GROUP BY 1, 2"""

EVAL_REPORT_BY_TAG_SQL = f"""WITH {_SCORE_CTE},
t AS (SELECT case_id, unnest(list_distinct(tags)) AS tag FROM eval_cases)
SELECT run_id, tag, count(*) AS n, round(count(*) FILTER (WHERE passed) / count(*), 4) AS pass_rate,
       round(avg(overall), 4) AS mean_overall
FROM scored JOIN t USING (case_id) GROUP BY 1, 2"""

EVAL_REGRESSION_CHECK_SQL = f"""WITH {_REPORT_CTE},
b AS (SELECT run_id, backend, pass_rate,
             lag(pass_rate) OVER (PARTITION BY backend ORDER BY started_at, run_id) AS baseline_pass_rate FROM rep)
SELECT run_id, backend, pass_rate, baseline_pass_rate, pass_rate - baseline_pass_rate AS delta,
       coalesce(pass_rate - baseline_pass_rate < -0.02, false) AS regression FROM b"""

SELECT_EVAL_CASES_SQL = """SELECT case_id, corpus, question, tags FROM eval_cases
WHERE len(list_intersect(coalesce(tags, []), ['pricing', 'churn'])) > 0"""
