"""Scoring of question-routing runs against the test corpus, with run,
tool and tag reports and a regression check between consecutive runs.

Results are joined to the corpus (a fixed-size table, broadcast by Spark's
size check) and scored with array and map functions row by row; the reports
are grouped aggregations over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARGS_TYPE = "map<string, map<string, string>>"


def _share(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(1.0))


def score_cases(runs: DataFrame, cases: DataFrame) -> DataFrame:
    """Per result: tool_match, args_match, no_forbidden, success_match,
    overall (mean of the four) and passed; ratios rounded to 4 decimals."""
    joined = runs.join(
        cases.select(
            "case_id", "expected_tools", "forbidden_tools", "expected_args", "must_succeed", "pass_threshold"
        ),
        "case_id",
    )
    expected = F.array_distinct(F.coalesce("expected_tools", F.array().cast("array<string>")))
    planned = F.array_distinct(F.coalesce("planned_tools", F.array().cast("array<string>")))
    tool_match = _share(F.size(F.array_intersect(expected, planned)), F.size(expected))

    exp_args = F.from_json("expected_args", ARGS_TYPE)
    got_args = F.from_json("planned_args", ARGS_TYPE)
    slots = F.flatten(F.transform(
        F.map_entries(F.coalesce(exp_args, F.create_map().cast(ARGS_TYPE))),
        lambda e: F.transform(
            F.map_entries(F.coalesce(e["value"], F.create_map().cast("map<string,string>"))),
            lambda a: F.struct(e["key"].alias("tool"), a["key"].alias("arg"), a["value"].alias("want")),
        ),
    ))
    matched = F.size(F.filter(
        slots,
        lambda s: F.coalesce(
            F.try_element_at(F.try_element_at(got_args, s["tool"]), s["arg"]) == s["want"], F.lit(False)
        ),
    ))
    args_match = _share(matched, F.size(slots))

    forbidden_hit = F.size(F.array_intersect(F.coalesce("forbidden_tools", F.array().cast("array<string>")), planned)) > 0
    no_forbidden = F.when(forbidden_hit, F.lit(0.0)).otherwise(F.lit(1.0))

    must = F.coalesce("must_succeed", F.array().cast("array<string>"))
    ok = F.coalesce("succeeded_tools", F.array().cast("array<string>"))
    success_match = _share(F.size(F.filter(must, lambda t: F.array_contains(ok, t))), F.size(must))

    scored = joined.select(
        "result_id", "run_id", "case_id", "backend", "ran_at", "pass_threshold",
        tool_match.alias("tm"), args_match.alias("am"), no_forbidden.alias("nf"), success_match.alias("sm"),
    )
    thr = F.col("pass_threshold")
    return scored.select(
        "result_id", "run_id", "case_id", "backend", "ran_at",
        F.round("tm", 4).alias("tool_match"),
        F.round("am", 4).alias("args_match"),
        F.round("nf", 4).alias("no_forbidden"),
        F.round("sm", 4).alias("success_match"),
        F.round((F.col("tm") + F.col("am") + F.col("nf") + F.col("sm")) / 4, 4).alias("overall"),
        ((F.col("tm") >= thr) & (F.col("sm") >= thr) & (F.col("nf") == 1.0)).alias("passed"),
    )


def run_report(scored: DataFrame) -> DataFrame:
    """Per run: backend, start, case counts, mean sub-scores and pass rate."""
    means = [F.round(F.avg(c), 4).alias(f"mean_{c}") for c in
             ["tool_match", "args_match", "no_forbidden", "success_match", "overall"]]
    n_passed = F.count_if("passed")
    return scored.groupBy("run_id").agg(
        F.min("backend").alias("backend"),
        F.min("ran_at").alias("started_at"),
        F.count(F.lit(1)).alias("n_cases"),
        n_passed.alias("n_passed"),
        (F.count(F.lit(1)) - n_passed).alias("n_failed"),
        *means,
        F.round(n_passed / F.count(F.lit(1)), 4).alias("pass_rate"),
    )


def _report_by(scored: DataFrame, cases: DataFrame, array_col: str, out: str) -> DataFrame:
    labels = cases.select("case_id", F.explode(F.array_distinct(array_col)).alias(out))
    return scored.join(labels, "case_id").groupBy("run_id", out).agg(
        F.count(F.lit(1)).alias("n"),
        F.round(F.count_if("passed") / F.count(F.lit(1)), 4).alias("pass_rate"),
        F.round(F.avg("overall"), 4).alias("mean_overall"),
    )


def report_by_tool(scored: DataFrame, cases: DataFrame) -> DataFrame:
    return _report_by(scored, cases, "expected_tools", "tool")


def report_by_tag(scored: DataFrame, cases: DataFrame) -> DataFrame:
    return _report_by(scored, cases, "tags", "tag")


def regression_check(report: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Compare each run's pass rate with the previous run of its backend
    (by start time, then run id); a drop of more than ``tolerance`` is a
    regression. One window row per run, partitioned by backend."""
    w = Window.partitionBy("backend").orderBy("started_at", "run_id")
    base = F.lag("pass_rate").over(w)
    out = report.select("run_id", "backend", "pass_rate", base.alias("baseline_pass_rate"))
    delta = F.col("pass_rate") - F.col("baseline_pass_rate")
    return out.select(
        "run_id", "backend", "pass_rate", "baseline_pass_rate", delta.alias("delta"),
        F.coalesce(delta < -tolerance, F.lit(False)).alias("regression"),
    )


def select_cases(cases: DataFrame, tags: list[str] | None = None, ids: list[str] | None = None) -> DataFrame:
    """Cases holding any of ``tags`` (exact) or whose id is in ``ids``."""
    cond = F.lit(False)
    if tags:
        wanted = F.array(*[F.lit(t) for t in tags])
        cond = cond | F.coalesce(F.arrays_overlap(F.coalesce("tags", F.array().cast("array<string>")), wanted), F.lit(False))
    if ids:
        cond = cond | F.col("case_id").isin(ids)
    return cases.where(cond).select("case_id", "corpus", "question", "tags")
