"""Exact quantiles per group."""
from tillsight.plans import profiling


def _joins_of_quartiles(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if "Join Inner" in line and "_g#" in line]


def test_outlier_counts_leave_values_where_they_are(spark, root):
    joins = _joins_of_quartiles(profiling.outlier_counts(spark, f"{root}/sf0.001"))
    assert joins and all("strategy=broadcast" in line for line in joins)


def test_report_leaves_values_where_they_are(spark, root):
    joins = _joins_of_quartiles(profiling.eda_report(spark, f"{root}/sf0.001"))
    assert joins and all("strategy=broadcast" in line for line in joins)
