"""Order lines without their repeated copies."""

from pyspark.sql import functions as F

from tillsight.plans.common import shared_order_lines
from tillsight.sources.tables import unique_lines


def test_a_task_holds_a_bounded_number_of_lines(spark):
    """Made-up lines, every thousandth delivered twice."""
    lines = spark.range(4_000_000).select(F.col("id").alias("line_id"), (F.col("id") % 7).alias("quantity"))
    unique = unique_lines(lines.unionByName(lines.where("line_id % 1000 = 0")))
    per_task = unique.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert per_task.sum() == 4_000_000
    assert per_task.max() < 550_000


def test_copies_are_dropped_after_the_shuffle_only(spark):
    plan = unique_lines(spark.range(100).withColumnRenamed("id", "line_id"))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_shared_lines_hold_the_named_columns(spark, root):
    lines = shared_order_lines(spark, f"{root}/sf0.001", ["order_id", "amount"])
    assert lines.columns == ["order_id", "amount"]
    assert lines.count() == shared_order_lines(spark, f"{root}/sf0.001").count()
