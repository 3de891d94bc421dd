"""Chart-ready tables: the data behind the usual charts, computed in Spark
(no plotting). Each is a small projection of an analytics result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns over
    pairwise-complete rows (diagonal 1), long form (row, col, pearson, pairs);
    pairs with a constant side have no value. All pairs come from one
    aggregation."""
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
            aggs += [F.count(xa).alias(f"{a}|{b}|n"), F.covar_pop(xa, xb).alias(f"{a}|{b}|c"),
                     F.stddev_pop(xa).alias(f"{a}|{b}|sa"), F.stddev_pop(xb).alias(f"{a}|{b}|sb")]
    aggs += [F.count(c).alias(f"{c}|n") for c in columns]
    wide = lines.agg(*aggs)
    entries = []
    for i, a in enumerate(columns):
        entries.append(F.struct(F.lit(a).alias("row"), F.lit(a).alias("col"), F.lit(1.0).alias("pearson"),
                                F.col(f"`{a}|n`").alias("pairs")))
        for b in columns[i + 1:]:
            r = F.when((F.col(f"`{a}|{b}|sa`") > 0) & (F.col(f"`{a}|{b}|sb`") > 0),
                       F.col(f"`{a}|{b}|c`") / (F.col(f"`{a}|{b}|sa`") * F.col(f"`{a}|{b}|sb`")))
            n = F.col(f"`{a}|{b}|n`")
            entries.append(F.struct(F.lit(a).alias("row"), F.lit(b).alias("col"), r.alias("pearson"), n.alias("pairs")))
            entries.append(F.struct(F.lit(b).alias("row"), F.lit(a).alias("col"), r.alias("pearson"), n.alias("pairs")))
    return wide.select(F.inline(F.array(*entries)))


def calendar_gantt(calendar: DataFrame) -> DataFrame:
    """Calendar entries as Gantt bars: each action runs Monday to Sunday of
    its week."""
    return calendar.select(
        "week_start", F.date_add("week_start", 6).alias("week_end"), "category", "action", "bandit_arm",
        "confidence", "score",
    )


def quadrant_guides(quadrants: DataFrame, growth_at: float = 0.05) -> DataFrame:
    """The two guide lines of the quadrant chart: the median product revenue
    (hi/lo split) and the growth threshold."""
    return quadrants.agg(
        F.median("revenue").alias("revenue_split"), F.lit(growth_at).alias("growth_split"),
        F.count(F.lit(1)).alias("products"),
    )
