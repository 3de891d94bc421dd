"""Profiling of a table: distributions, top values, date ranges,
correlations, outliers, column descriptions, KPIs, data-quality issues and a
fast approximate profile.

Columns are profiled together: several columns are stacked into a long
``(column, value)`` table so one grouped aggregation (one shuffle, partial
aggregation on the map side) covers all of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import fractional_days_between, whole_days_between
from tillsight.functions.persist import materialize
from tillsight.functions.quantiles import exact_quantiles

NUMERIC_COLUMNS = ["quantity", "unit_price", "discount", "amount"]
CATEGORICAL_COLUMNS = ["region", "channel", "product_id", "customer_id"]
TIMESTAMP_COLUMNS = ["order_date", "ingested_at"]


def _stack(df: DataFrame, columns: list[str], value_type: str, keep: list[str] = ()) -> DataFrame:
    """Long form (column, value) of ``columns`` cast to ``value_type``."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("value")) for c in columns
    ])
    return df.select(*keep, F.inline(entries))


def _histogram_bin(v: Column, lo: Column, hi: Column, k: Column) -> Column:
    """Equal-width bin of v in [lo, hi] with k bins, edges at lo + i*(hi-lo)/k;
    left-closed, last bin closed on both sides; edge values land where the
    edge comparison (not the rounded division) puts them."""
    width = (hi - lo) / k

    def edge(i: Column) -> Column:
        return i * width + lo

    guess = F.least(F.greatest(F.floor((v - lo) * (k / (hi - lo))), F.lit(0)), k - 1).cast("int")
    down = F.when(v < edge(guess), guess - 1).otherwise(guess)
    return F.when((down != k - 1) & (v >= edge(down + 1)), down + 1).otherwise(down)


def numeric_profile(lines: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, population std, min, quartiles (exact, linear), max,
    bias-corrected skewness, null share and an equal-width histogram of
    k = min(20, max(5, floor(sqrt(n)))) bins per numeric column."""
    long, stacked = materialize(_stack(lines, columns, "double", keep=["line_id"]))
    rows = stacked // max(len(columns), 1)
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.skewness("value").alias("g1"),
    )
    counts = {r["column"]: r["count"] for r in moments.collect()}
    quant = exact_quantiles(long, "column", "value", [0.25, 0.5, 0.75], few_groups=True)
    qwide = quant.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("p25"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("p75"),
    )
    bins = {c: min(20, max(5, math.isqrt(n))) for c, n in counts.items() if n}
    k_of = F.create_map(*[x for c, k in bins.items() for x in (F.lit(c), F.lit(k))]) if bins else F.create_map()
    ranges = moments.where(F.col("count") > 0).select(
        "column",
        F.when(F.col("min") == F.col("max"), F.col("min") - 0.5).otherwise(F.col("min")).alias("lo"),
        F.when(F.col("min") == F.col("max"), F.col("max") + 0.5).otherwise(F.col("max")).alias("hi"),
        F.element_at(k_of, F.col("column")).alias("k"),
    )
    hist_counts = (
        long.where(F.col("value").isNotNull())
        .join(F.broadcast(ranges), "column")
        .groupBy("column", "k", _histogram_bin(F.col("value"), F.col("lo"), F.col("hi"), F.col("k")).alias("bin"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    hist = hist_counts.groupBy("column", "k").agg(F.map_from_entries(F.collect_list(F.struct("bin", "c"))).alias("m"))
    hist = hist.select(
        "column",
        F.transform(F.sequence(F.lit(0), F.col("k") - 1), lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0))).alias("histogram"),
    )
    n = F.col("count")
    skew = F.when((n <= 2) | (F.col("std") == 0), F.lit(0.0)).otherwise(
        F.coalesce(F.col("g1"), F.lit(0.0)) * F.sqrt(n * (n - 1)) / (n - 2)
    )
    return (
        moments.where(F.col("count") > 0)
        .join(qwide, "column")
        .join(hist, "column")
        .select(
            "column", "count", "mean", "std", "min", "p25", "median", "p75", "max",
            skew.alias("skew"),
            (1 - F.col("count") / F.lit(rows)).alias("null_pct"),
            F.col("histogram").cast("array<bigint>").alias("histogram"),
        )
    )


def categorical_top_values(lines: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS, top: int = 10) -> DataFrame:
    """Top values with counts per categorical column, plus distinct count and
    null share. The per-column top-k window is limited on the map side
    (window group limit), so only ``top`` rows per column and task are
    shuffled to it."""
    rows = lines.select(F.count(F.lit(1))).scalar()
    long = _stack(lines, columns, "string").where(F.col("value").isNotNull())
    freq = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
    per_col = freq.groupBy("column").agg(
        F.sum("count").alias("non_null"), F.count(F.lit(1)).alias("distinct")
    )
    ranked = freq.withColumn(
        "rank", F.row_number().over(Window.partitionBy("column").orderBy(F.col("count").desc(), F.col("value")))
    ).where(F.col("rank") <= top)
    return ranked.join(per_col, "column").select(
        "column", F.col("rank").cast("int").alias("rank"), "value", "count", "non_null", "distinct",
        (1 - F.col("non_null") / rows).alias("null_pct"),
    )


def date_range_profile(lines: DataFrame, columns: list[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Earliest, latest, fractional span in days and null share per timestamp
    column (columns with no value are left out)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"), F.count(c).alias(f"{c}__n")]
    wide = lines.agg(*aggs)
    parts = F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.col(f"{c}__min").alias("min_ts"), F.col(f"{c}__max").alias("max_ts"),
            F.col(f"{c}__n").alias("n"),
        )
        for c in columns
    ])
    return wide.select("_rows", F.inline(parts)).where(F.col("n") > 0).select(
        "column", "min_ts", "max_ts",
        fractional_days_between(F.col("max_ts"), F.col("min_ts")).alias("span_days"),
        (1 - F.col("n") / F.col("_rows")).alias("null_pct"),
    )


def correlation_pairs(lines: DataFrame, columns: list[str] = NUMERIC_COLUMNS, top: int = 10, min_pairs: int = 8) -> DataFrame:
    """Pearson correlation of every column pair over pairwise-complete rows,
    all pairs in one aggregation; pairs with < ``min_pairs`` rows or a constant
    side are left out; strongest ``top`` by |r|."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count(xa).alias(f"{a}|{b}|n"),
            F.covar_pop(xa, xb).alias(f"{a}|{b}|cov"),
            F.stddev_pop(xa).alias(f"{a}|{b}|sa"),
            F.stddev_pop(xb).alias(f"{a}|{b}|sb"),
        ]
    wide = lines.agg(*aggs)
    order = {c: i for i, c in enumerate(columns)}
    entries = F.array(*[
        F.struct(
            F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
            F.lit(order[a]).alias("ia"), F.lit(order[b]).alias("ib"),
            F.col(f"`{a}|{b}|n`").alias("pairs"), F.col(f"`{a}|{b}|cov`").alias("cov"),
            F.col(f"`{a}|{b}|sa`").alias("sa"), F.col(f"`{a}|{b}|sb`").alias("sb"),
        )
        for a, b in pairs
    ])
    long = wide.select(F.inline(entries)).where(
        (F.col("pairs") >= min_pairs) & (F.col("sa") > 0) & (F.col("sb") > 0)
    )
    return (
        long.select("col_a", "col_b", "ia", "ib", (F.col("cov") / (F.col("sa") * F.col("sb"))).alias("pearson"), "pairs")
        .orderBy(F.abs("pearson").desc(), "ia", "ib")
        .limit(top)
        .select("col_a", "col_b", "pearson", "pairs")
    )


def outlier_counts(lines: DataFrame, columns: list[str] = NUMERIC_COLUMNS, min_n: int = 8) -> DataFrame:
    """Outliers per numeric column by the 1.5 IQR fence (exact quartiles) and
    by |z| > 3 with the sample standard deviation."""
    spark = lines.sparkSession
    long, _ = materialize(_stack(lines, columns, "double", keep=["line_id"]))
    moments = long.groupBy("column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("s")
    )
    quart = exact_quantiles(long, "column", "value", [0.25, 0.75], few_groups=True)
    fences = quart.groupBy("column").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )
    all_cols = spark.createDataFrame([(c,) for c in columns], "column string")
    stats = all_cols.join(moments, "column", "left").join(fences, "column", "left")
    iqr = F.col("q3") - F.col("q1")
    v = F.col("value")
    is_iqr = (F.col("n") >= min_n) & (iqr > 0) & ((v < F.col("q1") - 1.5 * iqr) | (v > F.col("q3") + 1.5 * iqr))
    is_z = (F.col("n") >= min_n) & (F.col("s") > 0) & (F.abs(v - F.col("mean")) / F.col("s") > 3)
    flagged = long.where(v.isNotNull()).join(F.broadcast(stats), "column").groupBy("column").agg(
        F.count_if(is_iqr).alias("iqr_outliers"), F.count_if(is_z).alias("z_outliers")
    )
    return stats.join(flagged, "column", "left").select(
        "column",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("iqr_outliers", F.lit(0)).cast("long").alias("iqr_outliers"),
        F.coalesce("z_outliers", F.lit(0)).cast("long").alias("z_outliers"),
        F.when(F.coalesce("n", F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.coalesce("iqr_outliers", F.lit(0)) / F.col("n")).alias("share_raw"),
    ).withColumnRenamed("share_raw", "outlier_share")


_NUMERIC_TYPES = {"bigint", "int", "double", "float", "smallint", "tinyint"}


def describe_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type name, null share in percent
    (3 dp), mean/min/max for numeric columns or the distinct count otherwise."""
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    numeric = [name for _, name, t in fields if t in _NUMERIC_TYPES]
    other = [name for _, name, t in fields if t not in _NUMERIC_TYPES]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for _, name, _t in fields:
        aggs.append(F.count(name).alias(f"{name}__n"))
    for name in numeric:
        c = F.col(name).cast("double")
        aggs += [F.avg(c).alias(f"{name}__mean"), F.min(c).alias(f"{name}__min"), F.max(c).alias(f"{name}__max")]
    wide = df.agg(*aggs)
    distinct = {}
    if other:
        long = _stack(df, other, "string").where(F.col("value").isNotNull())
        distinct = dict(long.select("column", "value").distinct().groupBy("column").count().collect())
    entries = F.array(*[
        F.struct(
            F.lit(name).alias("column"), F.lit(pos).alias("position"), F.lit(t).alias("dtype"),
            F.col(f"{name}__n").alias("n"),
            (F.col(f"{name}__mean") if name in numeric else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"{name}__min") if name in numeric else F.lit(None).cast("double")).alias("min"),
            (F.col(f"{name}__max") if name in numeric else F.lit(None).cast("double")).alias("max"),
            (F.lit(None).cast("long") if name in numeric else F.lit(distinct.get(name, 0)).cast("long")).alias("distinct"),
        )
        for pos, name, t in fields
    ])
    return wide.select("_rows", F.inline(entries)).select(
        "column", F.col("position").cast("int").alias("position"), "dtype",
        F.round(100.0 * (F.col("_rows") - F.col("n")) / F.col("_rows"), 3).alias("null_pct"),
        "mean", "min", "max", "distinct",
    )


def kpi_tiles(lines: DataFrame) -> DataFrame:
    """Revenue, orders, customers, products, first/last order, whole-day span
    and line count, one row."""
    return lines.agg(
        F.sum("amount").alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("product_id").alias("products"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("lines"),
    ).select(
        "revenue", "orders", "customers", "products", "first_order", "last_order",
        whole_days_between(F.col("last_order"), F.col("first_order")).alias("span_days"),
        "lines",
    )


def issue_scan(raw: DataFrame, key: str = "line_id") -> DataFrame:
    """Data-quality issues of a raw table: empty, columns over half null,
    exact duplicate rows and duplicate keys; one row per issue found."""
    names = raw.columns
    aggs = [F.count(F.lit(1)).alias("_rows"), F.countDistinct(key).alias("_keys")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in names]
    wide = raw.agg(*aggs)
    distinct_rows = raw.distinct().select(F.count(F.lit(1))).scalar()
    entries = [F.struct(F.lit("empty").alias("issue"), F.lit(None).cast("string").alias("column"),
                        F.lit(0).cast("long").alias("affected"), (F.col("_rows") == 0).alias("hit"))]
    for c in names:
        entries.append(F.struct(F.lit("mostly_null").alias("issue"), F.lit(c).alias("column"),
                                F.col(f"{c}__nulls").cast("long").alias("affected"),
                                (F.col(f"{c}__nulls") > F.col("_rows") * 0.5).alias("hit")))
    dup_rows = F.col("_rows") - distinct_rows
    entries.append(F.struct(F.lit("duplicate_rows").alias("issue"), F.lit(None).cast("string").alias("column"),
                            dup_rows.cast("long").alias("affected"), (dup_rows > 0).alias("hit")))
    dup_ids = F.col("_rows") - F.col("_keys")
    entries.append(F.struct(F.lit("duplicate_ids").alias("issue"), F.lit(key).alias("column"),
                            dup_ids.cast("long").alias("affected"), (dup_ids > 0).alias("hit")))
    return wide.select(F.inline(F.array(*entries))).where("hit").select("issue", "column", "affected")


def approx_column_profile(
    lines: DataFrame,
    columns: list[str],
    numeric: list[str],
    rsd: float = 0.01,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++, relative std ``rsd``) and
    approximate quartiles (rank error <= 1/accuracy of n) in one pass over the
    data, for tables too large for exact profiling. non_null is exact."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.approx_count_distinct(c, rsd).alias(f"{c}__d")]
    for c in numeric:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"))
    wide = lines.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.col(f"{c}__n").alias("non_null"), F.col(f"{c}__d").alias("approx_distinct"),
            (F.col(f"{c}__q") if c in numeric else F.lit(None).cast("array<double>")).alias("q"),
        )
        for c in columns
    ])
    return wide.select(F.inline(entries)).select(
        "column", "non_null", "approx_distinct",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"),
    )


# Thresholds below which the order data is too thin for reliable analysis.
SIGNAL_THRESHOLDS = {
    "few_customers": 50.0,
    "short_span": 30.0,
    "few_rows": 200.0,
    "few_products": 8.0,
    "low_repeat": 0.2,
}


def signal_density_tips(lines: DataFrame) -> DataFrame:
    """One row per warning that applies: few customers, short span, few rows,
    few products, little repeat buying; value is the tested figure."""
    per_customer = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    repeat = per_customer.select(
        F.try_divide(F.count_if(F.col("n") > 1).cast("double"), F.count(F.lit(1)))
    ).scalar()
    figures = lines.agg(
        F.countDistinct("customer_id").cast("double").alias("few_customers"),
        whole_days_between(F.max("order_date"), F.min("order_date")).cast("double").alias("short_span"),
        F.count(F.lit(1)).cast("double").alias("few_rows"),
        F.countDistinct("product_id").cast("double").alias("few_products"),
    ).withColumn("low_repeat", repeat)
    entries = F.array(*[
        F.struct(F.lit(t).alias("tip"), F.col(t).alias("value"), F.lit(th).alias("threshold"))
        for t, th in SIGNAL_THRESHOLDS.items()
    ])
    return figures.select(F.inline(entries)).where(F.col("value") < F.col("threshold"))


def late_arrival_report(lines: DataFrame, late_after_s: int = 86_400) -> DataFrame:
    """Per UTC ingestion day: lines loaded, lines ingested more than
    ``late_after_s`` after their order date, and the largest delay in days."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("order_date")
    return lines.groupBy(F.to_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag_us > late_after_s * 1_000_000).alias("late_lines"),
        (F.max(lag_us) / F.lit(86_400_000_000.0)).alias("max_lag_days"),
    )
