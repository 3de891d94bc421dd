"""Anomaly detection on the live operations feed.

Rows are scored against the statistics of their (region, product_id) segment
and, failing that, of the whole feed. Metrics are unpivoted into one long table
so all three are scored by one plan. Segment statistics are a grouped
aggregate joined back to the rows; the statistics table holds one row per
segment and metric, so Spark broadcasts it when it is small and otherwise
splits a hot segment's rows with skew-join handling. Global statistics are
scalar subqueries. No window spans a segment, so a segment holding a third of
all rows is aggregated map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["orders", "inventory", "revenue"]
SEGMENT = ["region", "product_id"]


def _long(live: DataFrame, metrics: list[str]) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])
    keep = [c for c in live.columns if c in ("batch_hour", "hour")]
    return live.select("seq", "ts", *keep, *SEGMENT, "orders", "inventory", "revenue", F.inline(entries))


def _z(value: Column, mean: Column, std: Column, ok: Column) -> Column:
    return F.when(ok & (std > 0), (value - mean) / std)


def detect_anomalies(
    live: DataFrame,
    metrics: list[str] = METRICS,
    threshold: float = 2.5,
    min_segment_rows: int = 8,
    min_values: int = 3,
    min_global_rows: int = 20,
) -> DataFrame:
    """One row per (seq, metric) whose value lies more than ``threshold``
    population standard deviations from its segment mean (segments with at
    least ``min_segment_rows`` rows and ``min_values`` values), or else from the
    mean of the whole feed (when it has ``min_global_rows`` rows)."""
    long = _long(live, metrics)
    seg_stats = long.groupBy(*SEGMENT, "metric").agg(
        F.count(F.lit(1)).alias("seg_rows"),
        F.count("value").alias("seg_n"),
        F.avg("value").alias("seg_mean"),
        F.stddev_pop("value").alias("seg_std"),
    )
    glob = long.groupBy("metric").agg(
        F.count(F.lit(1)).alias("g_rows"),
        F.count("value").alias("g_n"),
        F.avg("value").alias("g_mean"),
        F.stddev_pop("value").alias("g_std"),
    )
    return score_against(long, seg_stats, glob, [], threshold, min_segment_rows, min_values, min_global_rows)


def score_against(
    long: DataFrame,
    seg_stats: DataFrame,
    glob: DataFrame,
    extra_keys: list[str],
    threshold: float = 2.5,
    min_segment_rows: int = 8,
    min_values: int = 3,
    min_global_rows: int = 20,
) -> DataFrame:
    """Score long (row, metric) values against segment statistics
    (seg_rows, seg_n, seg_mean, seg_std per segment, metric and
    ``extra_keys``) and global statistics (g_* per metric and
    ``extra_keys``); return the hits."""
    cond = [long[c].eqNullSafe(seg_stats[c]) for c in SEGMENT] + [
        long[c] == seg_stats[c] for c in ["metric", *extra_keys]
    ]
    joined = long.join(seg_stats, cond).select(long["*"], "seg_rows", "seg_n", "seg_mean", "seg_std")
    joined = joined.join(F.broadcast(glob), ["metric", *extra_keys])
    v = F.col("value")
    seg_z = _z(v, F.col("seg_mean"), F.col("seg_std"),
               (F.col("seg_rows") >= min_segment_rows) & (F.col("seg_n") >= min_values))
    glob_z = _z(v, F.col("g_mean"), F.col("g_std"),
                (F.col("g_rows") >= min_global_rows) & (F.col("g_n") >= min_values))
    scored = joined.select("*", seg_z.alias("seg_z"), glob_z.alias("glob_z"))
    seg_hit = F.coalesce(F.abs("seg_z") > threshold, F.lit(False))
    glob_hit = ~seg_hit & F.coalesce(F.abs("glob_z") > threshold, F.lit(False))
    return scored.where(seg_hit | glob_hit).select(
        "seq", "metric", *extra_keys, "ts", *SEGMENT, F.col("value"),
        F.when(seg_hit, F.col("seg_z")).otherwise(F.col("glob_z")).alias("z_score"),
        F.when(seg_hit, F.lit("segment")).otherwise(F.lit("global")).alias("scope"),
        F.coalesce("orders", F.lit(0)).cast("int").alias("orders"),
        F.coalesce("inventory", F.lit(0)).cast("int").alias("inventory"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def hourly_moments(live: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """Partial moments per arrival hour, segment and metric: rows, values (n),
    their mean, smallest and largest, and the sum of squared deviations from
    the mean (m2). Rows without an arrival time belong to no hour."""
    arrived = live.where(F.col("arrived_at").isNotNull()).withColumn("hour", F.date_trunc("hour", "arrived_at"))
    return _long(arrived, metrics).groupBy("hour", *SEGMENT, "metric").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (F.var_pop("value") * F.count("value")).alias("m2"),
    )


def add_up_moments(moments: DataFrame) -> DataFrame:
    """The moments of all hours of each segment and metric as one row without an
    hour, which counts as earlier than any hour."""
    keys = [*SEGMENT, "metric"]
    lowest = moments.groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(F.min("mean").alias("base"))
    dev = F.col("mean") - F.col("base")
    total = moments.join(lowest, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]).groupBy(*keys, "base").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
        (F.sum(F.col("n") * dev) / F.nullif(F.sum("n"), F.lit(0))).alias("shift"),
        F.sum(F.col("m2") + F.col("n") * dev * dev).alias("q"),
    )
    return total.select(
        F.lit(None).cast("timestamp").alias("hour"), *keys, "rows", "n", (F.col("base") + F.col("shift")).alias("mean"),
        "low", "high", F.greatest(F.col("q") - F.col("n") * F.col("shift") * F.col("shift"), F.lit(0.0)).alias("m2"),
    )


def _running(moments: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Statistics per ``keys`` and hour over all partial moments up to that hour.

    Means are taken as deviations from the key's smallest one, so that large
    values with a small spread lose no digits. The window sees one row per hour."""
    lowest = moments.groupBy(*(F.col(k).alias(f"of_{k}") for k in keys)).agg(F.min("mean").alias("base"))
    based = moments.join(lowest, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
    dev = F.col("mean") - F.col("base")
    hourly = based.groupBy(*keys, "hour", "base").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.coalesce(F.sum(F.col("n") * dev), F.lit(0.0)).alias("d"),
        F.coalesce(F.sum(F.col("m2") + F.col("n") * dev * dev), F.lit(0.0)).alias("q"),
    )
    so_far = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = hourly.select(
        *keys, F.col("hour").alias("batch_hour"), "base",
        *(F.sum(c).over(so_far).alias(c) for c in ("rows", "n", "d", "q")),
        F.min("low").over(so_far).alias("low"), F.max("high").over(so_far).alias("high"),
    )
    shift = F.col("d") / F.col("n")
    spread = F.sqrt(F.greatest(F.col("q") / F.col("n") - shift * shift, F.lit(0.0)))
    return total.select(
        *keys, "batch_hour", F.col("rows").alias(f"{prefix}_rows"), F.col("n").alias(f"{prefix}_n"),
        F.when(F.col("n") > 0, F.col("base") + shift).alias(f"{prefix}_mean"),
        F.when(F.col("n") > 0, F.when(F.col("low") == F.col("high"), F.lit(0.0)).otherwise(spread)).alias(f"{prefix}_std"),
    )


def score_by_arrival_hour(live: DataFrame, moments: DataFrame, metrics: list[str] = METRICS,
                          threshold: float = 2.5) -> DataFrame:
    """Score each row of ``live`` against everything that ``moments`` holds up to
    the end of the row's arrival hour; one row per hit with the batch hour."""
    long = _long(live.withColumn("batch_hour", F.date_trunc("hour", "arrived_at")), metrics)
    seg, glob = _running(moments, [*SEGMENT, "metric"], "seg"), _running(moments, ["metric"], "g")
    return score_against(long, seg, glob, ["batch_hour"], threshold).select(
        "seq", "metric", "batch_hour", *SEGMENT, "value", "z_score", "scope"
    )


def detect_by_arrival_hour(live: DataFrame, metrics: list[str] = METRICS, threshold: float = 2.5) -> DataFrame:
    """Score each row in its arrival hour against the statistics of all rows
    arrived before the end of that hour (as a stream of hourly batches would)."""
    return score_by_arrival_hour(live, hourly_moments(live, metrics), metrics, threshold)


def top_anomalies(hits: DataFrame, k: int = 50) -> DataFrame:
    """The k strongest hits by |z| (ties by seq, metric), ranked 1..k."""
    order = [F.abs("z_score").desc(), F.col("seq"), F.col("metric")]
    top = hits.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "seq", "metric", "ts", *SEGMENT, "value", "z_score", "scope",
    )


def global_zscore(lines: DataFrame, column: str = "amount", threshold: float = 2.5, min_rows: int = 20) -> DataFrame:
    """Lines whose ``column`` lies more than ``threshold`` population standard
    deviations from the mean of all its values."""
    stats = lines.select(
        F.struct(F.count(column).alias("n"), F.avg(column).alias("m"), F.stddev_pop(column).alias("s"))
    ).scalar()
    n, m, s = stats["n"], stats["m"], stats["s"]
    z = (F.col(column) - m) / s
    return lines.where((n >= min_rows) & (s > 0) & (F.abs(z) > threshold)).select(
        "line_id", "order_date", "region", "product_id", F.col(column).alias(column), z.alias("z_score")
    )


def action_candidates(orders: Column, inventory: Column, revenue: Column) -> Column:
    """Rule-based shortlist of actions for an anomalous row (in order of
    preference)."""
    big = revenue > 1000
    return (
        F.when(big & (inventory < 20), F.array(F.lit("reroute_stock"), F.lit("boost_ads")))
        .when(big & (orders > 15), F.array(F.lit("boost_ads"), F.lit("pricing_audit")))
        .when(big, F.array(F.lit("pricing_audit"), F.lit("boost_ads")))
        .otherwise(F.array(F.lit("log_only")))
    )


def action_shortlist(hits: DataFrame) -> DataFrame:
    return hits.select(
        "seq", "metric", *SEGMENT, "orders", "inventory", "revenue",
        action_candidates(F.col("orders"), F.col("inventory"), F.col("revenue")).alias("candidates"),
    )


def explanations(hits: DataFrame) -> DataFrame:
    """Deterministic explanation record per hit: cause, severity, action and
    three likely reasons."""
    region = F.coalesce(F.col("region"), F.lit("unknown region"))
    product = F.coalesce(F.col("product_id"), F.lit("unknown product"))
    cause = F.format_string(
        "Unusual %s for %s in %s: revenue %.2f with a z-score of %.2f against its %s baseline.",
        F.col("metric"), product, region, F.col("revenue"), F.col("z_score"), F.col("scope"),
    )
    action = F.format_string("Review %s in %s and confirm stock, pricing and promotions before acting.", product, region)
    bullets = F.array(
        F.format_string("Demand in %s moved away from its usual level.", region),
        F.format_string("%s may have had a price, promotion or listing change.", product),
        F.format_string("The %s reading may be a data or feed error; check the source.", F.col("metric")),
    )
    return hits.select(
        "seq", "metric", cause.alias("cause"), F.lit("medium").alias("severity"),
        action.alias("recommended_action"), bullets.alias("bullets"),
    )


def segment_revenue(live: DataFrame, k: int = 6) -> DataFrame:
    """The k (region, product_id) segments with most revenue, ranked."""
    seg = live.groupBy(*SEGMENT).agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).alias("rows")
    )
    order = [F.col("revenue").desc(), F.col("region").asc_nulls_first(), F.col("product_id").asc_nulls_first()]
    top = seg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SEGMENT, "revenue", "rows")


def live_tail(live: DataFrame, n: int = 2000) -> DataFrame:
    """The n rows that arrived last (largest seq), in arrival order."""
    return live.orderBy(F.col("seq").desc()).limit(n).orderBy("seq")
