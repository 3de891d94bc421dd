"""Seeded isolation-forest anomaly scores per segment and metric, normalised
to z-like scores, with a z-score fallback for small segments.

Training: each (segment, metric) with at least ``min_forest`` values trains a
univariate isolation forest of ``trees`` trees. Every tree draws about
``subsample`` points of its own from the whole segment, by hash and before the
shuffle, so a task holds trees x subsample points however large a segment is.

Scoring: a univariate forest's expected path length is a step function of the
value, so each trained forest is tabulated on ``grid`` equally spaced points
over the sample's range. Rows are scored in the JVM by an equi-join on
(segment, metric, grid index): a hot segment is just a large side of a normal
join (broadcast table or skew-split), never a Python task holding the segment.

score = 2 ** (-E[h(x)] / c(subsample)); the z-like score is the score's
deviation from its segment mean in segment standard deviations. Segments with
fewer than ``min_forest`` values use the plain z-score of the value instead
(at least ``min_values`` values and a non-zero spread).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EULER_GAMMA = 0.5772156649015329


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _path_lengths(data: np.ndarray, grid: np.ndarray, rng: np.random.Generator, limit: int) -> np.ndarray:
    """Path length of every grid point in one random isolation tree grown on ``data``."""
    out = np.zeros(len(grid))
    stack = [(data, np.arange(len(grid)), 0)]
    while stack:
        pts, idx, depth = stack.pop()
        if len(idx) == 0:
            continue
        lo, hi = (pts.min(), pts.max()) if len(pts) else (0.0, 0.0)
        if depth >= limit or len(pts) <= 1 or lo == hi:
            out[idx] = depth + _c(len(pts))
            continue
        split = rng.uniform(lo, hi)
        left = grid[idx] < split
        stack.append((pts[pts < split], idx[left], depth + 1))
        stack.append((pts[pts >= split], idx[~left], depth + 1))
    return out


def _train(grid_size: int, seed: int):
    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf["value"].to_numpy(dtype=float)
        key = pdf.iloc[0]
        lo, hi = float(values.min()), float(values.max())
        grid = np.linspace(lo, hi, grid_size) if hi > lo else np.full(grid_size, lo)
        group_seed = (seed * 1_000_003 + int(key["_gseed"])) & 0x7FFFFFFF
        rng = np.random.default_rng(group_seed)
        total, grown = np.zeros(grid_size), 0
        for _, sample in pdf.groupby("tree")["value"]:
            if len(sample) > 1:
                limit = math.ceil(math.log2(len(sample)))
                total += _path_lengths(sample.to_numpy(dtype=float), grid, rng, limit) / _c(len(sample))
                grown += 1
        score = np.power(2.0, -total / max(grown, 1))
        return pd.DataFrame({
            "region": key["region"], "product_id": key["product_id"], "metric": key["metric"],
            "idx": np.arange(grid_size, dtype=np.int32), "raw_score": score, "lo": lo, "hi": hi,
        })

    return train


def isolation_forest_scores(
    live: DataFrame,
    metrics: list[str] = ("orders", "inventory", "revenue"),
    threshold: float = 2.5,
    trees: int = 100,
    subsample: int = 256,
    grid: int = 1024,
    min_forest: int = 30,
    min_values: int = 8,
    seed: int = 42,
) -> DataFrame:
    """One row per (seq, metric) with a value: method (forest, zscore or
    none), z-like score and whether it exceeds ``threshold``."""
    seg = ["region", "product_id"]
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    long = live.select("seq", *seg, F.inline(entries)).where(F.col("value").isNotNull())
    counts = long.groupBy(*seg, "metric").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    big = counts.where(F.col("n") >= min_forest).select(*seg, "metric", "n")

    # every tree draws about ``subsample`` points from the whole segment, each by its own hash
    drawn = lambda tree: F.pmod(F.xxhash64(F.lit(seed), F.col("seq"), F.col("metric"), tree), F.lit(1 << 30)) < subsample / F.col("_n") * (1 << 30)
    sample = (
        long.join(big, [long[c].eqNullSafe(big[c]) for c in seg] + [long["metric"] == big["metric"]])
        .select(long["*"], big["n"].alias("_n"))
        .withColumn("tree", F.explode(F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), drawn)))
        .withColumn("_gseed", F.abs(F.xxhash64(*seg, "metric")) % 1_000_000_007)
    )
    table = sample.groupBy(*seg, "metric").applyInPandas(
        _train(grid, seed),
        "region string, product_id string, metric string, idx int, raw_score double, lo double, hi double",
    )
    ranges = table.groupBy(*seg, "metric").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    keyed = long.join(
        ranges, [long[c].eqNullSafe(ranges[c]) for c in seg] + [long["metric"] == ranges["metric"]], "left"
    ).select(long["*"], "lo", "hi")
    span = F.col("hi") - F.col("lo")
    idx = F.when(span > 0, F.least(F.greatest(
        F.round((F.col("value") - F.col("lo")) / span * (grid - 1)), F.lit(0)), F.lit(grid - 1))).otherwise(F.lit(0))
    keyed = keyed.withColumn("idx", F.when(F.col("lo").isNotNull(), idx.cast("int")))
    lookup = table.select(*[F.col(c).alias(f"_t_{c}") for c in [*seg, "metric", "idx"]], "raw_score")
    scored = keyed.join(
        lookup,
        [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in seg]
        + [F.col("metric") == F.col("_t_metric"), F.col("idx") == F.col("_t_idx")],
        "left",
    ).select(*keyed.columns, "raw_score")
    forest_stats = scored.where(F.col("raw_score").isNotNull()).groupBy(*seg, "metric").agg(
        F.avg("raw_score").alias("s_mean"), F.stddev_pop("raw_score").alias("s_std")
    )
    stats = counts.join(forest_stats, [counts[c].eqNullSafe(forest_stats[c]) for c in seg]
                        + [counts["metric"] == forest_stats["metric"]], "left").select(
        counts["*"], "s_mean", "s_std")
    joined = scored.join(stats,
                         [scored[c].eqNullSafe(stats[c]) for c in seg] + [scored["metric"] == stats["metric"]]).select(
        scored["*"], "n", "mean", "std", "s_mean", "s_std")
    forest_z = F.when(F.col("s_std") > 0, (F.col("raw_score") - F.col("s_mean")) / F.col("s_std")).otherwise(F.lit(0.0))
    plain_z = F.when(F.col("std") > 0, (F.col("value") - F.col("mean")) / F.col("std"))
    method = (F.when(F.col("n") >= min_forest, F.lit("forest"))
              .when((F.col("n") >= min_values) & (F.col("std") > 0), F.lit("zscore")).otherwise(F.lit("none")))
    score = F.when(method == "forest", forest_z).when(method == "zscore", plain_z)
    return joined.select(
        "seq", "metric", *seg, "value", method.alias("method"), score.alias("score"),
        F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("is_anomaly"),
    )
