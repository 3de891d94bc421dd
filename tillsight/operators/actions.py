"""The action log: current outcomes, bandit arm statistics, success rates,
the per-user log view and Thompson-sampling action picks.

The log is append-only: an action first appears as ``pending`` and later rows
carry its outcome. The current state of an action is one grouped aggregation
keyed by action_id (max of (ts, outcome), min of the opening row), so it is
computed with a map-side partial step and never sorts a whole key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECIDED = ["success", "failed"]


def current_outcome(log: DataFrame) -> DataFrame:
    """One row per action_id: identity from its earliest row, outcome and
    decided_at from its latest row (equal ts: the larger outcome string).
    Rows tied at the earliest ts are ordered by their fields, nulls first."""
    first = F.min(F.struct("ts", "username", "region", "product_id", "action"))
    last = F.max(F.struct("ts", "outcome"))
    state = log.groupBy("action_id").agg(first.alias("f"), last.alias("c"))
    return state.select(
        "action_id",
        F.col("f.username").alias("username"), F.col("f.region").alias("region"),
        F.col("f.product_id").alias("product_id"), F.col("f.action").alias("action"),
        F.col("c.outcome").alias("outcome"),
        F.col("f.ts").alias("opened_at"), F.col("c.ts").alias("decided_at"),
    )


def arm_outcome_counts(current: DataFrame) -> DataFrame:
    """Per (username, action): successes, failures and their success rate.
    Only exact 'success' and 'failed' count; anything else is undecided."""
    s = F.count_if(F.col("outcome") == "success")
    f = F.count_if(F.col("outcome") == "failed")
    counts = current.groupBy("username", "action").agg(s.alias("successes"), f.alias("failures"))
    return counts.select(
        "username", "action", "successes", "failures",
        F.try_divide(F.col("successes").cast("double"), F.col("successes") + F.col("failures")).alias("mean"),
    )


def action_success_rates(current: DataFrame) -> DataFrame:
    """Success rate per action label across users, over decided outcomes."""
    decided = current.where(F.col("outcome").isin(DECIDED))
    return decided.groupBy("action").agg(
        F.count(F.lit(1)).alias("decided"),
        F.avg((F.col("outcome") == "success").cast("double")).alias("success_rate"),
    )


def newest_per_user(log: DataFrame, n: int = 500) -> DataFrame:
    """The n newest log rows per user (ts, action_id, outcome descending).
    The per-user limit is applied map-side before the shuffle (window group
    limit), so a very active user sends at most n rows per task."""
    order = [F.col("ts").desc(), F.col("action_id").desc(), F.col("outcome").desc()]
    w = Window.partitionBy("username").orderBy(*order)
    return (
        log.where(F.col("username").isNotNull())
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= n)
        .select("username", "position", "action_id", "ts", "action", "outcome")
    )


def segment_owners(log: DataFrame) -> DataFrame:
    """The user most active on each (region, product_id) in the action log
    (ties by username); anomalies of a segment are handled by its owner."""
    per_user = log.where(F.col("username").isNotNull()).groupBy("region", "product_id", "username").agg(
        F.count(F.lit(1)).alias("n")
    )
    # Highest count wins; among equal counts, the smallest username.
    return per_user.groupBy("region", "product_id").agg(
        F.min_by("username", F.struct((-F.col("n")).alias("neg_n"), F.col("username"))).alias("owner")
    )


@F.pandas_udf(T.DoubleType())
def _beta_draw(a: pd.Series, b: pd.Series, seed: pd.Series) -> pd.Series:
    """One Beta(a, b) draw per row from a generator seeded by the row's own
    seed, so a draw does not depend on how rows are batched or partitioned."""
    out = np.empty(len(a))
    for i, (x, y, s) in enumerate(zip(a.to_numpy(), b.to_numpy(), seed.to_numpy())):
        out[i] = np.random.default_rng(int(s) & 0x7FFFFFFFFFFFFFFF).beta(x, y)
    return pd.Series(out)


def thompson_pick(
    candidates: DataFrame,
    arm_counts: DataFrame,
    owners: DataFrame,
    seed: int = 42,
) -> DataFrame:
    """Pick one action per anomaly (seq, metric) among its candidates: draw
    theta ~ Beta(1 + successes, 1 + failures) for each candidate from the
    posterior of the segment owner (anonymous history when the segment has no
    owner) and keep the candidate with the largest draw. A single candidate is
    picked without drawing."""
    with_owner = candidates.join(owners, ["region", "product_id"], "left").select(
        "seq", "metric", "region", "product_id", F.col("owner").alias("username"), "candidates"
    )
    arms = with_owner.select(
        "seq", "metric", "region", "product_id", "username", "candidates",
        F.posexplode("candidates").alias("pos", "action"),
    )
    counts = arm_counts.select("username", "action", "successes", "failures")
    cond = [arms["username"].eqNullSafe(counts["username"]), arms["action"] == counts["action"]]
    joined = arms.join(counts, cond, "left").select(
        arms["*"],
        F.coalesce(counts["successes"], F.lit(0)).alias("s"),
        F.coalesce(counts["failures"], F.lit(0)).alias("f"),
    )
    row_seed = F.xxhash64(F.lit(seed), F.col("seq"), F.col("metric"), F.col("action"))
    single = F.size("candidates") == 1
    theta = F.when(single, F.lit(1.0)).otherwise(
        _beta_draw((1 + F.col("s")).cast("double"), (1 + F.col("f")).cast("double"), row_seed)
    )
    drawn = joined.withColumn("theta", theta)
    best = drawn.groupBy("seq", "metric", "region", "product_id", "username", "candidates").agg(
        F.max_by(F.struct("action", "theta", "s", "f"), F.struct("theta", (-F.col("pos")).alias("p"))).alias("b")
    )
    return best.select(
        "seq", "metric", "region", "product_id", "username", "candidates",
        F.col("b.action").alias("action"), F.col("b.theta").alias("theta"),
        F.col("b.s").cast("long").alias("successes"), F.col("b.f").cast("long").alias("failures"),
    )
