"""Alert cooldown, alert channels and the question rate limit.

Both gates are per-key sequential rules; see ``operators.sequences`` for how
they are split into independent runs and streamed without holding a key in
memory. Rows with an empty or null key are never gated and skip the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.sequences import cooldown_scan, rate_limit_decider, scan_runs

# Severity ranks used to choose alert channels; unknown values rank as medium.
SEVERITY_RANK = {"low": 0, "medium": 1, "high": 2, "critical": 3}
UNKNOWN_SEVERITY_RANK = 1


def cooldown_decisions(attempts: DataFrame, cooldown_s: int = 1800, extra: list[str] = ()) -> DataFrame:
    """fired per attempt: per dedupe_key, in (ts, attempt_id) order, an
    attempt fires when it is at least ``cooldown_s`` after the key's last
    fire. ``extra`` columns are carried along."""
    cooldown_us = cooldown_s * 1_000_000
    base = attempts.select("attempt_id", "dedupe_key", F.unix_micros("ts").alias("_us"), *extra)
    gated_key = F.col("dedupe_key").isNotNull() & (F.col("dedupe_key") != "")
    bypass = base.where(~gated_key | F.col("_us").isNull()).withColumn("fired", F.lit(True))
    gated = cooldown_scan(
        base.where(gated_key & F.col("_us").isNotNull()),
        "dedupe_key", "_us", "attempt_id", cooldown_us,
        out_schema=", ".join(
            ["attempt_id long", "dedupe_key string", "_us long"]
            + [f"{c} {dict(attempts.dtypes)[c]}" for c in extra]
            + ["fired boolean"]
        ),
    )
    return gated.unionByName(bypass).withColumn("ts", F.timestamp_micros("_us")).drop("_us")


def alert_cooldown(attempts: DataFrame, cooldown_s: int = 1800) -> DataFrame:
    return cooldown_decisions(attempts, cooldown_s).select("attempt_id", "dedupe_key", "ts", "fired")


def severity_rank(severity) -> F.Column:
    ranks = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(ranks, severity), F.lit(UNKNOWN_SEVERITY_RANK)).cast("int")


def alert_channels(attempts: DataFrame, cooldown_s: int = 1800) -> DataFrame:
    """For each fired alert: chat for every severity, e-mail from high up
    (severity compared exactly; unknown or null counts as medium)."""
    fired = cooldown_decisions(attempts, cooldown_s, extra=["severity"]).where("fired")
    rank = severity_rank(F.col("severity"))
    return fired.select(
        "attempt_id", "dedupe_key", "severity", rank.alias("severity_rank"),
        (rank >= 0).alias("chat"), (rank >= 2).alias("email"),
    )


def question_rate_limit(questions: DataFrame, limit: int = 5, window_s: int = 60) -> DataFrame:
    """Admit at most ``limit`` questions per user in any sliding
    ``window_s``-second window; rejected questions do not count and get the
    seconds to wait before a retry would be admitted."""
    window_us = window_s * 1_000_000
    base = questions.select("question_id", "username", F.unix_micros("asked_at").alias("_us"))
    gated = scan_runs(
        base.where(F.col("username").isNotNull() & F.col("_us").isNotNull()),
        "username", "_us", "question_id", window_us,
        rate_limit_decider(limit, window_us),
        out_schema="question_id long, username string, _us long, admitted boolean, retry_in_s long",
    )
    bypass = base.where(F.col("username").isNull() | F.col("_us").isNull()).select(
        "question_id", "username", "_us", F.lit(True).alias("admitted"), F.lit(None).cast("long").alias("retry_in_s")
    )
    return gated.unionByName(bypass).select(
        "question_id", "username", F.timestamp_micros("_us").alias("asked_at"), "admitted", "retry_in_s"
    )
