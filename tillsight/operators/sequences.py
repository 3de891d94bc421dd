"""Sequential per-key decisions (alert cooldown, rate limits) at scale.

Both rules decide row by row, in time order, from the rows admitted earlier
for the same key, and both forget everything older than a fixed window. So a
gap of at least one window between two consecutive rows of a key resets the
state exactly: the rows between such gaps ("runs") can be decided
independently.

``split_runs`` finds the runs without putting a whole key into one task. Rows
are bucketed by (key, day); the previous row of a key comes from a lag inside
the bucket or, for a bucket's first row, from a small per-bucket table (one row
per key and day). Run starts are carried across buckets the same way. The
decisions then stream through ``mapInPandas`` over rows partitioned by run and
sorted in time, with O(1) state per task, so even a very long run is never
materialised in memory.

A key that never pauses is a single run. For the cooldown, ``cooldown_scan``
cuts such runs into pieces of a day: what a piece does depends only on the last
fire before it, so each piece first tells, for every time at which it could fire
first, when it would fire last. Following these few answers from piece to piece
gives each piece the fire before it, and then all pieces are decided at once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
#: The first row of a run, which identifies it within its key.
RUN = ["_run_us", "_run_tie"]


def split_runs(df: DataFrame, key: str, ts_us: str, tie: str, gap_us: int, bucket_us: int = _DAY_US) -> DataFrame:
    """Add ``_run_us`` and ``_run_tie``: the (time, tie) of the first row of
    the row's run, where a run ends at a gap of at least ``gap_us``."""
    b = F.floor(F.col(ts_us) / F.lit(bucket_us)).cast("long")
    rows = df.withColumn("_b", b)
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts_us, tie)
    rows = rows.withColumn("_prev", F.lag(ts_us).over(in_bucket))

    buckets = rows.groupBy(key, "_b").agg(F.max(ts_us).alias("_last"))
    by_key = Window.partitionBy(key).orderBy("_b")
    carry = buckets.select(key, "_b", F.lag("_last").over(by_key).alias("_prev_bucket_last"))
    rows = rows.join(carry, [key, "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    rows = rows.withColumn("_start", prev.isNull() | ((F.col(ts_us) - prev) >= gap_us))

    start = F.when(F.col("_start"), F.struct(F.col(ts_us).alias("t"), F.col(tie).alias("i")))
    running = Window.partitionBy(key, "_b").orderBy(ts_us, tie).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_run_in", F.max(start).over(running))
    last_start = rows.groupBy(key, "_b").agg(F.max(start).alias("_ls"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_start.select(key, "_b", F.max("_ls").over(before).alias("_run_carry"))
    rows = rows.join(carried, [key, "_b"], "left")
    run = F.coalesce(F.col("_run_in"), F.col("_run_carry"))
    return rows.select(
        *df.columns, run["t"].alias("_run_us"), run["i"].alias("_run_tie")
    )


def scan_runs(
    df: DataFrame,
    key: str,
    ts_us: str,
    tie: str,
    gap_us: int,
    decide: Callable[[np.ndarray, object], tuple[pd.DataFrame, object]],
    out_schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Split rows into runs and stream each run, in time order, through
    ``decide(times, state) -> (decisions, state)``. ``decide`` receives the
    times of consecutive rows of one run (possibly in several pieces) and the
    state left by the previous piece of the same run (None at a run start)."""
    runs = split_runs(df, key, ts_us, tie, gap_us)
    return _scan(runs, [key, *RUN], [ts_us, tie], df.columns, decide, out_schema, partitions)


def _scan(
    rows: DataFrame, group: list[str], order: list[str], keep: list[str],
    decide: Callable, out_schema: str, partitions: int | None = None, before: str | None = None,
) -> DataFrame:
    """Stream each group in order through ``decide``, beginning with the state in column ``before``."""
    # without an explicit count adaptive execution sizes the partitions
    spread = rows.repartition(partitions, *group) if partitions else rows.repartition(*group)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf[group]
            changed = (ids != ids.shift()).any(axis=1).to_numpy()
            bounds = np.flatnonzero(changed).tolist() + [len(pdf)]
            times = pdf[order[0]].to_numpy()
            out = []
            for start, stop in zip(bounds[:-1], bounds[1:]):
                group_id = tuple(ids.iloc[start])
                if group_id != current:
                    first = pdf[before].iloc[start] if before else None
                    current, state = group_id, None if pd.isna(first) else int(first)
                decisions, state = decide(times[start:stop], state)
                out.append(decisions)
            result = pd.concat(out, ignore_index=True)
            yield pd.concat([pdf[keep].reset_index(drop=True), result], axis=1)

    return spread.sortWithinPartitions(*group, *order).mapInPandas(scan, out_schema)


def _last_fires(cooldown_us: int, ts_us: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For the different times of a piece: if the cooldown ends after the time
    before ``upto`` and by ``upto``, the piece fires last at ``last``."""

    def follow(piece: pd.DataFrame) -> pd.DataFrame:
        times = np.sort(piece[ts_us].to_numpy())
        # a fire before the piece holds back less than one cooldown of it
        first = np.arange(min(np.searchsorted(times, times[0] + cooldown_us) + 1, len(times)))
        last, moving = first.copy(), np.arange(len(first))
        while len(moving):
            further = np.searchsorted(times, times[last[moving]] + cooldown_us)
            moving, further = moving[further < len(times)], further[further < len(times)]
            last[moving] = further
        ends = np.append(last[1:] != last[:-1], True)
        ids = piece[piece.columns.drop(ts_us)].iloc[:1]
        return ids.loc[ids.index.repeat(ends.sum())].assign(upto=times[first[ends]], last=times[last[ends]])

    return follow


def _fires_before(cooldown_us: int, columns: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Follow the last fires of a run from piece to piece; one row for each piece, with the fire ``before`` it."""

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = piece = fired = last = None
        for pdf in batches:
            found = []
            for *own, number, upto, then in pdf.itertuples(index=False, name=None):
                if own != run:
                    run, piece, fired, last = own, None, None, None
                if number != piece:
                    piece = number
                    found.append((*own, number, last))
                if fired != piece and (last is None or upto >= last + cooldown_us):
                    fired, last = piece, then
            yield pd.DataFrame(found, columns=columns).astype({"before": "Int64"})

    return follow


def cooldown_scan(
    df: DataFrame, key: str, ts_us: str, tie: str, cooldown_us: int, out_schema: str, piece_us: int = _DAY_US
) -> DataFrame:
    """``fired`` for each row, as ``cooldown_decider`` says for the whole key in
    time order. A task never has to take more of a key than ``piece_us``, and of
    longer runs the times at which each piece could fire first."""
    runs = split_runs(df, key, ts_us, tie, cooldown_us)
    runs = runs.withColumn("_piece", F.floor((F.col(ts_us) - F.col("_run_us")) / F.lit(max(piece_us, cooldown_us))).cast("long"))
    run = [key, *RUN]
    long_runs = runs.where("_piece > 0").select(*run).distinct()
    times = runs.select(*run, "_piece", ts_us).join(long_runs, run, "left_semi").distinct()
    types = dict(runs.dtypes)
    ids = ", ".join(f"{c} {types[c]}" for c in [*run, "_piece"])
    steps = times.groupBy(*run, "_piece").applyInPandas(_last_fires(cooldown_us, ts_us), f"{ids}, upto long, last long")
    before = steps.repartition(*run).sortWithinPartitions(*run, "_piece", "upto").mapInPandas(
        _fires_before(cooldown_us, [*run, "_piece", "before"]), f"{ids}, before long")
    return _scan(runs.join(before, [*run, "_piece"], "left"), [*run, "_piece"], [ts_us, tie], df.columns,
                 cooldown_decider(cooldown_us), out_schema, before="before")


def cooldown_decider(cooldown_us: int):
    """Fire when no fire happened in the last ``cooldown_us``; the window
    slides from the last fire, suppressed rows do not move it. The state is
    the last fire time. Fires are found by binary search, so a piece costs
    O(fires * log rows)."""

    def decide(times: np.ndarray, last):
        fired = np.zeros(len(times), dtype=bool)
        pos = 0 if last is None else int(np.searchsorted(times, last + cooldown_us, side="left"))
        while pos < len(times):
            fired[pos] = True
            last = int(times[pos])
            pos = int(np.searchsorted(times, last + cooldown_us, side="left"))
        return pd.DataFrame({"fired": fired}), last

    return decide


def rate_limit_decider(limit: int, window_us: int):
    """Admit a row when fewer than ``limit`` admitted rows lie in the window
    (t - window, t]; rejected rows do not count. The state is the admitted
    times still inside the window (at most ``limit``). A rejected row gets
    the whole seconds until the oldest admitted row leaves the window, + 1."""

    def decide(times: np.ndarray, admitted):
        admitted = deque() if admitted is None else admitted
        ok = np.zeros(len(times), dtype=bool)
        retry = np.full(len(times), None, dtype=object)
        for i, t in enumerate(times.tolist()):
            while admitted and admitted[0] <= t - window_us:
                admitted.popleft()
            if len(admitted) < limit:
                ok[i] = True
                admitted.append(t)
            else:
                wait_us = admitted[0] + window_us - t
                retry[i] = max(1, wait_us // 1_000_000 + 1)
        return pd.DataFrame({"admitted": ok, "retry_in_s": pd.array(retry, dtype="Int64")}), admitted

    return decide
