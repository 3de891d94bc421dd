"""Compare a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "order_lines", "product_catalog", "shoppers", "live_ops", "action_log", "alert_attempts",
    "user_questions", "eval_cases", "case_runs", "upload_lines",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return [_norm(v) for v in value]
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _timestamp_columns(df) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz")]


def spark_rows(df, micros: list[str] = ()) -> list[dict]:
    """Rows as dicts; ``micros`` timestamp columns come as epoch microseconds
    (the data holds timestamps beyond what Python datetimes represent)."""
    from pyspark.sql import functions as F

    if micros:
        df = df.select(*[F.unix_micros(c).alias(c) if c in micros else F.col(c) for c in df.columns])
    return [{k: _norm(v) for k, v in row.asDict(recursive=True).items()} for row in df.collect()]


def duck_rows(con, sql: str, micros: list[str] = ()) -> list[dict]:
    if micros:
        replace = ", ".join(f'epoch_us("{c}") AS "{c}"' for c in micros)
        sql = f"SELECT * REPLACE ({replace}) FROM ({sql})"
    rel = con.sql(sql)
    cols = rel.columns
    return [{c: _norm(v) for c, v in zip(cols, r)} for r in rel.fetchall()]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same(df, con, sql: str, key: list[str] | None, tol: dict[str, float] | None = None):
    """Rows must match one to one; ``key`` orders both sides (all columns when None)."""
    tol = tol or {}
    micros = _timestamp_columns(df)
    got = spark_rows(df, micros)
    want = duck_rows(con, sql, micros)
    got_cols = list(df.columns)
    want_cols = list(want[0].keys()) if want else got_cols
    assert got_cols == want_cols or not want, f"columns differ: {got_cols} vs {want_cols}"
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    order = key or got_cols

    def sort_key(r):
        return tuple((r[k] is not None, str(r[k]) if not isinstance(r[k], (int, float)) else r[k]) for k in order)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        for c in got_cols:
            assert _close(g[c], w[c], tol.get(c, 0.0)), f"{c}: spark={g[c]!r} duckdb={w[c]!r} row={g}"
