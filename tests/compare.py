"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = ["raw_fetches", "account_fetches", "wearers", "sync_settings", "daily_metrics_store"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return f"{float(value):.6f}"
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return f"{round(value, 9):.9f}"
    if isinstance(value, int):
        return f"{float(value):.6f}" if abs(value) < 2**53 else str(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return json.dumps(value, sort_keys=True)
    if isinstance(value, str) and value[:1] in "{[":
        try:
            return json.dumps(_json_canon(json.loads(value)), sort_keys=True)
        except ValueError:
            return value
    return str(value)


def _json_canon(v):
    """JSON compared by value: numbers as floats rounded, keys sorted."""
    if isinstance(v, dict):
        return {k: _json_canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_json_canon(x) for x in v]
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return round(float(v), 9)
    return v


def canon_rows(rows, cols):
    out = [tuple(canon(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=lambda t: tuple("" if v is None else str(v) for v in t))


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def assert_same(df, folder: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = canon_rows(s_rows, s_cols), canon_rows(d_rows, d_cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = sorted(sa - sb, key=str)[:5]
        only_duck = sorted(sb - sa, key=str)[:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in Spark: {only_spark}; only in DuckDB: {only_duck}")
