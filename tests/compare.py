"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ais_pings", "ais_csv_lines", "ports", "weather_responses", "load_log", "flag_reviews"]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """A comparable form: numbers as rounded floats, dates as midnight datetimes, NA as None."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        # Ten significant digits: distributed sums may differ in the last bits.
        return None if math.isnan(f) else float(f"{f:.10g}")
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_same(spark_df, base_dir: str, sql: str) -> int:
    """Both sides hold the same multiset of rows (numbers to ten significant digits); returns the row count."""
    cols = spark_df.columns
    left = rows(spark_pandas(spark_df), cols)
    right_df = duckdb_result(base_dir, sql)
    missing = [c for c in cols if c not in right_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    right = rows(right_df, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    diff = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"
    return len(left)
