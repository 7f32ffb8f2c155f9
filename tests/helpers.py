"""Comparing Spark results with DuckDB statements of the same question."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = (
    "batch_ledger",
    "parcel_updates",
    "feed_pages",
    "barcode_scans",
    "batch_runs",
    "heartbeats",
    "backfill_windows",
    "feed_replies",
    "events",
    "nation",
)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not hasattr(v, "tolist") or type(v).__module__ == "numpy" and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        items = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(items, list):
            return tuple(_norm_value(x) for x in items)
        return _norm_value(items)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, columns=None):
    got = spark_df.toPandas()
    columns = list(columns or got.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns)
    a = rows_of(got, columns)
    b = rows_of(expected, columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [r for r in a if r not in sb][:5]
        only_exp = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs duckdb {len(b)}; "
            f"only spark {only_got}; only duckdb {only_exp}"
        )
