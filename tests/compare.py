"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["wind_obs", "farm_sites", "power_curves", "price_ticks", "redispatch_log",
          "h2_scenarios", "dispatch_orders", "h2_demand", "turbine_outages"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else v)
                 for v in row)


def close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-6) -> int:
    """Spark rows and DuckDB rows agree, as multisets, value by value."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert want_cols == cols, f"columns differ: {want_cols} vs {cols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(close(x, y, rel) for x, y in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
    return len(got)
