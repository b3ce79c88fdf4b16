"""Small helpers for building inputs and comparing results in tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["behavior_log", "sensor_readings", "smoke_levels", "gate_commands", "login_events",
          "order_events", "user_actions", "text_lines", "typed_lines"]


def rows(df, order=None) -> list[tuple]:
    """Collected rows as sorted tuples (or in the given order)."""
    out = [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]
    return out if order else sorted(out, key=repr)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) > 1e6:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.value // 1000
    return v


def same_rows(a: pd.DataFrame, b: pd.DataFrame) -> tuple[bool, str]:
    if list(a.columns) != list(b.columns):
        return False, f"columns {list(a.columns)} vs {list(b.columns)}"
    ra = sorted((tuple(_norm(x) for x in r) for r in a.itertuples(index=False)), key=repr)
    rb = sorted((tuple(_norm(x) for x in r) for r in b.itertuples(index=False)), key=repr)
    if len(ra) != len(rb):
        return False, f"{len(ra)} rows vs {len(rb)}"
    for x, y in zip(ra, rb):
        if x != y:
            return False, f"{x} vs {y}"
    return True, ""


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def write_table(spark, rows_, schema, folder, name):
    """Write made-up rows as ``folder/<name>.parquet`` (a one-table base folder)."""
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows_, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path
