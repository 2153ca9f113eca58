"""Row-set comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["transactions", "alert_thresholds", "alert_rules_log", "run_history", "query_history",
          "explorer_pages", "watchlist"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat() + " 00:00:00"
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, 4) if abs(f) < 1e12 else float(f"{f:.12g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in pdf[cols].astype(object).itertuples(index=False)]
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    want = con.sql(sql).df()
    a, b = rows(got, cols), rows(want, cols)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only spark {list(sa - sb)[:3]}; "
                             f"only duckdb {list(sb - sa)[:3]}")
