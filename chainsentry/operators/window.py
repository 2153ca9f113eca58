"""Trailing look-back windows over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainsentry.functions.timeops import cutoff, since


def trailing_window(tx: DataFrame, as_of, days: float = 30,
                    ts_col: str = "timestamp_utc") -> DataFrame:
    """Rows with ``ts_col >= as_of - days``; inclusive, no upper bound.

    Rows stamped after ``as_of`` are kept (callers replaying the past filter
    ``ts <= as_of`` themselves).  NULL times compare false and drop out.  The
    bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    return tx.filter(since(ts_col, cutoff(as_of, days=days)))


TRAILING_WINDOW_SQL = """
SELECT * FROM transactions
WHERE timestamp_utc >= TIMESTAMPTZ '2026-11-01 00:00:00+00' - INTERVAL 30 DAY
"""
