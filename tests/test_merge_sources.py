"""Merge laws, explorer attempt selection, archives, exports and logs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from chainsentry import schemas
from chainsentry.sources import  explorer

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 31, 12, tzinfo=UTC)


def _target(spark):
    rows = [("a", T0, "F", "X", "trx", Decimal(1), "W", None),
            ("a", T0, "F", "X", "trx", Decimal(1), "W", None),
            ("a", T0, "F", "X", "trx", Decimal(1), "V", None),
            ("b", T0, "F", "X", "trx", Decimal(2), "W", None)]
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def _batch(spark):
    schema = ("cycle_at timestamp, observed_wallet string, pos int, fetched_at timestamp, "
              "tx_id string, timestamp_utc timestamp, from_address string, to_address string, "
              "token string, amount decimal(38,8), raw string")
    later = T0 + dt.timedelta(hours=4)
    rows = [(T0, "W", 0, T0, "a", T0, "F", None, "USDT", Decimal(5), "{}"),
            (later, "W", 3, later, "a", T0, "F", None, "USDT", None, "{}"),
            (T0, "W", 1, T0, "c", T0, "F", "Y", None, Decimal(3), "{}")]
    return spark.createDataFrame(rows, schema)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.EXPLORER_PAGES)


def _body(n, start=0):
    return json.dumps({"total": n, "data": [{"hash": f"h{start + i}"} for i in range(n)]})


def test_first_successful_attempt_and_failed_wallets(spark):
    rows = [
        (1, T0, "W1", 0, 50, 1, T0, 503, "oops"),
        (2, T0, "W1", 0, 50, 2, T0 + dt.timedelta(seconds=3), 200, "[]"),
        (3, T0, "W1", 0, 50, 3, T0 + dt.timedelta(seconds=9), 200, _body(2)),
        (3, T0, "W1", 0, 50, 3, T0 + dt.timedelta(seconds=9), 200, _body(2)),
        (4, T0, "W2", 0, 50, 1, T0, 429, None),
        (5, T0, "W2", 0, 50, 2, T0, None, None),
        (6, T0, "W2", 0, 50, 3, T0, 200, '{"data": [{"hash": "trunc'),
        (7, T0, "W3", 0, 50, 1, T0, 200, json.dumps({"total": 0})),
        (8, T0, "NOTWATCHED", 0, 50, 1, T0, 200, _body(1)),
    ]
    watch = spark.createDataFrame([(" W1 ", None, T0), ("W2", "x", T0), ("W1", None, T0),
                                   ("W3", None, T0)], schemas.WATCHLIST)
    polls = explorer.fetch_first_page(_pages(spark, rows), watch)
    got = _sorted(polls.select("observed_wallet", "pos", "fetched_at"))
    assert [(g[0], g[1]) for g in got] == [("W1", 0), ("W1", 1)]
    assert got[0][2].replace(tzinfo=UTC) == T0 + dt.timedelta(seconds=9)
    failed = [r["observed_wallet"] for r in explorer.failed_fetches(_pages(spark, rows), watch).collect()]
    assert failed == ["W2"]


def test_paging_stops_at_empty_or_missing_pages_and_fails_whole_wallet(spark):
    rows = []
    rid = 0
    for wallet, plan in {"A": [3, 2, 0, 4], "B": [2, None, 1], "C": [1, "gap", 5], "D": [50] * 7}.items():
        for j, n in enumerate(plan):
            if n == "gap":
                continue
            rid += 1
            status, body = (503, None) if n is None else (200, _body(n, 100 * j))
            for attempt in ([1, 2, 3] if n is None else [1]):
                rows.append((rid, T0, wallet, j * 50, 50, attempt, T0, status, body))
    watch = spark.createDataFrame([(w, None, T0) for w in "ABCD"], schemas.WATCHLIST)
    got = explorer.fetch_all_pages(_pages(spark, rows), watch, max_pages=5)
    counts = {r["observed_wallet"]: r["n"] for r in got.groupBy("observed_wallet").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"A": 5, "C": 1, "D": 250}
    pos = sorted(r["pos"] for r in got.filter("observed_wallet = 'A'").collect())
    assert pos == [0, 1, 2, 3, 4]


def _polls(spark):
    later = T0 + dt.timedelta(seconds=1, microseconds=250)
    rows = [("W", T0, 0, json.dumps({"hash": "a", "note": "ñandú"})),
            ("W", T0, 1, json.dumps({"hash": "a"})),
            ("W", later, 0, json.dumps({"hash": "b", "x": None})),
            ("V", T0, 0, json.dumps([1, 2]))]
    return spark.createDataFrame(rows, "observed_wallet string, fetched_at timestamp, pos int, raw string")
