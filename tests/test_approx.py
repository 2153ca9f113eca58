"""Approximate aggregates: error bounds against exact values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from chainsentry import schemas
from chainsentry.operators import anomalies
from chainsentry.plans import jobs

AS_OF = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def test_unique_tokens_estimate_within_bounds(spark, sf001, odd):
    for folder in (sf001, odd):
        approx = jobs.run_approx_unique_tokens_7d(spark, folder)
        exact = jobs.run_wallet_metrics_7d(spark, folder).select("observed_wallet", "unique_tokens_7d")
        for r in approx.join(exact, "observed_wallet").collect():
            e, a = r["unique_tokens_7d"], r["unique_tokens_7d_approx"]
            assert abs(a - e) <= (0 if e <= 10 else math.ceil(0.1 * e)), (e, a)


def _ranks_ok(values, picked):
    vals = sorted(values)
    n = len(vals)
    lo = min(max(math.floor(0.49 * n), 1), n)
    hi = min(max(math.ceil(0.51 * n), 1), n)
    return vals[lo - 1] <= picked <= vals[hi - 1]


def test_approx_median_within_rank_band(spark, sf001, odd):
    for folder in (sf001, odd):
        med = jobs.run_approx_wallet_median(spark, folder)
        tx = jobs.run_trailing_window(spark, folder)
        amounts = {}
        for r in tx.filter(F.col("amount").isNotNull()).select("observed_wallet", "amount").collect():
            amounts.setdefault(r[0], []).append(float(r[1]))
        for r in med.collect():
            vals = amounts.get(r["observed_wallet"], [])
            assert r["n_amounts"] == len(vals)
            if vals:
                assert _ranks_ok(vals, r["approx_median"])
            else:
                assert r["approx_median"] is None


def test_approx_large_transaction_respects_bounds(spark):
    vals = [1] * 60 + [2] * 40 + [5000]
    rows = [(f"t{i}", AS_OF - dt.timedelta(hours=i + 1), "F", None, None, Decimal(v), "W", None)
            for i, v in enumerate(vals)]
    tx = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    flagged = [r["amount"] for r in anomalies.approx_large_transaction(tx, AS_OF).collect()]
    assert flagged == [5000.0]
