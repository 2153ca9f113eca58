"""Breach periods and threshold changes against plain Python, and their laws over the sample tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from chainsentry import schemas
from chainsentry.operators import breaches
from chainsentry.plans import jobs
from chainsentry.sources import tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 1, tzinfo=UTC)
TICK, DAY = dt.timedelta(microseconds=1), dt.timedelta(days=1)
KEY = ("rule_name", "wallet", "period", "threshold")


def _measured(rows, name, days, at):
    inside = [amount for time, amount in rows if at - days * DAY <= time <= at]
    if name.startswith("Transaction Count Rule"):
        return float(len(inside)) if inside else None
    amounts = [a for a in inside if a is not None]
    return float(sum(amounts)) if amounts else None


def _periods(tx, rules, as_of):
    """Evaluate every rule at every instant at which a transaction comes in or drops out."""
    out = set()
    for name, days, threshold in set(rules):
        copies = rules.count((name, days, threshold))
        for wallet in {w for w, _, _ in tx}:
            rows = [(time, amount) for w, time, amount in tx if w == wallet and time <= as_of]
            instants = sorted({t for time, _ in rows for t in (time, time + days * DAY + TICK) if t <= as_of})
            start = peak = None
            for at in instants:
                value = _measured(rows, name, days, at)
                if value is not None and threshold is not None and copies * value > threshold:
                    start, peak = start or at, max(peak or copies * value, copies * value)
                elif start:
                    out.add((name, wallet, f"{days} days", threshold, start, at - TICK, peak))
                    start = peak = None
            if start:
                out.add((name, wallet, f"{days} days", threshold, start, None, peak))
    return out


def test_periods_equal_an_evaluation_at_every_instant(spark):
    draw = random.Random(5)
    tx = [(draw.choice("AAB"), T0 + draw.choice([dt.timedelta(hours=draw.randrange(900)), draw.randrange(30) * DAY]),
           draw.choice([None, Decimal("0.00000001"), Decimal(draw.randrange(1, 90)), Decimal("-3.5")])) for _ in range(150)]
    tx.append(("C", T0, None))
    rules = [("Transaction Count Rule a", 2, 8.0), ("Transaction Count Rule a", 2, 8.0), ("Transaction Count Rule a", 0, 0.0),
             ("Transaction Volume Rule b", 3, 250.0), ("Transaction Volume Rule b", 3, -1.0), ("Transaction Count Rule c", -1, 0.0),
             ("Transaction Count Rule d", 2, None), ("Another rule", 2, 0.0)]
    as_of = T0 + 25 * DAY
    facts = spark.createDataFrame([(str(i), w, t, None, None, None, a, None) for i, (w, t, a) in enumerate(tx)],
                                  "tx_id string, observed_wallet string, timestamp_utc timestamp, from_address string, "
                                  "to_address string, token string, amount decimal(38,8), raw string")
    got = breaches.breach_periods(facts, spark.createDataFrame(rules, schemas.ALERT_THRESHOLDS), as_of).collect()
    utc = lambda t: t and t.astimezone(UTC)
    got = [(r.rule_name, r.wallet, r.period, r.threshold, utc(r.started_at), utc(r.ended_at), r.peak_value) for r in got]
    known = [r for r in rules if r[0].startswith("Transaction")]
    assert len(got) > 20 and sorted(map(repr, got)) == sorted(map(repr, _periods(tx, known, as_of)))


def test_periods_do_not_depend_on_how_long_spans_are(spark, odd, monkeypatch):
    long = sorted(map(repr, jobs.run_breach_periods(spark, odd).collect()))
    monkeypatch.setattr(breaches, "SPAN_ROWS", 1)  # an hour each
    assert long and sorted(map(repr, jobs.run_breach_periods(spark, odd).collect())) == long


def test_changes_are_made_where_they_are_summed(spark, sf001):
    plan = jobs.run_breach_periods(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    moved = [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    assert any(keys.startswith("observed_wallet") and " span#" in keys for keys in moved)
    assert not any(" at#" in keys for keys in moved)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_periods_cover_exactly_the_scheduled_alerts(spark, data_root, odd, name):
    folder = odd if name == "odd" else f"{data_root}/{name}"
    periods = jobs.run_breach_periods(spark, folder).collect()
    standing = {tuple(r[k] for k in KEY) for r in periods if r.ended_at is None}
    now = jobs.run_check_wallet_rules(spark, folder)
    upto = tables.read_named(spark, folder, "transactions").filter("timestamp_utc > '2026-11-01'")
    if upto.isEmpty():
        assert standing == {tuple(r[k] for k in KEY) for r in now.collect()}
    replayed = {(r.evaluated_at, *(r[k] for k in KEY)) for r in jobs.run_backfill_rule_alerts(spark, folder).collect()}
    times = {r[0] for r in replayed}
    covered = {(t, *(r[k] for k in KEY)) for t in times for r in periods
               if r.started_at <= t and (r.ended_at is None or t <= r.ended_at)}
    assert replayed == covered


def test_a_change_of_thresholds_names_what_starts_ends_and_stays(spark, sf001):
    alerts = lambda rules: {(r.rule_name, r.wallet, r.period) for r in breaches.rule_alerts(
        tables.read_named(spark, sf001, "transactions"), rules, jobs.AS_OF).collect()}
    old = tables.read_named(spark, sf001, "alert_thresholds")
    new = [("Transaction Count Rule - 7d", 7, 1.0), ("Transaction Count Rule - 7d", 7, 1.0), ("Transaction Count Rule - 7d", 7, 2.0)]
    before, after = alerts(old), alerts(spark.createDataFrame(new, schemas.ALERT_THRESHOLDS))
    got = jobs.run_threshold_change(spark, sf001, new_rules=new).collect()
    want = {k: "stays" if k in before and k in after else "starts" if k in after else "ends" for k in before | after}
    assert {(r.rule_name, r.wallet, r.period): r.change for r in got} == want and len(got) == len(want)
    counts = {r.wallet: r.n for r in tables.read_named(spark, sf001, "transactions").filter(
        "timestamp_utc >= '2026-10-25'").groupBy("observed_wallet").count().toDF("wallet", "n").collect()}
    assert all(r.metric_value == counts[r.wallet] for r in got if r.rule_name == new[0][0] and r.period == "7 days")


def test_the_same_thresholds_change_nothing(spark, odd):
    same = [tuple(r) for r in tables.read_named(spark, odd, "alert_thresholds").collect()]
    assert {r.change for r in jobs.run_threshold_change(spark, odd, new_rules=same).collect()} <= {"stays"}
    assert jobs.run_threshold_change(spark, odd).columns == ["rule_name", "wallet", "period", "metric_value", "change"]
