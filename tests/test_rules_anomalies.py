"""Rule and anomaly edge cases on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from chainsentry import schemas
from chainsentry.operators import anomalies, rules

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 11, 1, tzinfo=UTC)


def _tx(spark, rows):
    full = [(r.get("tx_id", f"t{i}"), r["ts"], "F", r.get("to"), r.get("token"),
             r.get("amount"), r.get("wallet", "W"), None) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def _rules(spark, rows):
    return spark.createDataFrame(rows, schemas.ALERT_THRESHOLDS)


def test_threshold_is_strict_and_null_sums_never_alert(spark):
    ts = AS_OF - dt.timedelta(days=1)
    tx = _tx(spark, [{"ts": ts, "amount": None}, {"ts": ts, "amount": None}])
    r = _rules(spark, [("Transaction Count Rule - 7d", 7, 2.0),
                       ("Transaction Count Rule - 7d b", 7, 1.0),
                       ("Transaction Volume Rule - 7d", 7, -1.0),
                       ("transaction count rule - 7d", 7, 0.0),
                       ("Transaction Count Rule - x", None, 0.0),
                       ("Transaction Count Rule - nul", 7, None)])
    got = {(a["rule_name"], a["metric_value"]) for a in rules.check_wallet_rules(tx, r, AS_OF).collect()}
    assert got == {("Transaction Count Rule - 7d b", 2.0)}


def test_window_bound_is_inclusive_and_later_rows_count(spark):
    tx = _tx(spark, [{"ts": AS_OF - dt.timedelta(days=7), "amount": Decimal(1)},
                     {"ts": AS_OF - dt.timedelta(days=7, microseconds=1), "amount": Decimal(1)},
                     {"ts": AS_OF + dt.timedelta(days=1), "amount": Decimal(1)}])
    r = _rules(spark, [("Transaction Count Rule - 7d", 7, 1.0),
                       ("Transaction Count Rule - 0d", 0, 0.0)])
    got = {(a["rule_name"], a["metric_value"]) for a in rules.check_wallet_rules(tx, r, AS_OF).collect()}
    assert got == {("Transaction Count Rule - 7d", 2.0), ("Transaction Count Rule - 0d", 1.0)}
    pairs = rules.rule_window_join(tx, r, AS_OF).count()
    assert pairs == 3


def test_identical_rule_rows_add_their_pairs_to_one_group(spark):
    tx = _tx(spark, [{"ts": AS_OF - dt.timedelta(hours=1)}] * 3)
    r = _rules(spark, [("Transaction Count Rule - 7d", 7, 1.0)] * 2)
    got = rules.count_rule_alerts(tx, r, AS_OF).collect()
    assert [(g["metric_value"], g["period"], g["status"]) for g in got] == [(6.0, "7 days", "ALERT")]


def test_repeated_and_many_rules_agree_on_every_path(spark, monkeypatch):
    tx = _tx(spark, [{"ts": AS_OF - dt.timedelta(days=d), "amount": Decimal(10)} for d in (1, 2, 60)])
    many = [(f"Transaction Count Rule - {p}d", p, 0.0) for p in range(1, 70)]
    r = _rules(spark, [("Transaction Volume Rule - 7d", 7, 1.0)] * 2 + many + [("Transaction Count Rule - long", 1_000_000, 0.0)])
    told = lambda rows: sorted((g["rule_name"], g["metric_value"]) for g in rows)
    bucketed = told(rules.check_wallet_rules(tx, r.filter("period_days < 100"), AS_OF).collect())
    monkeypatch.setattr(rules, "MAX_PERIOD_COLUMNS", 1000)
    direct = told(rules.check_wallet_rules(tx, r, AS_OF).collect())
    assert ("Transaction Volume Rule - 7d", 40.0) in direct and ("Transaction Count Rule - long", 3.0) in direct
    assert bucketed == [g for g in direct if "long" not in g[0]]
    replayed = rules.rule_alerts_over_time(tx, r.filter("period_days < 100"), AS_OF, AS_OF).collect()
    assert told(replayed) == bucketed


def test_replay_matches_one_evaluation_per_time(spark):
    base = dt.datetime(2026, 10, 31, tzinfo=UTC)
    rows = [{"ts": base - dt.timedelta(days=1), "amount": Decimal(5)},
            {"ts": base + dt.timedelta(minutes=15), "amount": Decimal(5)},
            {"ts": base + dt.timedelta(minutes=20), "amount": None},
            {"ts": base + dt.timedelta(minutes=45), "amount": Decimal(7), "wallet": "V"},
            {"ts": base + dt.timedelta(days=2), "amount": Decimal(9)}]
    tx = _tx(spark, rows)
    r = _rules(spark, [("Transaction Count Rule - 1d", 1, 0.0), ("Transaction Volume Rule - 1d", 1, 4.0),
                       ("Transaction Count Rule - 0d", 0, 0.0)])
    end = base + dt.timedelta(hours=1)
    got = sorted((a["evaluated_at"].replace(tzinfo=UTC), a["rule_name"], a["wallet"], a["metric_value"])
                 for a in rules.rule_alerts_over_time(tx, r, base, end).collect())
    want = []
    t = base
    while t <= end:
        visible = tx.filter(tx.timestamp_utc <= t)
        for a in rules.check_wallet_rules(visible, r, t).collect():
            want.append((t, a["rule_name"], a["wallet"], a["metric_value"]))
        t += dt.timedelta(minutes=15)
    assert got == sorted(want)


def _amounts(spark, values):
    return _tx(spark, [{"ts": AS_OF - dt.timedelta(hours=i + 1), "amount": Decimal(v)}
                       for i, v in enumerate(values)])


def test_large_transaction_examples(spark):
    flagged = anomalies.large_transaction(_amounts(spark, [1] * 9 + [1000]), AS_OF).collect()
    assert [f["amount"] for f in flagged] == [1000.0]
    assert flagged[0]["reason"] == ("El monto 1000.00 supera 3 desviaciones estándar sobre la "
                                    "mediana (1.00)")
    assert anomalies.large_transaction(_amounts(spark, [1] * 7 + [1000]), AS_OF).count() == 0
    assert anomalies.large_transaction(_amounts(spark, [1000]), AS_OF).count() == 0


def _days(spark, counts, gap=1):
    rows = []
    for d, n in enumerate(counts):
        day = AS_OF - dt.timedelta(days=(len(counts) - d) * gap)
        rows += [{"ts": day + dt.timedelta(minutes=m)} for m in range(n)]
    return _tx(spark, rows)


def test_burst_examples(spark):
    hit = anomalies.burst_activity(_days(spark, [1, 1, 1, 1, 1, 1, 3]), AS_OF).collect()
    assert [h["reason"] for h in hit] == [
        "Frecuencia diaria (3) es > 2x del promedio semanal (1.3)"]
    assert anomalies.burst_activity(_days(spark, [1, 1, 1, 1, 1, 1, 3], gap=2), AS_OF).count() == 1
    assert anomalies.burst_activity(_days(spark, [1, 1, 2, 2, 2, 2, 4]), AS_OF).count() == 0
    assert anomalies.burst_activity(_days(spark, [1, 1, 1, 1, 1, 9]), AS_OF).count() == 0


def test_new_counterparty_example(spark):
    recips = ["A", "A", "B", None, "B", None]
    tx = _tx(spark, [{"tx_id": f"t{i}", "ts": AS_OF - dt.timedelta(hours=10 - i), "to": to}
                     for i, to in enumerate(recips)])
    got = sorted((g["transaction_id"], g["reason"]) for g in anomalies.new_counterparty(tx, AS_OF).collect())
    assert got == [("t2", "Transferencia a nueva wallet destino: B"),
                   ("t3", "Transferencia a nueva wallet destino: None")]


def test_incremental_counterparty_equals_full_run(spark):
    split = AS_OF - dt.timedelta(hours=5)
    recips = ["A", "B", "A", "C", None, "B", "D", None]
    rows = [{"tx_id": f"t{i}", "ts": AS_OF - dt.timedelta(hours=8 - i), "to": to, "wallet": "W"}
            for i, to in enumerate(recips)]
    rows += [{"tx_id": "n1", "ts": AS_OF - dt.timedelta(hours=2), "to": "Z", "wallet": "NEW"},
             {"tx_id": "n2", "ts": AS_OF - dt.timedelta(hours=1), "to": "Y", "wallet": "NEW"}]
    tx = _tx(spark, rows)
    state = anomalies.counterparty_state(tx, AS_OF - dt.timedelta(days=30), split)
    flags, updated = anomalies.incremental_new_counterparty(
        tx.filter(tx.timestamp_utc >= split), state, AS_OF - dt.timedelta(days=30), AS_OF)
    full = anomalies.new_counterparty(tx, AS_OF)
    want = sorted(r["transaction_id"] for r in full.join(
        tx.filter(tx.timestamp_utc >= split).selectExpr("tx_id as transaction_id"),
        "transaction_id", "left_semi").collect())
    assert sorted(r["transaction_id"] for r in flags.collect()) == want == ["n2", "t3", "t4", "t6"]
    assert updated.count() == 7


def test_counterparty_state_serves_successive_runs(spark):
    # Over 40 days, pairs leave the 30-day look-back and come back, at least one in each run.
    days = {"A": [0, 12, 39], "B": [1, 31, 38], "C": [2, 35], "D": [20, 34, 41], "E": [8, 38], None: [3, 36]}
    first = AS_OF - dt.timedelta(days=40)
    rows = [{"tx_id": f"{to}{d}", "ts": first + dt.timedelta(days=d), "to": to, "wallet": "W"}
            for to, seen in days.items() for d in seen]
    rows.append({"tx_id": "late", "ts": first + dt.timedelta(days=37), "to": "A", "wallet": "V"})
    tx = _tx(spark, rows).persist()
    split = first + dt.timedelta(days=30)
    state = anomalies.counterparty_state(tx, first, split)
    for end in (first + dt.timedelta(days=d) for d in (33, 37, 40)):
        new = tx.filter(tx.timestamp_utc >= split)
        flags, state = anomalies.incremental_new_counterparty(new, state, end - dt.timedelta(days=30), end)
        full = anomalies.new_counterparty(tx, end).join(
            new.selectExpr("tx_id as transaction_id"), "transaction_id", "left_semi")
        got = sorted(r["transaction_id"] for r in flags.collect())
        assert got and got == sorted(r["transaction_id"] for r in full.collect())
        split = end
