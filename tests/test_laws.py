"""Laws between jobs on the sample tables: archives, rebuilds and cycles."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from chainsentry.functions.timeops import ts_lit
from chainsentry.operators import normalize
from chainsentry.plans import cycles, jobs
from chainsentry.session import new_run_dir
from chainsentry.sources.tables import read_named


def _canon(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(json.dumps(json.loads(v), sort_keys=True) if c == "raw" and v else
                         (v.isoformat() if hasattr(v, "isoformat") else v)
                         for c, v in zip(cols, r)))
    return sorted(out, key=repr)


def test_raw_archive_reads_back_the_polls(spark, sf001):
    back = jobs.run_raw_snapshot_write(spark, sf001)
    polls = jobs.run_fetch_first_page(spark, sf001).withColumn(
        "fetched_at", F.date_trunc("second", "fetched_at"))
    cols = ["observed_wallet", "fetched_at", "pos", "raw"]
    assert _canon(back, cols) == _canon(polls, cols)


def test_structured_archive_matches_valid_records(spark, sf001):
    back = jobs.run_structured_snapshot_write(spark, sf001)
    valid = normalize.load_projection(jobs.run_fetch_first_page(spark, sf001))
    assert back.count() == valid.count()
    assert back.filter(F.col("timestamp").endswith("+00:00")).count() == back.count()


def test_work_root_runs_are_separate(spark):
    assert new_run_dir(spark, "x") != new_run_dir(spark, "x")


def test_rule_alert_cycle_exports_old_and_new_breaches(spark, sf001):
    from chainsentry.operators import rules
    got = jobs.run_rule_alert_cycle(spark, sf001)
    log = read_named(spark, sf001, "alert_rules_log")
    new = rules.new_alert_log_rows(
        rules.check_wallet_rules(read_named(spark, sf001, "transactions"),
                                 read_named(spark, sf001, "alert_thresholds"), jobs.AS_OF),
        jobs.AS_OF, 10 ** 12)
    want = rules.alerts_export_rows(log.unionByName(new), jobs.AS_OF)
    cols = ["WALLET", "RULE", "VALUE", "THRESHOLD", "TIMESTAMP"]
    assert _canon(got, cols) == _canon(want, cols)
    assert got.count() > log.filter(F.col("alert_time") >= ts_lit("2026-10-31 23:00:00")).filter(
        F.col("status") == "ALERT").count()


def _plain_pages(spark, folder, max_pages=5, limit=50):
    """Paging rules applied in plain Python to the collected responses table."""
    watch = {r[0].strip() for r in read_named(spark, folder, "watchlist").collect() if r[0]}
    best = {}
    for r in read_named(spark, folder, "explorer_pages").collect():
        wallet = (r["wallet"] or "").strip()
        if wallet not in watch:
            continue
        key = (r["cycle_at"], wallet, r["page_start"])
        body = None
        if r["http_status"] == 200 and r["body"] and r["body"].lstrip().startswith("{"):
            try:
                body = json.loads(r["body"])
            except ValueError:
                body = None
        slot = best.setdefault(key, {"ok": None, "attempts": 0})
        slot["attempts"] = max(slot["attempts"], r["attempt"])
        if isinstance(body, dict) and (slot["ok"] is None or r["attempt"] < slot["ok"][0]):
            slot["ok"] = (r["attempt"], r["requested_at"], body.get("data") or [])
    out = []
    for cycle, wallet in {(k[0], k[1]) for k in best}:
        rows, failed, poll_at = [], False, None
        for j in range(max_pages):
            slot = best.get((cycle, wallet, j * limit))
            if slot is None:
                break
            if slot["ok"] is None:
                failed = True
                break
            data = slot["ok"][2]
            if j == 0:
                poll_at = slot["ok"][1]
            if not data:
                break
            rows += [(j * limit, e) for e in data]
        if not failed:
            out += [(cycle.isoformat(), wallet, poll_at.isoformat(), ps, i,
                     json.dumps(e, sort_keys=True)) for i, (ps, e) in enumerate(rows)]
    return sorted(out, key=repr)


def test_fetch_all_pages_matches_plain_paging(spark, sf001, odd):
    for folder in (sf001, odd):
        got = _canon(jobs.run_fetch_all_pages(spark, folder),
                     ["cycle_at", "observed_wallet", "fetched_at", "page_start", "pos", "raw"])
        assert got == _plain_pages(spark, folder)
