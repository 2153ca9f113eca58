"""Settlement, beneficiaries and the watch report against plain Python over the sample tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from chainsentry.plans import jobs
from chainsentry.sources import tables


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root, odd):
    return odd if request.param == "odd" else f"{data_root}/{request.param}"


def test_settlement_follows_the_latest_version(spark, folder):
    versions = defaultdict(list)
    for r in jobs.run_load_projection(spark, folder).collect():
        versions[r.tx_id, r.observed_wallet].append((r.fetched_at, r.pos, json.loads(r.raw)))
    want = {}
    for key, found in versions.items():
        last = max(found, key=lambda v: v[:2])[2]
        outcome = last.get("contractRet")
        want[key] = (last.get("confirmed") is True, outcome if isinstance(outcome, str) else None, min(v[0] for v in found),
                     min((v[0] for v in found if v[2].get("confirmed") is True), default=None))
    got = jobs.run_settlement_status(spark, folder).collect()
    assert {(r.tx_id, r.observed_wallet): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_beneficiaries_come_from_the_call_parameters(spark, folder):
    want = defaultdict(list)
    for r in jobs.run_rebuild_from_archive(spark, folder).collect():
        call = json.loads(r.raw).get("trigger_info")
        named = call.get("parameter") if isinstance(call, dict) else None
        names = [named.get(k) for k in ("_to", "to")] if isinstance(named, dict) else []
        to = next((n for n in names if isinstance(n, str) and n), None)
        if to and r.from_address == r.observed_wallet:
            want[r.observed_wallet, to, r.to_address].append(r)
    got = jobs.run_token_beneficiaries(spark, folder).collect()
    assert len(got) == len(want) > 0
    for r in got:
        rows = want[r.observed_wallet, r.beneficiary, r.contract]
        amounts = [x.amount for x in rows if x.amount is not None]
        assert tuple(r)[3:] == (len(rows), sum(amounts) if amounts else None, min(x.timestamp_utc for x in rows),
                                max(x.timestamp_utc for x in rows))


def test_the_watch_report_agrees_with_the_single_reports(spark, folder):
    got = {r.wallet: r for r in jobs.run_wallet_watch_report(spark, folder).collect()}
    watched = {r.wallet.strip(" ") for r in tables.read_named(spark, folder, "watchlist").collect()}
    assert set(got) == watched
    alerts = Counter(r.wallet for r in jobs.run_check_wallet_rules(spark, folder).collect())
    flags = Counter((r.wallet, r.anomaly_type) for r in jobs.run_detect_anomalies(spark, folder).collect())
    reached = {r.address: r.first_reached_at for r in jobs.run_trace_flagged_funds(spark, folder).collect()}
    active = defaultdict(list)
    for r in tables.read_named(spark, folder, "transactions").collect():
        active[r.observed_wallet].append(r.timestamp_utc)
    polled = defaultdict(list)
    for r in jobs.run_fetch_first_page(spark, folder).collect():
        polled[r.observed_wallet].append(r.fetched_at)
    for w, r in got.items():
        assert tuple(r)[2:] == (max(active[w], default=None), alerts[w], flags[w, "large_transaction"], flags[w, "burst_activity"],
                                flags[w, "new_counterparty"], reached.get(w))
        assert not polled[w] or r.last_polled_at >= max(polled[w])
