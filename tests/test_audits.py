"""Reports that compare polls, archives and tables: plain-Python statements and laws over the sample tables."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
from collections import defaultdict

import pytest

from chainsentry import schemas
from chainsentry.operators import normalize, reconcile
from chainsentry.plans import jobs
from chainsentry.sources import explorer, tables

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 31, 12, tzinfo=UTC)
KEY = ("tx_id", "observed_wallet")


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root, odd):
    return odd if request.param == "odd" else f"{data_root}/{request.param}"


def _readable(text):
    def value(part, kind):
        try:
            return isinstance(json.loads(part, parse_constant=lambda _: 1 / 0), kind)
        except (ValueError, ZeroDivisionError):
            return False
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\n")]
    return value(text or "", list) or bool(lines) and all(value(line, dict) for line in lines)


def _named(name):
    found = re.fullmatch(r"([\s\S]+)_(\d{8}T\d{6}Z)(\.json)?", name or "", re.ASCII)
    try:
        return bool(found and dt.datetime.strptime(found[2], "%Y%m%dT%H%M%SZ"))
    except ValueError:
        return False


def _problems(rows):
    return {r.entry_id: "name" if not _named(r.entry_name) else "content"
            for r in rows if not (_named(r.entry_name) and _readable(r.content))}


def test_report_of_unreadable_entries(spark, folder):
    entries = tables.read_named(spark, folder, "archive_entries").collect()
    got = {r.entry_id: r.problem for r in jobs.run_archive_entry_report(spark, folder).collect()}
    assert got == _problems(entries) and got


def test_reconciliation_names_the_differing_fields(spark, folder):
    batch = defaultdict(lambda: ((), None))
    for r in jobs.run_load_projection(spark, folder).collect():
        batch[r.tx_id, r.observed_wallet] = max(batch[r.tx_id, r.observed_wallet], ((r.fetched_at, r.pos), r), key=lambda x: x[0])
    stored = defaultdict(list)
    for r in tables.read_named(spark, folder, "transactions").collect():
        stored[r.tx_id, r.observed_wallet].append(r)
    want = set()
    for key, (_, r) in batch.items():
        fields = [c for c in reconcile.COMPARED if any(s[c] != r[c] for s in stored[key])]
        if fields or not stored[key]:
            want.add((*key, "different" if fields else "missing", len(stored[key]), ",".join(fields) or None))
    assert set(map(tuple, jobs.run_archive_reconciliation(spark, folder).collect())) == want and want


def test_nothing_differs_after_the_merge(spark, folder):
    merged = jobs.run_upsert_transactions(spark, folder)
    assert reconcile.archive_reconciliation(jobs.run_load_projection(spark, folder), merged).count() == 0
    before = tables.read_named(spark, folder, "transactions").count()
    assert sum(r.n_new for r in jobs.run_poll_coverage(spark, folder).collect()) == merged.count() - before


def test_coverage_of_each_poll(spark, folder):
    first = explorer.first_pages(tables.read_named(spark, folder, "explorer_pages"), tables.read_named(spark, folder, "watchlist"))
    known = {(r.tx_id, r.observed_wallet) for r in tables.read_named(spark, folder, "transactions").select(*KEY).collect()}
    records = defaultdict(set)
    for r in jobs.run_load_projection(spark, folder).select("cycle_at", *KEY).collect():
        records[r.cycle_at, r.observed_wallet].add((r.tx_id, r.observed_wallet))
    want = []
    for r in sorted(first.selectExpr("cycle_at", "wallet", "page_limit", "coalesce(size(elems), 0) as n").collect()):
        own = records[r.cycle_at, r.wallet]
        want.append((r.cycle_at, r.wallet, max(r.n, 0), len(own - known), r.n >= r.page_limit and not own & known))
        known |= own
    assert sorted(map(tuple, jobs.run_poll_coverage(spark, folder).collect())) == want


def test_quarantine_holds_what_the_counts_say(spark, folder):
    rows = jobs.run_quarantine_scan(spark, folder).collect()
    counts = defaultdict(int)
    for r in rows:
        counts[r.cycle_at, r.observed_wallet, r.reject_reason] += 1
    assert counts == {tuple(r)[:3]: r.n_records for r in jobs.run_reject_counts(spark, folder).collect()}
    raw = {(r.cycle_at, r.observed_wallet, r.pos): r.raw for r in jobs.run_fetch_first_page(spark, folder).collect()}
    assert all(json.loads(r.raw) == json.loads(raw[r.cycle_at, r.observed_wallet, r.pos]) for r in rows)


def test_a_later_run_can_start_from_the_snapshot(spark, sf001):
    """A repeated run flags the same, and so does one that starts from a restored snapshot."""
    work, restored = tempfile.mkdtemp(prefix="pairs-"), tempfile.mkdtemp(prefix="pairs-")
    rows = lambda df: sorted(map(str, df.collect()))
    run = lambda where: rows(jobs.run_incremental_new_counterparty(spark, sf001, split="2026-10-31 00:00:00", workspace=where))
    first = run(work)
    assert first and run(work) == first
    jobs.run_counterparty_state_snapshot(spark, sf001, as_of="2026-11-01 00:00:00", workspace=restored)
    later = lambda where: rows(jobs.run_incremental_new_counterparty(
        spark, sf001, as_of="2026-11-03 00:00:00", split="2026-11-01 00:00:00", workspace=where))
    assert later(restored) == later(work)


def test_body_with_white_space_before_the_object_is_an_answer(spark):
    body = '\n\t{"data": [{"hash": "a"}]}'
    pages = spark.createDataFrame([(1, T0, "W", 0, 50, 1, T0, 200, body), (2, T0, "V", 0, 50, 1, T0, 200, "\n[]"),
                                   (3, T0, "U", 0, 50, 1, T0, 200, '"{}"')], schemas.EXPLORER_PAGES)
    watch = spark.createDataFrame([(w, None, T0) for w in "UVW"], schemas.WATCHLIST)
    assert [r.observed_wallet for r in explorer.fetch_first_page(pages, watch).collect()] == ["W"]


def test_only_null_contract_data_is_a_failure(spark):
    raw = [json.dumps({"hash": "a", "timestamp": 1, "ownerAddress": "S", "contractData": v}) for v in (None, "", [], 7, {})]
    polls = spark.createDataFrame([(T0, "W", T0, i, r) for i, r in enumerate(raw)],
                                  "cycle_at timestamp, observed_wallet string, fetched_at timestamp, pos int, raw string")
    got = {r.pos: r.reject_reason for r in normalize.validate_transactions(polls).collect()}
    assert got == {0: "null_contract_data", 1: None, 2: None, 3: None, 4: None}
