"""A polling cycle stops at the first watched wallet whose retries are exhausted."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from chainsentry import schemas
from chainsentry.plans import cycles
from chainsentry.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 10, 31, 12, tzinfo=UTC)


def _body(h):
    return json.dumps({"data": [{"hash": h, "timestamp": 1793404800000, "ownerAddress": "S",
                                 "toAddress": "R", "amount": "1"}]})


def _pages(spark):
    rows = [(1, T0, "W1", 0, 50, 1, T0, 200, _body("a"))]
    rows += [(2 + i, T0, "W2", 0, 50, i + 1, T0, 503, None) for i in range(3)]
    rows += [(9, T0, "W3", 0, 50, 1, T0, 200, _body("c"))]
    return spark.createDataFrame(rows, schemas.EXPLORER_PAGES)


def _watchlist(spark, order):
    # A watchlist stored as a file, so its row order is the list order.
    path = tempfile.mkdtemp(prefix="watch-") + "/watchlist.parquet"
    rows = [(w, None, T0) for w in order]
    spark.createDataFrame(rows, schemas.WATCHLIST).coalesce(1).write.parquet(path)
    return read_table(spark, path, schemas.WATCHLIST)


def test_cycle_stops_at_exhausted_wallet(spark):
    polls, stopped_at = cycles.cycle_batch(_pages(spark), _watchlist(spark, ["W1", "W2", "W3"]), T0)
    assert stopped_at == "W2"
    assert sorted(r["observed_wallet"] for r in polls.collect()) == ["W1"]


def test_cycle_order_follows_the_watchlist(spark):
    polls, stopped_at = cycles.cycle_batch(_pages(spark), _watchlist(spark, ["W3", " W1", "W2"]), T0)
    assert stopped_at == "W2"
    assert sorted(r["observed_wallet"] for r in polls.collect()) == ["W1", "W3"]


def test_complete_cycle_keeps_every_wallet(spark):
    polls, stopped_at = cycles.cycle_batch(_pages(spark), _watchlist(spark, ["W1", "W3"]), T0)
    assert stopped_at is None
    assert sorted(r["observed_wallet"] for r in polls.collect()) == ["W1", "W3"]


def test_complete_cycle_writes_every_artifact(spark, sf001):
    import os

    from pyspark.sql import functions as F

    from chainsentry.functions.timeops import ts_lit
    from chainsentry.sources.tables import read_named
    pages = read_named(spark, sf001, "explorer_pages")
    cycle_at = pages.agg(F.max("cycle_at")).first()[0]
    as_of = pages.filter(F.col("cycle_at") == ts_lit(cycle_at)).agg(F.max("requested_at")).first()[0]
    work = tempfile.mkdtemp(prefix="cycle-")
    cycles.etl_cycle(spark, pages, read_named(spark, sf001, "watchlist"),
                     read_named(spark, sf001, "transactions"),
                     read_named(spark, sf001, "alert_rules_log"), cycle_at, as_of, work)
    names = set(os.listdir(work))
    assert {"raw_archive", "structured_archive", "quarantine", "transactions",
            "wallet_metrics", "exports"} <= names
    exported = os.listdir(os.path.join(work, "exports"))
    assert any(n.startswith("anomalies_") for n in exported)
    assert any(n.startswith("alerts_") for n in exported)


def test_service_goes_on_after_a_stopped_cycle_and_after_a_stop(spark, monkeypatch):
    later = T0 + dt.timedelta(hours=4)
    pages = _pages(spark).union(spark.createDataFrame(
        [(20 + i, later, w, 0, 50, 1, later, 200, _body(h)) for i, (w, h) in enumerate([("W1", "a"), ("W2", "b"), ("W3", "c")])],
        schemas.EXPLORER_PAGES))
    facts = spark.createDataFrame([("z", T0, "S", "R", "trx", None, "W1", None)] * 2, schemas.TRANSACTIONS)
    log = spark.createDataFrame([], schemas.ALERT_RULES_LOG)
    work, watch = tempfile.mkdtemp(prefix="service-"), _watchlist(spark, ["W1", "W2", "W3"])
    merged = cycles.StandingFacts.merge

    def stop(self, polls, name):
        merged(self, polls, name)
        if "T16" in name:
            monkeypatch.undo()
            raise RuntimeError("stopped by the test")
    monkeypatch.setattr(cycles.StandingFacts, "merge", stop)
    try:
        cycles.etl_service(spark, pages, watch, facts, log, work)
    except RuntimeError:
        pass
    report = cycles.etl_service(spark, pages, watch, facts, log, work).orderBy("cycle_at").collect()
    assert [tuple(r)[1:] for r in report] == [("W2", 1, 1, 3), (None, 3, 2, 5)]
    assert spark.read.option("recursiveFileLookup", "true").text(f"{work}/raw_archive").count() == 4


def test_standing_table_tells_which_merge_inserted_a_row(spark):
    table = cycles.StandingFacts(spark, tempfile.mkdtemp(prefix="dated-"))
    row = lambda h, *more: (h, T0, "S", "R", "trx", None, "W1", None, *more)
    table.start(spark.createDataFrame([row("a")] * 2, schemas.TRANSACTIONS))
    polled = schemas.TRANSACTIONS.simpleString()[7:-1] + ",fetched_at:timestamp,pos:int"
    for name, keys in (("1", "ab"), ("2", "abc")):
        table.merge(spark.createDataFrame([row(h, T0, 0) for h in keys], polled), name)
    assert sorted((r.tx_id, r.batch) for r in table.read_dated().fillna("", "batch").collect()) == [
        ("a", ""), ("a", ""), ("b", "b-1"), ("c", "b-2")]
