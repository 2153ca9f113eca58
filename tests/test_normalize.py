"""The record parser against a plain-Python statement of its rules."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from chainsentry.operators import normalize
from chainsentry.sources import explorer
from chainsentry.sources.tables import read_named
from tests.plain_parser import parse

FIELDS = ["transaction_id", "timestamp", "time_ok", "from_address", "to_address",
          "address_ok", "token", "decimals", "decimals_ok", "amount", "overflow",
          "reject_reason"]

T0 = dt.datetime(2026, 10, 31, 12, tzinfo=dt.timezone.utc)


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=dt.timezone.utc)
    return v


def _derived(spark, raws):
    rows = [(T0, "Tw", T0, i, r) for i, r in enumerate(raws)]
    df = spark.createDataFrame(rows, "cycle_at timestamp, observed_wallet string, "
                                     "fetched_at timestamp, pos int, raw string")
    got = normalize.derive(df).select("pos", *FIELDS).orderBy("pos").collect()
    return [{k: _utc(r[k]) for k in FIELDS} for r in got]


def _check(spark, raws):
    got = _derived(spark, raws)
    for raw, g in zip(raws, got):
        want = parse(json.loads(raw))
        for k in FIELDS:
            w, v = want[k], g[k]
            if isinstance(w, Decimal) and isinstance(v, Decimal):
                assert w == v, (k, raw, w, v)
            else:
                assert w == v, (k, raw, w, v)


# Made-up explorer objects covering each fallback and failure of the rules.
EDGE_OBJECTS = [
    {"hash": "", "transaction_id": "x", "timestamp": 1793077652000, "ownerAddress": "A"},
    {"hash": "h1", "timestamp": 1793077652123, "ownerAddress": "A", "toAddress": "",
     "contractData": {"receiver_address": "R"}},
    {"hash": "h2", "timestamp": 1, "ownerAddress": "A", "toAddressTag": "T"},
    {"hash": "h3", "timestamp": 1, "ownerAddress": "A", "amount": "0",
     "trigger_info": {"parameter": {"_value": "470000000"}}},
    {"hash": "h4", "timestamp": 1, "ownerAddress": "A", "amount": "5",
     "trigger_info": {"parameter": {"_value": None}}},
    {"hash": "h5", "timestamp": 1, "ownerAddress": "A", "amount": "5",
     "trigger_info": {"parameter": {"_value": "abc"}}},
    {"hash": "h6", "timestamp": 1, "ownerAddress": "A", "amount": "0",
     "contractData": {"amount": 5}},
    {"hash": "h7", "timestamp": 1, "ownerAddress": "A", "amount": "", "contractData": {"amount": 5}},
    {"hash": "h8", "timestamp": 1, "ownerAddress": "A", "amount": 0, "contractData": {"amount": 5}},
    {"hash": "h9", "timestamp": 1, "ownerAddress": "A", "amount": "12345678",
     "tokenInfo": {"tokenDecimal": 8}},
    {"timestamp": 1, "ownerAddress": "A"},
    {"hash": "h10", "ownerAddress": "A"},
    {"hash": "h11", "timestamp": 0, "ownerAddress": "A"},
    {"hash": "h12", "timestamp": "1793077652000", "ownerAddress": "A"},
    {"hash": "h13", "timestamp": 1},
    {"hash": "h14", "timestamp": 1, "ownerAddress": ""},
    {"hash": "h15", "timestamp": 1, "ownerAddress": "A", "tokenInfo": {"tokenDecimal": None}},
    {"hash": "h16", "timestamp": 1, "ownerAddress": "A", "tokenInfo": {"tokenDecimal": "x6"}},
    {"hash": "h17", "timestamp": 1, "ownerAddress": "A", "tokenInfo": {"tokenDecimal": " 8 "},
     "amount": "1"},
    {"hash": "h18", "timestamp": 1, "ownerAddress": "A", "toAddress": "", "contractData": None},
    {"hash": "h19", "timestamp": 1, "ownerAddress": "A", "toAddress": "B", "contractData": None},
    {"hash": "h20", "timestamp": 1, "ownerAddress": "A", "toAddress": "B", "contractData": None,
     "amount": "7"},
    {"hash": "h21", "timestamp": 1, "ownerAddress": "A",
     "trigger_info": {"parameter": {"_value": "1" * 44}}},
    {"hash": "h22", "timestamp": 1, "ownerAddress": "A",
     "trigger_info": {"parameter": {"value": "100"}}, "amount": "0"},
    {"hash": "h23", "timestamp": 1, "ownerAddress": "A", "tokenInfo": {},
     "toAddressTag": "Tag"},
    {"hash": "h24", "timestamp": 1, "ownerAddress": "A",
     "tokenInfo": {"tokenAbbr": "", "tokenName": "Tëther ÜSD"}},
    {"hash": "h25", "timestamp": 1, "ownerAddress": "A", "amount": "1.5E3",
     "tokenInfo": {"tokenDecimal": 2}},
    {"hash": "h26", "timestamp": 1, "ownerAddress": "A", "amount": "0.000000015",
     "tokenInfo": {"tokenDecimal": 0}},
    {"hash": "h27", "timestamp": 1, "ownerAddress": "A", "amount": "12abc"},
    {"hash": 0, "transaction_id": "", "timestamp": 1, "ownerAddress": "A"},
    {"hash": "h28", "timestamp": 1, "ownerAddress": "A", "toAddress": None,
     "contractData": {"to_address": "", "receiver_address": ""}},
]


def test_edge_objects_follow_the_rules(spark):
    _check(spark, [json.dumps(o) for o in EDGE_OBJECTS])


def test_documented_examples(spark):
    got = _derived(spark, [json.dumps(o) for o in EDGE_OBJECTS])
    assert got[0]["transaction_id"] == "x"
    assert got[1]["to_address"] == "R"
    assert got[2]["token"] == "T" and got[2]["decimals"] == 6
    assert got[3]["amount"] == Decimal("470")
    assert got[4]["amount"] == 0 and got[5]["amount"] == 0
    assert got[6]["amount"] == 0
    assert got[7]["amount"] == Decimal("0.000005") == got[8]["amount"]
    assert got[9]["amount"] == Decimal("0.12345678")
    assert got[10]["reject_reason"] == "missing_id"
    assert got[11]["reject_reason"] == "missing_time"
    assert got[12]["reject_reason"] == "missing_time"
    assert got[13]["reject_reason"] == "bad_timestamp"
    assert got[14]["reject_reason"] == "missing_sender"
    assert got[15]["reject_reason"] is None
    assert got[16]["reject_reason"] == "bad_decimals"
    assert got[17]["reject_reason"] == "bad_decimals"
    assert got[18]["amount"] == Decimal("0.00000001")
    assert got[19]["reject_reason"] == "null_contract_data"
    assert got[21]["reject_reason"] is None and got[21]["amount"] == Decimal("0.000007")
    assert got[22]["reject_reason"] == "amount_overflow"
    assert got[23]["amount"] == 0
    assert got[26]["amount"] == Decimal("15")
    assert got[27]["amount"] == Decimal("0.00000002")


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_recorded_polls_follow_the_rules(spark, data_root, odd, which):
    folder = odd if which == "odd" else f"{data_root}/{which}"
    polls = explorer.fetch_first_page(read_named(spark, folder, "explorer_pages"),
                                      read_named(spark, folder, "watchlist"))
    raws = [r["raw"] for r in polls.select("raw").distinct().collect()]
    assert raws
    _check(spark, raws)


def test_load_projection_nulls_empty_strings_and_zero(spark):
    raw = json.dumps({"hash": "h", "timestamp": 1, "ownerAddress": "A", "toAddress": "",
                      "amount": "0", "tokenInfo": {"tokenAbbr": ""}, "toAddressTag": ""})
    df = spark.createDataFrame([(T0, "Tw", T0, 0, raw)], "cycle_at timestamp, observed_wallet "
                               "string, fetched_at timestamp, pos int, raw string")
    row = normalize.load_projection(df).collect()[0]
    assert row["amount"] is None and row["token"] is None and row["to_address"] is None
    assert row["tx_id"] == "h"
