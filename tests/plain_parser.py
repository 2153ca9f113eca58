"""A plain-Python statement of the record rules, used as a brute-force check.

It applies the rules to one decoded JSON object at a time; the Spark parser
must agree with it on every element.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

_MISSING = object()
MAX_AMOUNT = Decimal(10) ** 30


def empty(x) -> bool:
    if x is _MISSING or x is None or x is False:
        return True
    if isinstance(x, str):
        return x == ""
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return x == 0
    if isinstance(x, (dict, list)):
        return len(x) == 0
    return False


def get(obj, key):
    return obj.get(key, _MISSING) if isinstance(obj, dict) else _MISSING


def text(x):
    if x is _MISSING or x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    return str(x)


def parse(obj: dict) -> dict:
    h = get(obj, "hash")
    tx_id = text(h) if not empty(h) else text(get(obj, "transaction_id"))

    t = get(obj, "timestamp")
    if empty(t):
        ts, time_ok = None, True
    elif isinstance(t, (int, float)) and not isinstance(t, bool):
        ts, time_ok = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
                       + dt.timedelta(microseconds=int(Decimal(str(t)) * 1000))), True
    else:
        ts, time_ok = None, False

    from_address = text(get(obj, "ownerAddress"))
    ta = get(obj, "toAddress")
    cd = get(obj, "contractData")
    cd_bad = cd is not _MISSING and not isinstance(cd, dict)
    if not empty(ta):
        to_address, address_ok = text(ta), True
    elif cd is _MISSING:
        to_address, address_ok = text(ta), True
    elif cd_bad:
        to_address, address_ok = None, False
    else:
        cto = get(cd, "to_address")
        to_address = text(cto) if not empty(cto) else text(get(cd, "receiver_address"))
        address_ok = True

    ti = get(obj, "tokenInfo")
    info = ti if not empty(ti) else {}
    abbr, name = get(info, "tokenAbbr"), get(info, "tokenName")
    token = text(abbr) if not empty(abbr) else text(name) if not empty(name) else text(get(obj, "toAddressTag"))
    dec = get(info, "tokenDecimal")
    if dec is _MISSING:
        decimals = 6
    elif isinstance(dec, bool):
        decimals = int(dec)
    elif isinstance(dec, (int, float)):
        decimals = int(dec)
    elif isinstance(dec, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", dec):
        decimals = int(dec)
    else:
        decimals = None

    tri = get(obj, "trigger_info")
    trig = tri if not empty(tri) else {}
    par = get(trig, "parameter")
    param = par if not empty(par) else {}
    cd_failure = False
    if get(param, "_value") is not _MISSING:
        units = get(param, "_value")
    else:
        amt = get(obj, "amount")
        if not empty(amt):
            units = amt
        elif cd is _MISSING:
            units = None
        elif cd_bad:
            units, cd_failure = None, True
        else:
            units = get(cd, "amount")
    amount, overflow = None, False
    if decimals is not None and not cd_failure:
        u = None
        if isinstance(units, str) and re.fullmatch(
                r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", units):
            u = Decimal(units.strip())
        elif isinstance(units, (int, float)) and not isinstance(units, bool):
            u = Decimal(str(units))
        if u is None:
            amount = Decimal(0)
        else:
            try:
                scaled = (u.scaleb(-decimals)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                scaled = None
            if scaled is None or abs(scaled) >= MAX_AMOUNT:
                overflow = True
            else:
                amount = scaled

    decimals_ok = decimals is not None
    if not time_ok:
        reason = "bad_timestamp"
    elif not address_ok:
        reason = "null_contract_data"
    elif not decimals_ok:
        reason = "bad_decimals"
    elif cd_failure:
        reason = "null_contract_data"
    elif tx_id is None:
        reason = "missing_id"
    elif ts is None:
        reason = "missing_time"
    elif from_address is None:
        reason = "missing_sender"
    elif overflow:
        reason = "amount_overflow"
    else:
        reason = None
    return {
        "transaction_id": tx_id, "timestamp": ts, "time_ok": time_ok,
        "from_address": from_address, "to_address": to_address, "address_ok": address_ok,
        "token": token, "decimals": decimals, "decimals_ok": decimals_ok,
        "amount": amount, "overflow": overflow, "reject_reason": reason,
    }
