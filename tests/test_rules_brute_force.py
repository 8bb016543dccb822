"""The message rules restated in plain Python and compared, row by row, with the Spark
expressions over whole sample tables."""

from __future__ import annotations

import base64
import binascii
import json
import math
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from orderflow.operators import events as ev
from orderflow.operators import transactions as tx

WS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
B64_RE = re.compile(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
TS_RE = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?"
)
EVENT_TS_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})")
REQUIRED = ["order_id", "country", "category", "quantity", "price", "status"]
FITS = range(-(2**63), 2**63)


def strict_json(text):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=no_constants)


def to_int(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if v in FITS else None
    if isinstance(v, float):
        i = int(v) if math.isfinite(v) else None
        return i if i is not None and i in FITS else None
    if isinstance(v, str):
        t = v.strip(WS)
        if INT_RE.fullmatch(t):
            i = int(t)
            return i if i in FITS else None
    return None


def to_number(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        f = float(v)
        return f if math.isfinite(f) else None
    if isinstance(v, str):
        t = v.strip(WS)
        if DEC_RE.fullmatch(t):
            f = float(t)
            return f if math.isfinite(f) else None
    return None


def falsy(v):
    return v is None or v == "" or v is False or (isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0) or v == [] or v == {}


def expected_transaction(data):
    """(reason, missing fields) for one envelope's message data text (None when absent)."""
    if data is None or data == "":
        return "no_data", []
    if not B64_RE.fullmatch(data):
        return "undecodable", []
    try:
        text = base64.b64decode(data, validate=True).decode("utf-8")
        payload = strict_json(text)
    except (binascii.Error, UnicodeDecodeError, ValueError):
        return "undecodable", []
    if not isinstance(payload, dict):
        return "not_object", []
    missing = [k for k in REQUIRED if payload.get(k) is None or payload.get(k) == ""]
    if missing:
        return "missing_fields", missing
    email = payload.get("email")
    email_bad = (email is True) or (isinstance(email, (int, float)) and not isinstance(email, bool) and email != 0)
    price = to_number(payload["price"])
    if to_int(payload["order_id"]) is None or to_int(payload["quantity"]) is None or price is None or email_bad:
        return "bad_value", []
    et = payload.get("event_time")
    if not falsy(et) and not (isinstance(et, str) and TS_RE.fullmatch(et.strip(WS))):
        return "schema_mismatch", []
    if abs(Decimal(repr(price)).quantize(Decimal("1e-9"), ROUND_HALF_UP)) >= Decimal(10) ** 29:
        return "schema_mismatch", []
    return None, []


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_transaction_reasons_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    env = spark.read.parquet(f"{folder}/txn_envelopes.parquet")
    got = {}
    for r in tx.classify_transactions(env, datetime(2027, 1, 1, tzinfo=timezone.utc)).select("id", "reason", "missing_fields").collect():
        got.setdefault(r.id, set()).add((r.reason, tuple(r.missing_fields)))
    want = {}
    for r in env.select("id", "data.message.data").collect():
        reason, missing = expected_transaction(r.data)
        want.setdefault(r.id, set()).add((reason, tuple(missing)))
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:10]


def expected_event(data):
    if data is None or data == "":
        return "no_data", None
    try:
        body = strict_json(data)
    except ValueError:
        return "not_json", None
    if not isinstance(body, dict):
        return "not_object", None
    for k in ev.TEXT_FIELDS:
        if body.get(k) is not None and not isinstance(body[k], str):
            return "bad_type", None
    ts = body.get("event_timestamp")
    if ts is not None and not (isinstance(ts, str) and EVENT_TS_RE.fullmatch(ts)):
        return "bad_type", None
    amount = body.get("amount")
    value = None
    if amount is not None:
        if isinstance(amount, bool):
            return "bad_type", None
        if isinstance(amount, (int, float)):
            value = Decimal(repr(amount)) if isinstance(amount, float) else Decimal(amount)
        elif isinstance(amount, str) and DEC_RE.fullmatch(amount.strip(WS)):
            value = Decimal(amount.strip(WS))
        else:
            return "bad_type", None
        value = value.quantize(Decimal("1e-9"), ROUND_HALF_UP)
        if abs(value) >= Decimal(10) ** 29:
            return "bad_type", None
    return None, value


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_event_reasons_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    msgs = spark.read.parquet(f"{folder}/order_messages.parquet")
    got = {}
    for r in ev.classify_events(msgs).select("message_id", "reason", "amount").collect():
        got.setdefault(r.message_id, set()).add((r.reason, r.amount if r.reason is None else None))
    want = {}
    for r in msgs.select("message_id", "data").collect():
        want.setdefault(r.message_id, set()).add(expected_event(r.data))
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:10]
