"""Safe-transaction classification on envelopes built here.

All payloads, ids and emails below are made up for the tests.
"""

from __future__ import annotations

import base64
import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from orderflow.operators import transactions as tx
from orderflow.sources.tables import TXN_ENVELOPES_SCHEMA

NOW = datetime(2024, 2, 1, tzinfo=timezone.utc)
SAMPLE = {
    "order_id": 7315,
    "event_time": "2026-03-04T06:30:00Z",
    "country": " pt ",
    "category": "Garden Tools",
    "quantity": 3,
    "price": 12.45,
    "status": "Shipped",
    "email": "maria.lopes@shop.example",
}


def b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode()


def envelope(i, data, message=True):
    msg = {"data": data, "messageId": f"m{i}", "publishTime": NOW} if message else None
    return (f"e{i}", NOW, {"message": msg, "subscription": "s"})


def classify(spark, payloads):
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, tuple):
            rows.append(envelope(i, *p))
        else:
            rows.append(envelope(i, b64(p if isinstance(p, str) else json.dumps(p))))
    df = spark.createDataFrame(rows, TXN_ENVELOPES_SCHEMA)
    return {r.id: r for r in tx.classify_transactions(df, NOW).collect()}


def with_(**kw):
    d = dict(SAMPLE)
    for k, v in kw.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return d


def test_sample_transaction(spark):
    r = classify(spark, [SAMPLE])["e0"]
    assert r.reason is None
    assert (r.order_id, r.country, r.category, r.quantity, r.status) == (7315, "PT", "garden tools", 3, "shipped")
    assert r.price == Decimal("12.450000000")
    assert r.email == "ma***@shop.example"
    assert r.event_time == datetime(2026, 3, 4, 6, 30)
    assert r.ingested_at == datetime(2024, 2, 1, 0, 0)


@pytest.mark.parametrize(
    "payload,reason,missing",
    [
        ((None, True), "no_data", []),
        (("", True), "no_data", []),
        ((None, False), "no_data", []),
        (("e", True), "undecodable", []),
        (("/w==", True), "undecodable", []),
        (("ew==", True), "undecodable", []),
        ("[1]", "not_object", []),
        ("7", "not_object", []),
        ("null", "not_object", []),
        (with_(price=..., country=""), "missing_fields", ["country", "price"]),
        (with_(quantity="2.7"), "bad_value", []),
        (with_(order_id="O-1"), "bad_value", []),
        (with_(order_id=2.5e19), "bad_value", []),
        (with_(email=5), "bad_value", []),
        (with_(event_time="yesterday"), "schema_mismatch", []),
    ],
)
def test_reject_reasons(spark, payload, reason, missing):
    r = classify(spark, [payload])["e0"]
    assert r.reason == reason
    assert list(r.missing_fields) == missing


def test_accepted_edge_values(spark):
    cases = [
        with_(quantity=0, price=0),
        with_(country=" "),
        with_(extra="x"),
        with_(quantity="3"),
        with_(quantity=2.7),
        with_(quantity=True),
        with_(order_id=" 42 "),
        with_(event_time=...),
        with_(event_time=None),
        with_(event_time=""),
        with_(event_time=0),
        with_(event_time="2026-07-10T23:30:00-02:00"),
        with_(email=...),
        with_(email=""),
        with_(email="nobody"),
        with_(email=0),
        with_(country=33),
        with_(price="12.5"),
    ]
    got = classify(spark, cases)
    assert all(got[f"e{i}"].reason is None for i in range(len(cases))), [
        (i, got[f"e{i}"].reason) for i in range(len(cases))
    ]
    assert got["e0"].quantity == 0
    assert got["e1"].country == ""
    assert [got[f"e{i}"].quantity for i in (3, 4, 5)] == [3, 2, 1]
    assert got["e6"].order_id == 42
    assert all(got[f"e{i}"].event_time == got[f"e{i}"].ingested_at for i in (7, 8, 9, 10))
    assert got["e11"].event_date.isoformat() == "2026-07-11"
    assert all(got[f"e{i}"].email is None for i in (12, 13, 14, 15))
    assert got["e16"].country == "33"
    assert got["e17"].price == Decimal("12.500000000")


def test_rejects_never_carry_payload_or_email(spark):
    payloads = [with_(quantity="two"), with_(price=...)]
    df = spark.createDataFrame([envelope(i, b64(json.dumps(p))) for i, p in enumerate(payloads)], TXN_ENVELOPES_SCHEMA)
    rejects = tx.rejects(tx.classify_transactions(df, NOW))
    assert rejects.columns == ["id", "reason", "missing_fields"]
    text = " ".join(str(r) for r in rejects.collect())
    assert "customer.secret" not in text


def test_accepted_plus_rejected_equals_input(spark, sf_small):
    env = spark.read.parquet(f"{sf_small}/txn_envelopes.parquet")
    c = tx.classify_transactions(env, NOW)
    assert tx.accepted(c).count() + tx.rejects(c).count() == env.count()


def test_stored_emails_are_masked(spark, sf_small):
    env = spark.read.parquet(f"{sf_small}/txn_envelopes.parquet")
    stored = tx.accepted(tx.classify_transactions(env, NOW))
    bad = stored.filter("email is not null and email not like '%***@%'")
    assert bad.count() == 0
