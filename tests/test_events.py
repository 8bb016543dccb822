"""Order-event typing, deduplication, encoding and sessions on rows built here.

Message ids, customers and bodies below are made up for the tests.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from orderflow.operators import events as ev
from orderflow.operators.sessions import customer_sessions
from orderflow.sources.tables import ORDER_MESSAGES_SCHEMA

T0 = datetime(2026, 1, 1, 8, 0, tzinfo=timezone.utc)
BODY = {
    "event_id": "evt-1",
    "event_type": "order_created",
    "event_timestamp": "2026-01-01T08:45:30Z",
    "order_id": "O-1",
    "customer_id": "C-1",
    "item_id": "lamp-20",
    "item_category": "lighting",
    "amount": 23.75,
    "currency": "SEK",
    "store_id": "kiosk-4",
    "country_code": "SE",
    "source": "kiosk",
}


def message(i, body, publish=T0, attributes=None):
    data = body if body is None or isinstance(body, str) else json.dumps(body)
    return (f"m{i}", publish, attributes, data)


def frame(spark, rows):
    return spark.createDataFrame(rows, ORDER_MESSAGES_SCHEMA)


def body(**kw):
    b = dict(BODY)
    for k, v in kw.items():
        if v is ...:
            b.pop(k)
        else:
            b[k] = v
    return b


def test_typing_and_reasons(spark):
    rows = [
        message(0, BODY),
        message(1, None),
        message(2, ""),
        message(3, '{"event_id": "x"'),
        message(4, "[1, 2]"),
        message(5, body(event_timestamp="01/02/2026 10:00")),
        message(6, body(amount="12.5")),
        message(7, body(amount="twelve")),
        message(8, body(amount=..., amount_minor=1250)),
        message(9, body(event_timestamp="2026-01-01T11:05:37+02:00")),
        message(10, body(order_id=17)),
        message(11, body(event_timestamp=None, note="x" * 5000)),
    ]
    c = {r.message_id: r for r in ev.classify_events(frame(spark, rows)).collect()}
    assert c["m0"].reason is None and c["m0"].amount == Decimal("23.7500000000")
    assert c["m0"].event_date.isoformat() == "2026-01-01"
    assert [c[f"m{i}"].reason for i in (1, 2, 3, 4, 5)] == ["no_data", "no_data", "not_json", "not_object", "bad_type"]
    assert c["m6"].reason is None and c["m6"].amount == Decimal("12.500000000")
    assert c["m7"].reason == "bad_type"
    assert c["m8"].reason is None and c["m8"].amount is None
    assert c["m9"].event_timestamp == datetime(2026, 1, 1, 9, 5, 37)
    assert c["m10"].reason == "bad_type"
    assert c["m11"].reason is None and c["m11"].event_date is None


def test_dedupe_keeps_first_publish_then_smallest_message_id(spark):
    rows = [
        message(5, BODY, T0 + timedelta(minutes=5)),
        message(3, BODY, T0 + timedelta(minutes=1)),
        message(2, BODY, T0 + timedelta(minutes=1)),
        message(9, body(event_id=None), T0),
    ]
    out = ev.dedupe_events(ev.parse_order_events(frame(spark, rows))).collect()
    assert len(out) == 1 and out[0].message_id == "m2"


def test_encode_round_trip(spark):
    rows = [message(0, BODY), message(1, body(source=None, amount=None, event_timestamp="2026-01-01T08:10:00.123456Z"))]
    parsed = ev.parse_order_events(frame(spark, rows))
    encoded = ev.encode_event_messages(parsed)
    back = frame(
        spark,
        [(f"r{i}", T0, None, r.body) for i, r in enumerate(encoded.orderBy("event_id").collect())],
    )
    again = ev.parse_order_events(back).select(*ev.EVENT_COLUMNS).collect()
    first = parsed.select(*ev.EVENT_COLUMNS).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, first), key=str)
    attrs = [r.attributes for r in encoded.collect()]
    assert {"event_type": "order_created", "source": "kiosk", "schema_version": "v1"} in attrs
    assert {"event_type": "order_created", "schema_version": "v1"} in attrs


def brute_force_sessions(events: list[tuple[str, datetime, str]], gap: timedelta):
    out = []
    df = pd.DataFrame(events, columns=["customer_id", "ts", "order_id"]).sort_values(["customer_id", "ts"])
    for cust, g in df.groupby("customer_id"):
        start, last, n, orders = None, None, 0, set()
        for ts, oid in zip(g.ts, g.order_id):
            if last is None or ts - last > gap:
                if start is not None:
                    out.append((cust, start, last, n, len(orders)))
                start, n, orders = ts, 0, set()
            n += 1
            if oid is not None:
                orders.add(oid)
            last = ts
        out.append((cust, start, last, n, len(orders)))
    return sorted(out)


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    base = datetime(2026, 3, 1, 23, 0)
    for i in range(600):
        # One hot customer holds about half of the events.
        cust = "C-HOT" if rng.random() < 0.5 else f"C-{rng.randint(1, 15)}"
        step = rng.choice([0, 60, 1799, 1800, 1801, 3600, 86400])
        base = base + timedelta(seconds=step) if rng.random() < 0.8 else base
        rows.append((cust, base + timedelta(seconds=rng.choice([0, 1800, 1801])), f"O-{rng.randint(1, 40)}" if rng.random() < 0.9 else None))
    # Exact 30-minute gap continues a session across midnight.
    rows += [("C-EDGE", datetime(2026, 3, 5, 23, 45), "O-1"), ("C-EDGE", datetime(2026, 3, 6, 0, 15), "O-2"),
             ("C-EDGE", datetime(2026, 3, 6, 0, 45, 1), None)]
    df = spark.createDataFrame(rows, "customer_id string, event_timestamp timestamp_ntz, order_id string").select(
        "customer_id", F.col("event_timestamp").cast("timestamp").alias("event_timestamp"), "order_id"
    )
    got = sorted(
        (r.customer_id, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.events, r.orders)
        for r in customer_sessions(df).collect()
    )
    assert got == brute_force_sessions(rows, timedelta(minutes=30))
    edge = [g for g in got if g[0] == "C-EDGE"]
    assert [(g[3], g[4]) for g in edge] == [(2, 2), (1, 0)]


def test_attribute_mismatches(spark):
    rows = [
        message(0, BODY, attributes={"event_type": "order_created", "source": "kiosk", "schema_version": "v1"}),
        message(1, BODY, attributes={"event_type": "order_created", "source": "kiosk", "schema_version": "v2"}),
        message(2, BODY, attributes={"event_type": "Order_Created", "source": "kiosk", "schema_version": "v1"}),
        message(3, body(source=None), attributes={"event_type": "order_created", "schema_version": "v1"}),
        message(4, BODY, attributes=None),
    ]
    out = {r.message_id for r in ev.attribute_body_mismatches(frame(spark, rows)).collect()}
    assert out == {"m1", "m2"}


def test_windowed_counts_dedupe_rule(spark):
    from orderflow.streaming.events import windowed_counts

    rows = [
        message(0, BODY),
        message(1, BODY),  # redelivered copy of evt-1
        message(2, body(event_id=None)),
        message(3, body(event_id=None)),  # two copies without an id both count
        message(4, body(event_id="evt-2", event_type=" Order_Created ", event_timestamp="2026-01-01T08:59:59.999999Z")),
        message(5, body(event_id="evt-3", event_timestamp="2026-01-01T09:00:00Z")),
    ]
    got = {(str(r.window_start), r.event_type): r.events for r in windowed_counts(frame(spark, rows)).collect()}
    assert got == {("2026-01-01 08:00:00", "order_created"): 4, ("2026-01-01 09:00:00", "order_created"): 1}
