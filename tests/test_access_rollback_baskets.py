"""Access requests, files taken back and items bought together."""

from __future__ import annotations

import base64
import gzip
import json
import random
from collections import Counter
from datetime import datetime, timezone

import pytest

from orderflow.operators.baskets import items_bought_together
from orderflow.plans import access, daily
from orderflow.plans.tables import read_table, run_namespace
from tests.conftest import normalized

FILE = "path string, modification_time timestamp, length long, content binary"
ENVELOPE = "id string, time timestamp, data struct<message: struct<data: string, messageId: string, publishTime: timestamp>>"
THEN = datetime(2026, 3, 1, tzinfo=timezone.utc)
HEADER = "order_id,order_date,country,category,quantity,price,status,email\n"


def rows_of(frame):
    return Counter(normalized([tuple(row) for row in frame.collect()]))


@pytest.mark.parametrize("wide", [0, 6, 100])
def test_common_buyers_equal_brute_force(spark, wide):
    r = random.Random(5)
    # Made-up baskets: one customer buys everything, some buy much, most buy little; equal orders repeat.
    bought = [("all", f"i{n:02}") for n in range(40)]
    bought += [(f"c{c}", f"i{int(40 * r.random() ** 2):02}") for c in range(40) for _ in range(r.choice([1, 3, 12]))]
    rows = [(" Order_Created ", c, i) for c, i in bought + bought[:50]]
    rows += [("order_created", None, "i01"), ("order_created", "c1", None), ("order_paid", "c1", "other")]
    found = items_bought_together(spark.createDataFrame(rows, "event_type string, customer_id string, item_id string"), k=5, wide=wide)
    buyers = {}
    for customer, item in bought:
        buyers.setdefault(item, set()).add(customer)
    expected = []
    for item, own in buyers.items():
        common = sorted((-len(own & theirs), other) for other, theirs in buyers.items() if other != item and own & theirs)
        expected += [(item, rank, other, -n, -n / len(own)) for rank, (n, other) in enumerate(common[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_every_record_of_a_customer_is_exported(spark):
    # All records are made up for this test.
    mine = "7,2026-03-01, de ,Toys,1,1.50,paid, Ann@Shop.example \n"
    orders = spark.createDataFrame([("1", None, "DE", None, None, None, None, "ANN@shop.example"), ("2", *[None] * 6, "xann@shop.example")], ", ".join(f"{c} string" for c in daily.ORDER_COLUMNS))
    contents = {
        "/in/a.csv": (HEADER + "x,bad,,,,,,bob@shop.example\n" + mine).encode(),
        "/in/b.CSV.GZ": gzip.compress((HEADER + mine).encode()),
        "/in/c.txt": b"email,more\nann@shop.example,1\n",
        "/in/damaged.gz": b"\x1f\x8b no",
        "/in/latin.csv": HEADER.encode() + b"1,,,,,,\xe9,ann@shop.example\n",
        "/in/notes.md": b"ann@shop.example wrote",
    }
    files = spark.createDataFrame([(path, THEN, len(c), c) for path, c in contents.items()], FILE)
    payloads = {
        "m1": '{"order_id": 1.50, "event_time": "2026-03-01T00:00:00Z", "price": 1e3, "country": " de", "email": "ann@shop.example "}',
        "m2": '{"email": "bob@shop.example"}',
        "m3": '["ann@shop.example"]',
        "m4": "ann@shop.example",
    }
    deliveries = [(k, THEN, ((base64.b64encode(text.encode()).decode(), k, THEN),)) for k, text in payloads.items()]
    tables = access.export_tables(run_namespace(spark, "test")[0])
    for _ in range(2):
        access.export_customer(orders, files, spark.createDataFrame(deliveries, ENVELOPE), ["ann@shop.EXAMPLE\t"], tables)
    cells = ("7", "2026-03-01", " de ", "Toys", "1", "1.50", "paid", " Ann@Shop.example ")
    assert sorted(map(tuple, read_table(spark, tables.records).collect()), key=str) == sorted([
        ("orders_raw", None, None, "1", None, "DE", None, None, None, None, "ANN@shop.example"),
        ("landed_files", "/in/a.csv", 2, *cells),
        ("landed_files", "/in/b.CSV.GZ", 1, *cells),
        ("landed_files", "/in/c.txt", 1, *[None] * 7, "ann@shop.example"),
        ("txn_envelopes", "m1", None, "1.50", "2026-03-01T00:00:00Z", " de", None, None, "1e3", None, "ann@shop.example "),
    ], key=str)
    assert {(r.source_id, r.reason) for r in read_table(spark, tables.unsearched).collect()} == {
        ("/in/damaged.gz", "not_text"), ("/in/latin.csv", "not_text"), ("/in/notes.md", "no_order_columns"),
        ("m3", "not_object"), ("m4", "undecodable"),
    }


def layers(spark, arrivals, tables):
    raw = read_table(spark, arrivals.raw).drop("load_id")
    return [rows_of(frame) for frame in (raw, read_table(spark, tables.cleaned), read_table(spark, tables.revenue))]
