"""Landed CSV files built here: selection, header binding, verdicts and audit.

File names, contents and emails below are made up for the tests.
"""

from __future__ import annotations

import gzip
from datetime import datetime, timedelta

from orderflow.operators import landing
from orderflow.sources.tables import LANDED_FILES_SCHEMA

T0 = datetime(2026, 2, 1, 9, 0)
HEADER = "order_id,order_date,country,category,quantity,price,status,email"


def files_frame(spark, named_contents):
    rows = []
    for i, (name, content) in enumerate(named_contents):
        data = content if isinstance(content, bytes) else content.encode("utf-8")
        rows.append((f"landing/orders/2026/02/01/{name}", T0 + timedelta(minutes=i), len(data), data))
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA)


GOOD = HEADER + "\n1,2026-07-01,fr,Toys,2,5.00,PAID,a@x.io\n2,2026-07-02,NA,\"Home, Garden\",1,3,paid,\n"
REORDERED = "email,price,order_id,quantity,status,category,order_date,country\r\nb@x.io,1e3,3,3.0,shipped, Toys ,2026-07-03,N/A\r\n"
NO_EMAIL = "order_id,order_date,country,category,quantity,price,status\n4,2026-07-04,DE,Books,1,9.99,paid\n\n"
UNKNOWN = HEADER + ",coupon_code\n5,2026-07-05,DE,Books,1,9.99,paid,c@x.io,SPRING\n"
BAD_QTY = HEADER + "\n6,2026-07-06,DE,Books,two,9.99,paid,d@x.io\n"
BAD_DATE = HEADER + "\n7,2026-02-30,DE,Books,1,9.99,paid,d@x.io\n"
HEADER_ONLY = HEADER + "\n"
QUOTED = HEADER + '\n8,2026-07-08,FR,"say ""hi""",1,2,paid,"e@x.io"\n'


def test_selection_and_verdicts(spark):
    named = [
        ("a.csv", GOOD),
        ("B.CSV", REORDERED),
        ("c.csv", NO_EMAIL),
        ("d.csv", UNKNOWN),
        ("e.csv", BAD_QTY),
        ("f.csv", BAD_DATE),
        ("g.csv", HEADER_ONLY),
        ("h.csv", QUOTED),
        ("i.txt", GOOD),
        ("j.csv.gz", gzip.compress(GOOD.encode())),
    ]
    files = files_frame(spark, named)
    selected = {r.file_name: r.selected for r in landing.select_csv_files(files).collect()}
    assert selected == {n: n.lower().endswith(".csv") for n, _ in named}

    split = landing.split_files(files)
    recs = landing.records(split)
    conformed = landing.conform(recs)
    verdicts = {r.path.rsplit("/", 1)[1]: r for r in landing.file_verdicts(split, conformed).collect()}
    assert verdicts["d.csv"].reason == "unknown_column" and list(verdicts["d.csv"].bad_columns) == ["coupon_code"]
    assert verdicts["e.csv"].reason == "bad_value" and list(verdicts["e.csv"].bad_columns) == ["quantity"]
    assert verdicts["f.csv"].reason == "bad_value" and list(verdicts["f.csv"].bad_columns) == ["order_date"]
    assert all(verdicts[n].reason is None for n in ("a.csv", "B.CSV", "c.csv", "g.csv", "h.csv"))

    text = {(r.path.rsplit("/", 1)[1], r.line): r for r in recs.collect()}
    assert text[("a.csv", 2)].country is None  # NA is a missing-value token
    assert text[("a.csv", 2)].category == "Home, Garden"
    assert text[("a.csv", 2)].email is None
    assert text[("B.CSV", 1)].category == " Toys " and text[("B.CSV", 1)].country is None
    assert text[("c.csv", 1)].email is None
    assert text[("h.csv", 1)].category == 'say "hi"'
    assert not any(k[0] == "g.csv" for k in text)

    loaded = landing.loaded_rows(conformed, landing.file_verdicts(split, conformed))
    rows = {r.order_id: r for r in loaded.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 8]
    assert rows[3].price == 1000.0 and rows[3].quantity == 3

    audit = {r.file_name: r for r in landing.file_audit(files, landing.file_verdicts(split, conformed)).collect()}
    assert audit["i.txt"].outcome == "skipped" and audit["i.txt"].header_columns is None
    assert audit["d.csv"].outcome == "rejected" and audit["d.csv"].rows == 0 and audit["d.csv"].header_columns == 9
    assert audit["g.csv"].outcome == "loaded" and audit["g.csv"].rows == 0
    assert audit["a.csv"].rows == 2 and audit["a.csv"].destination == "retail.orders_raw"


def test_redelivered_content(spark):
    files = files_frame(spark, [("a.csv", GOOD), ("b.csv", NO_EMAIL), ("c.csv", GOOD), ("d.txt", GOOD)])
    out = {r.path.rsplit("/", 1)[1]: r for r in landing.redelivered_files(files).collect()}
    assert set(out) == {"a.csv", "b.csv", "c.csv"}
    assert out["a.csv"].duplicate_of is None
    assert out["c.csv"].duplicate_of.endswith("a.csv")
    assert out["a.csv"].content_sha256 == out["c.csv"].content_sha256


def test_schema_drift(spark):
    files = files_frame(spark, [("a.csv", GOOD), ("b.csv", NO_EMAIL), ("c.csv", GOOD)])
    drift = {r.header: r for r in landing.csv_schema_drift(landing.split_files(files)).collect()}
    assert drift[HEADER].files == 2
    assert list(drift["order_id,order_date,country,category,quantity,price,status"].missing) == ["email"]
