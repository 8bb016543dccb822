"""File connectors: CSV snapshot load and landing-folder listing, on files written here.

Order rows and emails in the files below are made up for the tests.
"""

from __future__ import annotations

import os

from orderflow.operators import landing
from orderflow.plans.tables import ensure_namespace, read_table
from orderflow.sources.files import load_order_snapshot, read_landing_folder, stream_landing_folder
from orderflow.streaming import csv_arrivals
from tests.conftest import same_rows

HEADER = "order_id,order_date,country,category,quantity,price,status,email"


def test_snapshot_round_trip(spark, sf_tiny, scratch):
    raw = spark.read.parquet(f"{sf_tiny}/orders_raw.parquet")
    out = os.path.join(scratch, "snapshot")
    (
        raw.coalesce(1)
        .write.option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", None)
        .csv(out)
    )
    back = load_order_snapshot(spark, out)
    nulls_as_empty = raw.na.fill("")
    assert same_rows(back.na.fill(""), nulls_as_empty)


def test_landing_folder_stream(spark, scratch):
    folder = os.path.join(scratch, "landing", "orders", "2026", "02", "01")
    os.makedirs(folder)
    files = {
        "a.csv": HEADER + "\n1,2026-07-01,FR,Toys,2,5.00,PAID,a@x.io\n",
        "b.CSV": "email,order_id,order_date\r\nb@x.io,2,2026-07-02\r\n",
        "c.txt": HEADER + "\n3,2026-07-03,FR,Toys,2,5.00,PAID,c@x.io\n",
        "d.csv": HEADER + "\n4,2026-07-04,FR,Toys,two,5.00,PAID,d@x.io\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)
    root = os.path.join(scratch, "landing")
    listed = read_landing_folder(spark, root)
    assert listed.columns == ["path", "modification_time", "length", "content"]
    assert listed.count() == 4

    ensure_namespace(spark, "landing_test", os.path.join(scratch, "warehouse"))
    tables = csv_arrivals.arrival_tables("landing_test")
    q = csv_arrivals.start_csv_ingest(stream_landing_folder(spark, root), tables, os.path.join(scratch, "ckpt"), available_now=True)
    q.awaitTermination()
    rows = sorted(r.order_id for r in read_table(spark, tables.raw).collect())
    assert rows == [1, 2]
    audit = {r.file_name: r.outcome for r in read_table(spark, tables.audit).collect()}
    assert audit == {"a.csv": "loaded", "b.CSV": "loaded", "c.txt": "skipped", "d.csv": "rejected"}
    assert landing.select_csv_files(listed).filter("selected").count() == 3
