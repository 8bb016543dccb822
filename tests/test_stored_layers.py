"""Loads that may run again, refreshes that read few days, writes that spread a hot day, layer laws.

All rows here are made up for the tests.
"""

from __future__ import annotations

import base64
import json
import os
import uuid
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from orderflow.operators import transactions as tx
from orderflow.operators.cleaning import clean_orders
from orderflow.operators.quality import layer_row_counts
from orderflow.operators.revenue import daily_revenue
from orderflow.plans import daily, events, transactions
from orderflow.plans.tables import TableSpec, append_new, ensure_namespace, laid_out, one_of, read_table
from tests.conftest import same_rows

ORDERS = "order_id string, order_date string, country string, category string, quantity string, price string, status string, email string"
NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def order(number, day, status="paid"):
    return (str(number), day, "PT", "lamps", "2", "3.5", status, "ana@shop.example")


@pytest.fixture()
def namespace(spark, scratch):
    name = f"n_{uuid.uuid4().hex[:10]}"
    ensure_namespace(spark, name, os.path.join(scratch, "warehouse"))
    return name


def test_append_new_adds_each_key_once(spark, namespace):
    rows = spark.createDataFrame([("a", date(2026, 3, 1)), ("b", None), (None, None)], "id string, day date")
    spec = TableSpec(f"{namespace}.once", rows.schema, partition_by=("day",))
    append_new(rows, spec, "id")
    append_new(rows, spec, "id")
    assert same_rows(read_table(spark, spec), rows)
    later = spark.createDataFrame([("a", date(2026, 3, 1)), ("c", date(2026, 3, 1))], rows.schema)
    append_new(later, spec, "id")
    assert sorted(r.id or "" for r in read_table(spark, spec).collect()) == ["", "a", "b", "c"]


def test_loads_of_the_feeds_add_nothing_when_run_again(spark, sf_tiny, namespace):
    deliveries = transactions.classified(spark, sf_tiny)
    wanted = deliveries.filter("reason is null").select("id").distinct().count()
    loaded = [transactions.load_deliveries_once(deliveries, f"{namespace}.deliveries").count() for _ in range(2)]
    assert loaded == [wanted, wanted]
    found = events.distinct_events(spark, sf_tiny)
    for _ in range(2):
        stored = events.load_events_once(found, f"{namespace}.events")
    assert stored.columns == found.columns and same_rows(stored, found)


def test_interrupted_addition_runs_again(spark, namespace, monkeypatch):
    start = [order(1, "2026-03-01"), order(2, "2026-03-02"), order(3, "no day")]
    new = [order(4, "2026-03-02"), order(5, "2026-03-04"), order(6, "no day")]
    tables = daily.daily_tables(namespace)
    daily.run_daily_elt(spark.createDataFrame(start, ORDERS), tables)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(daily, "append_rows", stopped)
        with pytest.raises(RuntimeError):
            daily.add_and_refresh(spark.createDataFrame(new, ORDERS), tables)
    daily.add_and_refresh(spark.createDataFrame(new, ORDERS), tables)
    everything = clean_orders(spark.createDataFrame(start + new, ORDERS))
    assert same_rows(read_table(spark, tables.cleaned), everything.select(*tables.cleaned.columns))
    assert same_rows(read_table(spark, tables.revenue), daily_revenue(everything).select(*tables.revenue.columns))

    some = read_table(spark, tables.cleaned).filter(one_of("order_date", {date(2026, 3, 2), None}))
    days = {part.split("order_date=")[1].split("/")[0] for part in some.inputFiles()}
    assert days == {"2026-03-02", daily.NULL_PARTITION}


def test_a_hot_day_is_written_by_many_tasks(spark):
    day = F.when(F.col("id") % 20 == 0, F.lit("2026-03-01")).otherwise(F.lit("2026-03-02")).cast("date")
    rows = spark.range(20000).withColumn("day", day)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        placed = laid_out(rows, TableSpec("t", rows.schema, partition_by=("day",)))
        sizes = placed.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset(setting)
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 8000


def test_a_damaged_revenue_layer_fails_the_count(spark):
    raw = spark.createDataFrame([order(1, "2026-03-01"), order(2, "2026-03-02"), order(3, "2026-03-02", "refunded")], ORDERS)
    found = {r["layer"]: (r["rows"], r["units"]) for r in layer_row_counts(raw).collect()}
    assert found == {"raw": (3, None), "cleaned": (3, 6), "eligible": (2, 4), "revenue": (2, 4)}
    damaged = daily_revenue(clean_orders(raw)).filter("order_date > '2026-03-01'")
    with pytest.raises(Exception, match="laws violated"):
        layer_row_counts(raw, revenue=damaged).collect()


@pytest.mark.parametrize("written", ["33", "33.0"])
def test_whole_numbers_used_as_text_keep_their_fraction(spark, written):
    payload = json.dumps({"order_id": 5, "country": 0, "category": "lamps", "quantity": 1, "price": 2, "status": "paid"})
    payload = payload.replace('"country": 0', f'"country": {written}')
    data = base64.b64encode(payload.encode()).decode()
    schema = "id string, time timestamp, data struct<message:struct<data:string,messageId:string,publishTime:timestamp>,subscription:string>"
    rows = spark.createDataFrame([("d1", NOW, ((data, "m1", NOW), "s"))], schema)
    assert tx.accepted(tx.classify_transactions(rows, NOW)).first().country == written
