"""Daily batch jobs: reruns are identical, stale days disappear, merges touch only their days."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from orderflow.operators.cleaning import clean_orders
from orderflow.operators.revenue import daily_revenue
from orderflow.plans import daily
from orderflow.plans.tables import ensure_namespace, partitions, read_table
from tests.conftest import normalized, same_rows

SCHEMA = "order_id string, order_date string, country string, category string, quantity string, price string, status string, email string"


def tables_for(spark, scratch):
    ns = f"d_{uuid.uuid4().hex[:10]}"
    ensure_namespace(spark, ns, os.path.join(scratch, "warehouse"))
    return daily.daily_tables(ns)


def same(a, b):
    return same_rows(a, b)


def test_daily_elt_rerun_and_stale_days(spark, sf_tiny, scratch):
    raw = spark.read.parquet(f"{sf_tiny}/orders_raw.parquet")
    tables = tables_for(spark, scratch)
    first = daily.run_daily_elt(raw, tables)
    assert same(first, daily_revenue(clean_orders(raw)).select(*daily.REVENUE_COLUMNS))
    first_rows = normalized([tuple(r) for r in first.collect()])
    again = daily.run_daily_elt(raw, tables)
    assert normalized([tuple(r) for r in again.collect()]) == first_rows
    assert same(read_table(spark, tables.raw), raw)

    smaller = raw.filter(F.col("order_date") < "2026-06")
    after = daily.run_daily_elt(smaller, tables)
    assert same(after, daily_revenue(clean_orders(smaller)).select(*daily.REVENUE_COLUMNS))
    stored_days = {r.order_date for r in partitions(spark, tables.cleaned).collect()}
    assert not any(d >= "2026-06" for d in stored_days if d and d[0].isdigit())
    files = [f for f in read_table(spark, tables.cleaned).inputFiles()]
    assert files and all("order_date=" in f for f in files)


def test_upsert_replaces_only_touched_days(spark, scratch):
    start = [
        ("1", "2026-01-01", "FR", "a", "1", "1", "paid", "x@y"),
        ("2", "2026-01-02", "FR", "a", "1", "1", "paid", "x@y"),
        ("3", "2026-01-02", "FR", "a", "1", "1", "paid", "x@y"),
    ]
    new = [("9", "2026-01-02", "DE", "b", "2", "3", "paid", "z@y"), ("10", "2026-01-03", "DE", "b", "2", "3", "paid", "z@y")]
    tables = tables_for(spark, scratch)
    daily.stage_orders(spark.createDataFrame(start, SCHEMA), tables)
    daily.build_cleaned(spark, tables)
    for _ in range(2):
        daily.upsert_cleaned(spark.createDataFrame(new, SCHEMA), tables)
        ids = sorted(r.order_id for r in read_table(spark, tables.cleaned).collect())
        assert ids == [1, 9, 10]


def test_incremental_revenue_equals_full_recompute(spark, sf_tiny, scratch):
    raw = spark.read.parquet(f"{sf_tiny}/orders_raw.parquet")
    base, extra = raw.filter(F.col("email").isNull() | (F.col("email") < "m")), raw.filter(F.col("email") >= "m")
    tables = tables_for(spark, scratch)
    daily.run_daily_elt(base, tables)
    daily.add_and_refresh(extra, tables)
    got = read_table(spark, tables.revenue).select(*daily.REVENUE_COLUMNS)
    want = daily_revenue(clean_orders(base.unionByName(extra))).select(*daily.REVENUE_COLUMNS)
    assert same(got, want)


def test_refresh_drops_days_left_without_revenue(spark, scratch):
    rows = [("1", "2026-01-01", "FR", "a", "1", "1", "paid", "x@y"), ("2", "2026-01-02", "FR", "a", "1", "1", "paid", "x@y")]
    tables = tables_for(spark, scratch)
    daily.run_daily_elt(spark.createDataFrame(rows, SCHEMA), tables)
    # The cleaned day 2026-01-02 is rewritten with only a refunded order.
    daily.upsert_cleaned(spark.createDataFrame([("3", "2026-01-02", "FR", "a", "1", "1", "refunded", "x@y")], SCHEMA), tables)
    daily.refresh_revenue(spark, tables, spark.createDataFrame([("2026-01-02",)], "order_date string").select(F.col("order_date").cast("date")))
    days = sorted(str(r.order_date) for r in read_table(spark, tables.revenue).collect())
    assert days == ["2026-01-01"]
