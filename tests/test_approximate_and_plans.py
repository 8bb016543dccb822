"""Approximate reports checked against exact answers, and physical-plan properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from orderflow.operators.cleaning import is_eligible
from orderflow.plans import events, orders, transactions


def test_approx_distinct_customers_within_five_percent(spark, sf_small):
    parsed = events.parse_order_events(spark, sf_small).filter(F.col("event_date").isNotNull())
    exact = {
        (r.event_date, r.country_code): (r.events, r.customers)
        for r in parsed.groupBy("event_date", "country_code")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers"))
        .collect()
    }
    est = {(r.event_date, r.country_code): (r.events, r.customers) for r in events.approx_distinct_customers_daily(spark, sf_small).collect()}
    assert set(est) == set(exact)
    for k, (n, c) in exact.items():
        assert est[k][0] == n
        assert abs(est[k][1] - c) <= 0.05 * c


def test_heavy_hitters_within_tolerance(spark, sf_small):
    dedup = events.dedupe_order_events(spark, sf_small)
    created = dedup.filter((F.lower(F.trim("event_type")) == "order_created") & F.col("item_id").isNotNull())
    n = created.count()
    exact = {r.item_id: r.c for r in created.groupBy("item_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = events.heavy_hitter_items(spark, sf_small).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r.orders - exact[r.item_id]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    reported = {r.item_id for r in top}
    assert all(item in reported for item, c in exact.items() if c > twentieth + 0.002 * n)


def test_value_quantiles_rank_error(spark, sf_small):
    cleaned = orders.cleaned_orders(spark, sf_small).filter(is_eligible() & ~F.isnan("price"))
    values = {}
    for r in cleaned.select("category", (F.col("quantity") * F.col("price")).alias("v")).collect():
        values.setdefault(r.category, []).append(r.v)
    for r in orders.approx_order_value_quantiles(spark, sf_small).collect():
        vs = sorted(values[r.category])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_lag_percentiles_are_nearest_rank(spark, sf_small):
    from orderflow.functions.timing import seconds_between

    stored = (
        transactions.classified(spark, sf_small)
        .filter(F.col("reason").isNull() & ~F.col("event_time_defaulted"))
        .select("id", "event_date", seconds_between("publish_time", "event_time").alias("lag"))
        .dropDuplicates(["id"])
        .collect()
    )
    by_day = {}
    for r in stored:
        by_day.setdefault(r.event_date, []).append(r.lag)
    got = {r.event_date: r for r in transactions.ingestion_lag_percentiles(spark, sf_small).collect()}
    assert set(got) == set(by_day)
    for day, lags in by_day.items():
        lags.sort()
        n = len(lags)
        assert got[day].n == n
        assert got[day].p50 == lags[math.ceil(0.5 * n) - 1]
        assert got[day].p95 == lags[math.ceil(0.95 * n) - 1]
        assert got[day].max_lag == lags[-1]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [orders.daily_revenue, orders.customer_daily_spend, transactions.transaction_rejects, events.customer_sessions],
)
def test_no_python_in_plans(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_daily_revenue_scan_is_pruned_and_filtered(spark, sf_small):
    # The plan holds white-space characters, line ends among them, so it is searched as a whole.
    text = orders.daily_revenue(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    filters, columns = text.split("PushedFilters: [")[1].split("ReadSchema: struct<")
    assert "IsNotNull(order_id)" in filters and "IsNotNull(order_date)" in filters
    assert "order_id:string" in columns and "email" not in columns.split(">")[0]


def test_nearest_rank_with_one_hot_group(spark):
    import random

    from orderflow.operators.percentiles import nearest_rank_percentiles

    rng = random.Random(3)
    # One group holds most rows; values repeat to exercise ties across blocks.
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [(f"g{i % 7}", rng.random()) for i in range(300)] + [("one", 5.0), ("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in nearest_rank_percentiles(df, "g", "v", {"p50": 0.5, "p95": 0.95}).collect()}
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    assert set(got) == set(by_group)
    for g, vs in by_group.items():
        vs.sort()
        n = len(vs)
        assert (got[g].n, got[g].p50, got[g].p95, got[g].max_v) == (
            n, vs[math.ceil(0.5 * n) - 1], vs[math.ceil(0.95 * n) - 1], vs[-1]
        )
