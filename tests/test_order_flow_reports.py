"""Backlog, funnel, cohorts and silences against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest

from orderflow.operators import events as ev
from orderflow.plans import events, orders

DAY = timedelta(days=1)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_backlog_equals_a_count_of_each_day(spark, request, which):
    lifecycle = events.order_lifecycle(spark, request.getfixturevalue(which))
    rows = [r for r in lifecycle.collect() if r.paid_at]
    times = [t for r in rows for t in (r.paid_at, r.shipped_at, r.cancelled_at, r.refunded_at) if t]
    day, expected = min(r.paid_at for r in rows).replace(hour=0, minute=0, second=0, microsecond=0), []
    while day <= max(times):
        end = day + DAY
        waiting = [r.paid_at for r in rows if r.paid_at < end and not any(t and t < end for t in (r.shipped_at, r.cancelled_at, r.refunded_at))]
        expected.append((day.date(), len(waiting), min(waiting, default=None)))
        day = end
    assert [tuple(r) for r in ev.unshipped_backlog_daily(lifecycle).orderBy("day").collect()] == expected


def test_nobody_waits_without_payments(spark):
    empty = spark.createDataFrame([], "paid_at timestamp, shipped_at timestamp, cancelled_at timestamp, refunded_at timestamp")
    assert ev.unshipped_backlog_daily(empty).collect() == []


def test_funnel_counts_each_order_once_a_day(spark, odd_dir):
    steps = ["order_created", "payment_authorized", "order_shipped", "order_cancelled", "refund_issued"]
    expected = {}
    for r in events.distinct_events(spark, odd_dir).collect():
        found = expected.setdefault(r.event_date, [set() for _ in steps])
        kind = (r.event_type or "").strip().lower()
        if kind in steps and r.order_id is not None:
            found[steps.index(kind)].add(r.order_id)
    got = {r.event_date: list(r)[1:] for r in events.order_funnel_daily(spark, odd_dir).collect()}
    assert got == {day: list(map(len, found)) for day, found in expected.items()}


def test_cohorts_follow_customers_by_month(spark, sf_small):
    months = defaultdict(set)
    for r in orders.customer_daily_spend(spark, sf_small).collect():
        if r.order_date:
            months[r.email].add(r.order_date.year * 12 + r.order_date.month - 1)
    size, active = defaultdict(int), defaultdict(int)
    for found in months.values():
        size[min(found)] += 1
        for month in found:
            active[min(found), month - min(found)] += 1
    got = {}
    for r in orders.customer_cohort_retention(spark, sf_small).collect():
        cohort = r.cohort_month.year * 12 + r.cohort_month.month - 1
        got[cohort, r.months_since] = r.customers
        assert r.cohort_size == size[cohort] and r.retention == r.customers / r.cohort_size
    assert got == active
