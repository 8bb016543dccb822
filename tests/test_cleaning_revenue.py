"""Cleaned layer and daily revenue on hand-written snapshot rows."""

from __future__ import annotations

import math

import pytest

from orderflow.operators.cleaning import clean_orders
from orderflow.operators.quality import layer_row_counts
from orderflow.operators.revenue import daily_revenue, revenue_rollup, top_customers_by_revenue

SCHEMA = "order_id string, order_date string, country string, category string, quantity string, price string, status string, email string"

# Made-up lines of two markets on one day: an order over two categories, a line sent twice, a return,
# an unreadable price, and orders that don't count.
SAMPLE = [
    ("88", "2025-12-30", "CH", "Tea", "10", "1.05", "shipped", None),
    ("88", "2025-12-30", "ch ", "Mugs ", "1", "14", "shipped", None),
    ("91", "2025-12-30", "CH", "tea", "2", "ask", "new", "Ana@Box.example "),
    ("93", "2025-12-30", "CH", "TEA", "-3", "1.05", "returned", "bo@box.example"),
    ("95", "2025-12-30", "JP", "tea", "1", "2.5", " ", "cy@box.example"),
    ("95", "2025-12-30", "JP", "tea", "1", "2.5", " ", "cy@box.example"),
    ("96", "2025-12-30", "JP", "mugs", "4", "9", "canceled", "di@box.example"),
    ("97", "2025-12-30", "JP", "mugs", "4", "9", None, "di@box.example"),
]


def revenue_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = daily_revenue(clean_orders(df)).collect()
    return sorted(
        [(str(r.order_date) if r.order_date else None, r.country, r.category, r.order_count, r.units_sold, r.revenue) for r in out],
        key=str,
    )


def test_sample_snapshot(spark):
    cleaned = clean_orders(spark.createDataFrame(SAMPLE, SCHEMA)).collect()
    assert len(cleaned) == len(SAMPLE) and {r.country for r in cleaned} == {"CH", "JP"}
    assert [(r.category, r.price, r.email) for r in cleaned if r.order_id == 91] == [("tea", 0.0, "ana@box.example")]
    assert revenue_rows(spark, SAMPLE) == [
        ("2025-12-30", "CH", "mugs", 1, 1, 14.0),
        ("2025-12-30", "CH", "tea", 3, 9, 7.35),
        ("2025-12-30", "JP", "tea", 1, 2, 5.0),
    ]


BASE = ("7", "2026-07-01", "FR", "Toys", "2", "5", "paid", "x@y.z")


def changed(**kw):
    cols = ["order_id", "order_date", "country", "category", "quantity", "price", "status", "email"]
    row = dict(zip(cols, BASE))
    row.update(kw)
    return tuple(row[c] for c in cols)


@pytest.mark.parametrize(
    "row,expected",
    [
        (changed(order_id=None), []),
        (changed(order_date=None), []),
        (changed(order_id="abc"), [("2026-07-01", "FR", "toys", 0, 2, 10.0)]),
        (changed(order_date="2026-02-30"), [(None, "FR", "toys", 1, 2, 10.0)]),
        (changed(order_date="2026"), [(None, "FR", "toys", 1, 2, 10.0)]),
        (changed(quantity="two"), [("2026-07-01", "FR", "toys", 1, 0, 0.0)]),
        (changed(quantity="2.7"), [("2026-07-01", "FR", "toys", 1, 0, 0.0)]),
        (changed(quantity="-1"), [("2026-07-01", "FR", "toys", 1, -1, -5.0)]),
        (changed(price="free"), [("2026-07-01", "FR", "toys", 1, 2, 0.0)]),
        (changed(country="\tfr "), [("2026-07-01", "FR", "toys", 1, 2, 10.0)]),
        (changed(country=None), [("2026-07-01", None, "toys", 1, 2, 10.0)]),
        (changed(status=" Canceled "), []),
        (changed(status="REFUNDED"), []),
        (changed(status=None), []),
        (changed(status=" "), [("2026-07-01", "FR", "toys", 1, 2, 10.0)]),
    ],
)
def test_row_edge_cases(spark, row, expected):
    assert revenue_rows(spark, [row]) == expected


def test_repeated_rows_and_rounding(spark):
    assert revenue_rows(spark, [BASE, BASE]) == [("2026-07-01", "FR", "toys", 1, 4, 20.0)]
    tiny = [changed(order_id=str(i), quantity="1", price="0.004") for i in (1, 2, 3)]
    assert revenue_rows(spark, tiny) == [("2026-07-01", "FR", "toys", 3, 3, 0.01)]


def test_nan_price_makes_revenue_nan(spark):
    out = revenue_rows(spark, [changed(price="NaN"), changed(order_id="8")])
    assert len(out) == 1 and math.isnan(out[0][5])


def test_rollup_levels(spark):
    df = clean_orders(spark.createDataFrame(SAMPLE + [changed(country=None)], SCHEMA))
    levels = {r.level: r for r in revenue_rollup(df).collect() if r.level in ("total",)}
    assert levels["total"].units_sold == 10 + 1 + 2 - 3 + 1 + 1 + 2
    kinds = {r.level for r in revenue_rollup(df).collect()}
    assert kinds == {"category", "country", "month", "total"}


def test_top_customers_ranks_without_gaps(spark):
    rows = [changed(order_id=str(i), email=f"c{i % 3}@x") for i in range(9)] + [changed(price="NaN", email="nan@x")]
    top = top_customers_by_revenue(clean_orders(spark.createDataFrame(rows, SCHEMA)), k=2).collect()
    assert [r["rank"] for r in top] == [1, 2]
    assert [r.email for r in top] == ["c0@x", "c1@x"]


def test_layer_laws_hold(spark):
    rows = SAMPLE + [changed(order_id=None), changed(status=None)]
    got = {r.layer: (r.rows, r.units) for r in layer_row_counts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["raw"] == (10, None)
    assert got["cleaned"][0] == 9
    assert got["eligible"][1] == got["revenue"][1]
