"""Order-snapshot reports compared with their DuckDB reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from orderflow.plans import orders
from tests.conftest import assert_same_rows, duckdb_rows

CASES = [
    (orders.cleaned_orders, orders.CLEANED_ORDERS_SQL),
    (orders.daily_revenue, orders.DAILY_REVENUE_SQL),
    (orders.revenue_per_order, orders.REVENUE_PER_ORDER_SQL),
    (orders.customer_daily_spend, orders.CUSTOMER_DAILY_SPEND_SQL),
    (orders.top_customers_by_revenue, orders.TOP_CUSTOMERS_BY_REVENUE_SQL),
    (orders.status_breakdown_daily, orders.STATUS_BREAKDOWN_DAILY_SQL),
    (orders.revenue_rollup, orders.REVENUE_ROLLUP_SQL),
    (orders.data_quality_report, orders.DATA_QUALITY_REPORT_SQL),
    (orders.country_normalization_map, orders.COUNTRY_NORMALIZATION_MAP_SQL),
    (orders.duplicate_order_lines, orders.DUPLICATE_ORDER_LINES_SQL),
    (orders.conflicting_order_ids, orders.CONFLICTING_ORDER_IDS_SQL),
    (orders.schema_violations, orders.SCHEMA_VIOLATIONS_SQL),
    (orders.layer_row_counts, orders.LAYER_ROW_COUNTS_SQL),
    (orders.detect_order_schema, orders.DETECT_ORDER_SCHEMA_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), duckdb_rows(folder, sql))


def test_anomalies_match_brute_force(spark, sf_small):
    import math
    from datetime import timedelta

    daily = orders.daily_revenue(spark, sf_small).collect()
    per = {}
    for r in daily:
        if r.country is not None and r.order_date is not None:
            per[(r.country, r.order_date)] = per.get((r.country, r.order_date), 0.0) + r.revenue
    got = {(r.country, r.order_date): r for r in orders.daily_revenue_anomalies(spark, sf_small).collect()}
    assert set(got) == set(per)
    for (country, day), revenue in per.items():
        prior = [per.get((country, day - timedelta(days=i)), 0.0) for i in range(1, 29)]
        mean = sum(prior) / 28
        sd = math.sqrt(sum((x - mean) ** 2 for x in prior) / 28)
        r = got[(country, day)]
        if math.isnan(mean) or math.isnan(revenue):
            assert r.anomalous is False
            continue
        assert math.isclose(r.mean, mean, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(r.sd, sd, rel_tol=1e-6, abs_tol=1e-6)
        if sd > 1e-9:
            z = (revenue - mean) / sd
            assert math.isclose(r.z, z, rel_tol=1e-6, abs_tol=1e-6)
            assert r.anomalous == (abs(z) >= 3)
