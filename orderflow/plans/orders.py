"""Reports over the daily order snapshot (``orders_raw``).

Every function takes a session and the folder holding the feeds and returns a lazy
DataFrame; nothing is collected. The SQL constants below state, for DuckDB over the same
Parquet files (registered as views under their feed names), what several reports return.
The test suite runs both and compares them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.text import WHITESPACE
from orderflow.operators import privacy, quality, revenue
from orderflow.operators.cleaning import clean_orders
from orderflow.plans.privacy import refresh_token_table, token_table
from orderflow.plans.tables import run_namespace
from orderflow.sources.tables import read_feed


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "orders_raw")


def cleaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned order layer built from the snapshot."""
    return clean_orders(raw_orders(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Order count, units and revenue per order day, country and category."""
    return revenue.daily_revenue(cleaned_orders(spark, folder))


def revenue_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_per_order(cleaned_orders(spark, folder))


def customer_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.customer_daily_spend(cleaned_orders(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.top_customers_by_revenue(cleaned_orders(spark, folder), k=100)


def status_breakdown_daily(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.status_breakdown_daily(cleaned_orders(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_rollup(cleaned_orders(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.customer_cohort_retention(cleaned_orders(spark, folder))


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.daily_revenue_anomalies(daily_revenue(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.approx_order_value_quantiles(cleaned_orders(spark, folder))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(raw_orders(spark, folder))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.layer_row_counts(raw_orders(spark, folder))


def country_normalization_map(spark: SparkSession, folder: str) -> DataFrame:
    return quality.country_normalization_map(raw_orders(spark, folder))


def detect_order_schema(spark: SparkSession, folder: str) -> DataFrame:
    return quality.detect_order_schema(raw_orders(spark, folder))


def schema_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.schema_violations(raw_orders(spark, folder))


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_order_lines(raw_orders(spark, folder))


def conflicting_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_order_ids(cleaned_orders(spark, folder))


def hash_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with a keyed email hash; the key comes from ``orderflow.email.secret``."""
    secret = spark.conf.get("orderflow.email.secret", "test-secret")
    return privacy.hash_customer_emails(cleaned_orders(spark, folder), secret)


def tokenize_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """The stored token table after a refresh from the cleaned snapshot, kept in its own
    namespace apart from the order tables."""
    namespace, _ = run_namespace(spark, "tokens")
    return refresh_token_table(cleaned_orders(spark, folder), token_table(namespace))


def encrypt_customer_emails(spark: SparkSession, folder: str) -> DataFrame:
    """AES-GCM email ciphers. The 256-bit key is read as hex from ``orderflow.email.key``;
    without it an ephemeral random key is used, so the ciphers are only good for that run."""
    key_hex = spark.conf.get("orderflow.email.key", None)
    key = bytes.fromhex(key_hex) if key_hex else os.urandom(32)
    return privacy.encrypt_customer_emails(cleaned_orders(spark, folder), key)


# --- Reference SQL (DuckDB) -------------------------------------------------------------

_WS = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)


def _trim(col: str) -> str:
    return f"trim({col}, {_WS})"


def _int(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _double(col: str) -> str:
    t = _trim(col)
    return (
        f"CASE WHEN lower({t}) IN ('nan','+nan','-nan') THEN 'NaN'::DOUBLE "
        f"WHEN lower({t}) IN ('inf','+inf','infinity','+infinity') THEN 'Infinity'::DOUBLE "
        f"WHEN lower({t}) IN ('-inf','-infinity') THEN '-Infinity'::DOUBLE "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _date(col: str) -> str:
    t = _trim(col)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


CLEANED_ORDERS_SQL = f"""
SELECT
  {_int('order_id')} AS order_id,
  {_date('order_date')} AS order_date,
  upper({_trim('country')}) AS country,
  lower({_trim('category')}) AS category,
  COALESCE({_int('quantity')}, 0) AS quantity,
  COALESCE({_double('price')}, 0.0) AS price,
  lower({_trim('status')}) AS status,
  lower({_trim('email')}) AS email
FROM orders_raw
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
"""

_ELIGIBLE = "status IS NOT NULL AND status NOT IN ('cancelled', 'canceled', 'refunded')"

DAILY_REVENUE_SQL = f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL})
SELECT order_date, country, category,
       COUNT(DISTINCT order_id) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       round(SUM(quantity * price), 2) AS revenue
FROM cleaned
WHERE {_ELIGIBLE}
GROUP BY order_date, country, category
"""

REVENUE_PER_ORDER_SQL = f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL})
SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT category) AS categories,
       CAST(SUM(quantity) AS BIGINT) AS units, round(SUM(quantity * price), 2) AS amount,
       MIN(order_date) AS first_date, MAX(order_date) AS last_date
FROM cleaned
WHERE {_ELIGIBLE} AND order_id IS NOT NULL
GROUP BY order_id
"""

CUSTOMER_DAILY_SPEND_SQL = f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL})
SELECT email, order_date, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS units, round(SUM(quantity * price), 2) AS amount
FROM cleaned
WHERE {_ELIGIBLE} AND email IS NOT NULL
GROUP BY email, order_date
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL}),
per_email AS (
  SELECT email, SUM(quantity * price) AS amount, COUNT(DISTINCT order_id) AS orders
  FROM cleaned WHERE {_ELIGIBLE} AND email IS NOT NULL GROUP BY email
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, email ASC) AS INTEGER) AS rank,
       email, round(amount, 2) AS amount, orders
FROM per_email WHERE NOT isnan(amount)
ORDER BY amount DESC, email ASC
LIMIT 100
"""

STATUS_BREAKDOWN_DAILY_SQL = f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL})
SELECT order_date, status, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders
FROM cleaned GROUP BY order_date, status
"""

REVENUE_ROLLUP_SQL = f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL}),
eligible AS (SELECT *, date_trunc('month', order_date)::DATE AS month FROM cleaned WHERE {_ELIGIBLE})
SELECT CASE GROUPING(month, country, category) WHEN 0 THEN 'category' WHEN 1 THEN 'country'
            WHEN 3 THEN 'month' ELSE 'total' END AS level,
       month, country, category,
       COUNT(DISTINCT order_id) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       round(SUM(quantity * price), 2) AS revenue
FROM eligible
GROUP BY ROLLUP (month, country, category)
"""

DATA_QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT *, order_id IS NOT NULL AND order_date IS NOT NULL AS kept,
         lower({_trim('status')}) AS cstatus
  FROM orders_raw
)
SELECT COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
  COUNT(*) FILTER (WHERE order_id IS NOT NULL AND ({_int('order_id')}) IS NULL) AS bad_order_id,
  COUNT(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
  COUNT(*) FILTER (WHERE order_date IS NOT NULL AND ({_date('order_date')}) IS NULL) AS bad_order_date,
  COUNT(*) FILTER (WHERE NOT kept) AS dropped_by_key_filter,
  COUNT(*) FILTER (WHERE kept AND ({_int('quantity')}) IS NULL) AS filled_quantity,
  COUNT(*) FILTER (WHERE kept AND ({_double('price')}) IS NULL) AS filled_price,
  COUNT(*) FILTER (WHERE kept AND (cstatus IS NULL OR cstatus IN ('cancelled','canceled','refunded'))) AS excluded_status,
  COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM orders_raw)) AS repeated_rows
FROM r
"""

COUNTRY_NORMALIZATION_MAP_SQL = f"""
SELECT country AS raw_country, upper({_trim('country')}) AS country, COUNT(*) AS rows
FROM orders_raw GROUP BY country
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, order_date, country, category, quantity, price, status, email,
       COUNT(*) AS copies
FROM orders_raw
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

CONFLICTING_ORDER_IDS_SQL = f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL})
SELECT order_id, COUNT(DISTINCT order_date) AS dates, COUNT(DISTINCT country) AS countries,
       COUNT(DISTINCT email) AS emails, COUNT(DISTINCT status) AS statuses
FROM cleaned WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING COUNT(DISTINCT order_date) > 1 OR COUNT(DISTINCT country) > 1
    OR COUNT(DISTINCT email) > 1 OR COUNT(DISTINCT status) > 1
"""

SCHEMA_VIOLATIONS_SQL = f"""
WITH v AS (
  SELECT 'order_id' AS "column", NULL::VARCHAR AS value, 'missing' AS violation FROM orders_raw WHERE order_id IS NULL
  UNION ALL
  SELECT 'order_id', order_id, 'not_integer' FROM orders_raw WHERE order_id IS NOT NULL AND ({_int('order_id')}) IS NULL
  UNION ALL
  SELECT 'order_date', NULL, 'missing' FROM orders_raw WHERE order_date IS NULL
  UNION ALL
  SELECT 'order_date', order_date, 'not_date' FROM orders_raw WHERE order_date IS NOT NULL AND ({_date('order_date')}) IS NULL
  UNION ALL
  SELECT 'quantity', quantity, 'not_integer' FROM orders_raw WHERE quantity IS NOT NULL AND ({_int('quantity')}) IS NULL
  UNION ALL
  SELECT 'price', price, 'not_number' FROM orders_raw WHERE price IS NOT NULL AND ({_double('price')}) IS NULL
)
SELECT "column", value, violation, COUNT(*) AS rows FROM v GROUP BY ALL
"""

LAYER_ROW_COUNTS_SQL = f"""
WITH cleaned AS ({CLEANED_ORDERS_SQL}),
eligible AS (SELECT * FROM cleaned WHERE {_ELIGIBLE}),
rev AS ({DAILY_REVENUE_SQL})
SELECT 'raw' AS layer, (SELECT COUNT(*) FROM orders_raw) AS rows, NULL::BIGINT AS units
UNION ALL SELECT 'cleaned', COUNT(*), CAST(SUM(quantity) AS BIGINT) FROM cleaned
UNION ALL SELECT 'eligible', COUNT(*), CAST(SUM(quantity) AS BIGINT) FROM eligible
UNION ALL SELECT 'revenue', COUNT(*), CAST(SUM(units_sold) AS BIGINT) FROM rev
"""


def _detect_column(col: str) -> str:
    t = _trim(col)
    present = f"{t} IS NOT NULL AND {t} <> ''"
    is_int = f"regexp_full_match({t}, '[+-]?[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL"
    is_num = (
        f"regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE))"
    )
    is_date = f"regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL"
    return f"""
  SELECT '{col}' AS "column",
         COUNT(*) FILTER (WHERE {present}) AS non_null,
         COUNT(*) FILTER (WHERE {present} AND {is_int}) AS integer_values,
         COUNT(*) FILTER (WHERE {present} AND {is_num}) AS number_values,
         COUNT(*) FILTER (WHERE {present} AND {is_date}) AS date_values
  FROM orders_raw"""


DETECT_ORDER_SCHEMA_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        _detect_column(c)
        for c in ("order_id", "order_date", "country", "category", "quantity", "price", "status", "email")
    )
    + """)
SELECT "column",
       CASE WHEN non_null = 0 THEN 'STRING' WHEN integer_values = non_null THEN 'BIGINT'
            WHEN number_values = non_null THEN 'DOUBLE' WHEN date_values = non_null THEN 'DATE'
            ELSE 'STRING' END AS detected_type,
       non_null, integer_values, number_values, date_values
FROM c
"""
)
