"""The cleaned order layer, built from the raw daily snapshot whose cells are all text.

Rules, applied in one narrow (shuffle-free) projection:

* Rows whose **raw** order_id or order_date is NULL are dropped. The filter sees raw
  text, so a blank or unreadable key passes and becomes NULL afterwards.
* order_id: trimmed text of an optional sign and digits as BIGINT, else NULL.
* order_date: a valid date written year-month-day, else NULL.
* country: trimmed and upper-cased; category, status, email: trimmed and lower-cased.
* quantity: trimmed integer text, else 0; price: trimmed decimal, exponent, NaN or
  infinity text as DOUBLE, else 0.0.
* Nothing is deduplicated and nothing is masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.parsing import parse_date, parse_double, parse_int64
from orderflow.functions.text import lower_trimmed, upper_trimmed

ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "country",
    "category",
    "quantity",
    "price",
    "status",
    "email",
]

# Statuses whose orders earn no revenue (compared after cleaning). NULL is excluded too.
EXCLUDED_STATUSES = ["cancelled", "canceled", "refunded"]


def clean_order_id(c: Column | str = "order_id") -> Column:
    return parse_int64(c)


def clean_order_date(c: Column | str = "order_date") -> Column:
    return parse_date(c)


def clean_quantity(c: Column | str = "quantity") -> Column:
    return F.coalesce(parse_int64(c), F.lit(0).cast("bigint"))


def clean_price(c: Column | str = "price") -> Column:
    return F.coalesce(parse_double(c), F.lit(0.0))


def cleaned_columns() -> list[Column]:
    """The eight cleaned columns, computed from the raw text columns of the same names."""
    return [
        clean_order_id().alias("order_id"),
        clean_order_date().alias("order_date"),
        upper_trimmed("country").alias("country"),
        lower_trimmed("category").alias("category"),
        clean_quantity().alias("quantity"),
        clean_price().alias("price"),
        lower_trimmed("status").alias("status"),
        lower_trimmed("email").alias("email"),
    ]


def require_keys(raw: DataFrame) -> DataFrame:
    """Keep rows whose raw order_id and order_date are both present (not NULL)."""
    return raw.filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())


def clean_orders(raw: DataFrame) -> DataFrame:
    """Build the cleaned layer from raw text rows (order_id ... email, all STRING)."""
    return require_keys(raw).select(*cleaned_columns())


def is_eligible(status: Column | str = "status") -> Column:
    """True for statuses that earn revenue: not NULL and not cancelled/canceled/refunded."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNotNull() & ~s.isin(EXCLUDED_STATUSES)


def revenue_eligible(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows that count towards revenue."""
    return cleaned.filter(is_eligible())
