"""Data-quality checks over the raw order snapshot.

Each check is a single scan: per-row flags are computed in a narrow projection and then
reduced with partial (map-side) aggregation, so hot values such as NULL or one dominant
email are pre-combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.parsing import (
    INTEGER_PATTERN,
    ISO_DATE_PATTERN,
    parse_date,
    parse_double,
    parse_int64,
)
from orderflow.functions.text import lower_trimmed, strip_whitespace, upper_trimmed
from orderflow.operators.cleaning import (
    ORDER_COLUMNS,
    clean_orders,
    is_eligible,
    revenue_eligible,
)
from orderflow.operators.revenue import daily_revenue


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def data_quality_report(raw: DataFrame) -> DataFrame:
    """One-row summary of missing and unreadable keys and measures, excluded statuses
    and repeated rows.

    Identical rows are first grouped (NULL equals NULL), which both counts repeated rows
    and lets every flag be computed once per distinct row, weighted by its copies.
    """
    oid, odate = F.col("order_id"), F.col("order_date")
    kept = oid.isNotNull() & odate.isNotNull()
    grouped = raw.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, copies).otherwise(F.lit(0))).cast("bigint")

    status = lower_trimmed("status")
    return grouped.agg(
        F.sum(copies).cast("bigint").alias("rows"),
        weighted(oid.isNull()).alias("null_order_id"),
        weighted(oid.isNotNull() & parse_int64(oid).isNull()).alias("bad_order_id"),
        weighted(odate.isNull()).alias("null_order_date"),
        weighted(odate.isNotNull() & parse_date(odate).isNull()).alias("bad_order_date"),
        weighted(~kept).alias("dropped_by_key_filter"),
        weighted(kept & parse_int64("quantity").isNull()).alias("filled_quantity"),
        weighted(kept & parse_double("price").isNull()).alias("filled_price"),
        weighted(kept & ~is_eligible(status)).alias("excluded_status"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def layer_row_counts(
    raw: DataFrame, cleaned: DataFrame | None = None, revenue: DataFrame | None = None
) -> DataFrame:
    """Row and unit counts of the raw, cleaned, eligible and daily-revenue layers.

    Each layer is counted as it is; layers that aren't given are built from the one before.
    The laws raw >= cleaned >= eligible and eligible units == revenue units are checked inside
    the query with ``raise_error``, so a violation fails the job that reads the result.
    """
    cleaned = clean_orders(raw) if cleaned is None else cleaned
    revenue = daily_revenue(cleaned) if revenue is None else revenue

    def counted(layer: str, rows: DataFrame, units: Column) -> DataFrame:
        totals = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(units).cast("bigint").alias("units"))
        return totals.select(F.lit(layer).alias("layer"), "rows", "units")

    layers = (
        counted("raw", raw, F.lit(None).cast("bigint"))
        .union(counted("cleaned", cleaned, F.col("quantity")))
        .union(counted("eligible", revenue_eligible(cleaned), F.col("quantity")))
        .union(counted("revenue", revenue, F.col("units_sold")))
        .agg(F.collect_list(F.struct("layer", "rows", "units")).alias("layers"))
    )

    def of(layer: str, value: str) -> Column:
        return F.filter("layers", lambda x: x["layer"] == layer)[0][value]

    laws = (
        (of("raw", "rows") >= of("cleaned", "rows"))
        & (of("cleaned", "rows") >= of("eligible", "rows"))
        & of("eligible", "units").eqNullSafe(of("revenue", "units"))
    )
    checked = F.when(laws, F.col("layers")).otherwise(F.raise_error(F.lit("layer row-count laws violated")))
    return layers.select(F.inline(checked))


def country_normalization_map(raw: DataFrame) -> DataFrame:
    """Each distinct raw country text (exact, NULL included), its cleaned code and row count."""
    return (
        raw.groupBy(F.col("country").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_country", upper_trimmed("raw_country").alias("country"), "rows")
    )


def detect_order_schema(raw: DataFrame) -> DataFrame:
    """Which type each raw column's values support, over every row (no sampling).

    Values are trimmed; NULL and empty values are ignored. A column is BIGINT when every
    counted value is an integer, else DOUBLE when every one is a finite number, else DATE
    when every one is a valid YYYY-MM-DD date, else STRING. One aggregation computes all
    32 counters in a single scan.
    """
    aggs = []
    for name in ORDER_COLUMNS:
        t = strip_whitespace(name)
        present = t.isNotNull() & (t != "")
        is_int = t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull()
        num = parse_double(t, trim=False, allow_special=False)
        is_num = num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
        is_date = t.rlike(ISO_DATE_PATTERN) & F.try_to_date(t, "yyyy-M-d").isNotNull()
        aggs += [
            _count_if(present).alias(f"{name}__n"),
            _count_if(present & is_int).alias(f"{name}__i"),
            _count_if(present & is_num).alias(f"{name}__f"),
            _count_if(present & is_date).alias(f"{name}__d"),
        ]
    counts = raw.agg(*aggs)
    rows = []
    for name in ORDER_COLUMNS:
        n, i, f, d = (F.col(f"{name}__{s}") for s in "nifd")
        detected = (
            F.when(n == 0, F.lit("STRING"))
            .when(i == n, F.lit("BIGINT"))
            .when(f == n, F.lit("DOUBLE"))
            .when(d == n, F.lit("DATE"))
            .otherwise(F.lit("STRING"))
        )
        rows.append(
            F.struct(
                F.lit(name).alias("column"),
                detected.alias("detected_type"),
                n.alias("non_null"),
                i.alias("integer_values"),
                f.alias("number_values"),
                d.alias("date_values"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def schema_violations(raw: DataFrame) -> DataFrame:
    """Every raw value that breaks its column's declared type or requirement, with counts.

    Declared: order_id integer and required, order_date date and required, quantity
    integer, price number, the rest text. Violations are 'missing', 'not_integer',
    'not_date' and 'not_number'; values are the raw, untrimmed text.
    """

    def v(column: str, cond: Column, violation: str, value: Column | None = None) -> Column:
        val = F.col(column) if value is None else value
        return F.when(
            cond,
            F.struct(
                F.lit(column).alias("column"),
                val.cast("string").alias("value"),
                F.lit(violation).alias("violation"),
            ),
        )

    oid, odate, qty, price = (F.col(c) for c in ("order_id", "order_date", "quantity", "price"))
    found = F.array(
        v("order_id", oid.isNull(), "missing", F.lit(None)),
        v("order_id", oid.isNotNull() & parse_int64(oid).isNull(), "not_integer"),
        v("order_date", odate.isNull(), "missing", F.lit(None)),
        v("order_date", odate.isNotNull() & parse_date(odate).isNull(), "not_date"),
        v("quantity", qty.isNotNull() & parse_int64(qty).isNull(), "not_integer"),
        v("price", price.isNotNull() & parse_double(price).isNull(), "not_number"),
    )
    return (
        raw.select(F.explode(F.filter(found, lambda x: x.isNotNull())).alias("_v"))
        .select("_v.*")
        .groupBy("column", "value", "violation")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_order_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring at least twice (exact text, NULL equals NULL), with copies."""
    return (
        raw.groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def conflicting_order_ids(cleaned: DataFrame) -> DataFrame:
    """Order ids whose cleaned lines disagree on day, country, customer email or status.

    Least and greatest values tell which ids disagree; only their lines are counted by
    distinct value, which copies every line four times.
    """
    lines = cleaned.filter(F.col("order_id").isNotNull())
    differs = [F.min(c) != F.max(c) for c in ("order_date", "country", "email", "status")]
    disagreeing = (
        lines.groupBy("order_id")
        .agg((differs[0] | differs[1] | differs[2] | differs[3]).alias("differs"))
        .filter("differs")
    )
    return (
        lines.join(disagreeing, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.count_distinct("order_date").alias("dates"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("email").alias("emails"),
            F.count_distinct("status").alias("statuses"),
        )
    )

