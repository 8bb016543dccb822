"""The daily batch jobs: stage the snapshot, build the cleaned and revenue layers, and
merge or refresh them from newly landed files.

* ``run_daily_elt`` replaces the staging, cleaned and revenue tables in sequence; an
  exception in one step stops the later ones. A rerun on the same snapshot gives
  identical tables, and days absent from the new snapshot disappear.
* ``upsert_cleaned`` rewrites only the cleaned day partitions that new rows touch.
* ``refresh_revenue`` recomputes revenue only for touched days (dynamic partition
  overwrite) and drops touched days left without revenue.

The cleaned table is partitioned by order_date and clustered by country, category and
status; the revenue table is partitioned by order_date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.cleaning import ORDER_COLUMNS, clean_orders
from orderflow.operators.revenue import daily_revenue
from orderflow.plans.tables import (
    NULL_PARTITION,
    TableSpec,
    append_rows,
    drop_partitions,
    ensure_table,
    one_of,
    overwrite_partitions,
    partitions,
    read_table,
    replace_table,
)

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])
CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("order_date", T.DateType()),
    ]
)
REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("order_date", T.DateType()),
    ]
)
REVENUE_COLUMNS = ["order_date", "country", "category", "order_count", "units_sold", "revenue"]


@dataclass(frozen=True)
class DailyTables:
    raw: TableSpec
    cleaned: TableSpec
    revenue: TableSpec


def daily_tables(namespace: str = "retail") -> DailyTables:
    return DailyTables(
        raw=TableSpec(f"{namespace}.orders_raw", RAW_TEXT_SCHEMA),
        cleaned=TableSpec(
            f"{namespace}.orders_cleaned",
            CLEANED_SCHEMA,
            partition_by=("order_date",),
            cluster_by=("country", "category", "status"),
        ),
        revenue=TableSpec(
            f"{namespace}.daily_revenue", REVENUE_SCHEMA, partition_by=("order_date",)
        ),
    )


def as_text(rows: DataFrame) -> DataFrame:
    """Typed order rows back to the raw text form (every column STRING)."""
    return rows.select(*[F.col(c).cast("string").alias(c) for c in ORDER_COLUMNS])


def stage_orders(snapshot: DataFrame, tables: DailyTables) -> None:
    """Replace the staging table with the snapshot, every value kept as text."""
    ensure_table(snapshot.sparkSession, tables.raw)
    replace_table(as_text(snapshot), tables.raw)


def build_cleaned(spark: SparkSession, tables: DailyTables) -> None:
    """Replace the cleaned table with the cleaned staging table."""
    replace_table(clean_orders(read_table(spark, tables.raw)), tables.cleaned)


def build_cleaned_from(snapshot: DataFrame, tables: DailyTables) -> None:
    """Replace the cleaned table straight from snapshot rows (no staging copy)."""
    replace_table(clean_orders(as_text(snapshot)), tables.cleaned)


def build_revenue(spark: SparkSession, tables: DailyTables) -> None:
    replace_table(daily_revenue(read_table(spark, tables.cleaned)), tables.revenue)


def run_daily_elt(snapshot: DataFrame, tables: DailyTables) -> DataFrame:
    """Stage, clean, aggregate; returns the stored daily revenue table."""
    spark = snapshot.sparkSession
    stage_orders(snapshot, tables)
    build_cleaned(spark, tables)
    build_revenue(spark, tables)
    return read_table(spark, tables.revenue).select(*REVENUE_COLUMNS)


def upsert_cleaned(new_rows: DataFrame, tables: DailyTables) -> None:
    """Merge typed or text order rows into the cleaned table, replacing whole days.

    The rows are cast to text and cleaned by the same rules; every cleaned day partition
    they touch (NULL day included) is rewritten with exactly the new rows, and all other
    partitions are left as they are.
    """
    overwrite_partitions(clean_orders(as_text(new_rows)), tables.cleaned)


def _partition_dates(spark: SparkSession, spec: TableSpec) -> DataFrame:
    value = F.col("order_date")
    return partitions(spark, spec).select(
        F.when(value != NULL_PARTITION, value.cast("date")).alias("order_date"), "order_date"
    ).toDF("day", "order_date")


def days_of(rows: DataFrame) -> set:
    """The distinct order days of some rows: as many as there are day partitions at most."""
    return {row[0] for row in rows.select("order_date").distinct().collect()}


def drop_days(spark: SparkSession, spec: TableSpec, days: set) -> None:
    """Drop the partitions of some order days, where there are any."""
    emptied = _partition_dates(spark, spec).filter(one_of("day", days))
    drop_partitions(spark, spec, emptied.select("order_date"))


def refresh_revenue(
    spark: SparkSession, tables: DailyTables, touched: DataFrame, coming: DataFrame | None = None
) -> None:
    """Recompute revenue for the days in ``touched`` (a frame of order_date values, NULL
    allowed) from the cleaned table, overwrite those day partitions, and drop touched
    days that no longer have revenue.

    Only the touched day partitions of the cleaned table are read. ``coming`` holds cleaned
    rows of these days that the table doesn't have yet."""
    days = days_of(touched)
    affected = read_table(spark, tables.cleaned).filter(one_of("order_date", days))
    if coming is not None:
        affected = affected.unionByName(coming)
    fresh = daily_revenue(affected).persist()
    try:
        overwrite_partitions(fresh, tables.revenue)
        drop_days(spark, tables.revenue, days - days_of(fresh))
    finally:
        fresh.unpersist()


def add_and_refresh(new_rows: DataFrame, tables: DailyTables) -> None:
    """Append new order rows to the cleaned table and refresh revenue for their days.

    Revenue comes first and the rows are appended last, in one write: a run that fails before
    its end has added none, so it can simply run again."""
    spark = new_rows.sparkSession
    cleaned_new = clean_orders(as_text(new_rows)).persist()
    try:
        refresh_revenue(spark, tables, cleaned_new, coming=cleaned_new)
        append_rows(cleaned_new, tables.cleaned)
    finally:
        cleaned_new.unpersist()
