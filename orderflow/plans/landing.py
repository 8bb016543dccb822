"""Reports over landed order CSV files (``landed_files``), the CSV ingest stream and the
batch jobs that combine the snapshot with newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import landing
from orderflow.operators.cleaning import ORDER_COLUMNS
from orderflow.plans import daily
from orderflow.plans.tables import read_table, run_namespace
from orderflow.sources.tables import read_feed, stored, stream_feed
from orderflow.streaming import csv_arrivals

RAW_DESTINATION = landing.DEFAULT_RAW_TABLE


def files(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "landed_files")


def select_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.select_csv_files(files(spark, folder))


def read_csv_by_header(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_csv_by_header(files(spark, folder))


def conform_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    return landing.conform(landing.read_csv_by_header(files(spark, folder)))


def _verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return parsed_files(files(spark, folder))[1]


def parsed_files(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records of all selected files and the files' verdicts; files are parsed once for both."""
    split = landing.split_files(landed)
    conformed = stored(landing.conform(landing.records(split)))
    return conformed, landing.file_verdicts(split.drop("lines"), conformed)


def rejected_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.rejected_csv_files(_verdicts(spark, folder))


def file_audit(spark: SparkSession, folder: str) -> DataFrame:
    audit = landing.file_audit(files(spark, folder), _verdicts(spark, folder), RAW_DESTINATION)
    return audit.select("path", "file_name", "outcome", "rows", "header_columns", "destination")


def csv_arrival_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    audit = landing.file_audit(files(spark, folder), _verdicts(spark, folder), RAW_DESTINATION)
    return landing.csv_arrival_daily_volume(audit)


def csv_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return landing.csv_schema_drift(landing.split_files(files(spark, folder)))


def skip_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.redelivered_files(files(spark, folder))


def loaded_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows the CSV ingest loads from the landed files (batch form)."""
    return landing.loaded_rows(*parsed_files(files(spark, folder))).select(*ORDER_COLUMNS)


def ingest_csv_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The raw arrival table after streaming every landed file in."""
    namespace, run = run_namespace(spark, "arrivals")
    tables = csv_arrivals.arrival_tables(namespace)
    query = csv_arrivals.start_csv_ingest(
        stream_feed(spark, folder, "landed_files"),
        tables,
        checkpoint=f"{run}/checkpoint",
        destination=RAW_DESTINATION,
        available_now=True,
    )
    query.awaitTermination()
    return read_table(spark, tables.raw).select(*ORDER_COLUMNS)


def stage_orders_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table after loading the snapshot (every value kept as text)."""
    namespace, _ = run_namespace(spark, "stage")
    tables = daily.daily_tables(namespace)
    daily.stage_orders(read_feed(spark, folder, "orders_raw"), tables)
    return read_table(spark, tables.raw)


def daily_elt(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job (stage, clean, aggregate) and return the stored revenue table."""
    namespace, _ = run_namespace(spark, "elt")
    tables = daily.daily_tables(namespace)
    return daily.run_daily_elt(read_feed(spark, folder, "orders_raw"), tables)


def upsert_cleaned_orders_from_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table built from the snapshot, after merging the landed files' rows
    day by day."""
    namespace, _ = run_namespace(spark, "upsert")
    tables = daily.daily_tables(namespace)
    daily.build_cleaned_from(read_feed(spark, folder, "orders_raw"), tables)
    daily.upsert_cleaned(loaded_arrivals(spark, folder), tables)
    return read_table(spark, tables.cleaned).select(*ORDER_COLUMNS)


def incremental_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue after adding the landed files' rows and refreshing only their days."""
    namespace, _ = run_namespace(spark, "incremental")
    tables = daily.daily_tables(namespace)
    daily.build_cleaned_from(read_feed(spark, folder, "orders_raw"), tables)
    daily.build_revenue(spark, tables)
    daily.add_and_refresh(loaded_arrivals(spark, folder), tables)
    return read_table(spark, tables.revenue).select(*daily.REVENUE_COLUMNS)
