"""Reports over the safe-transaction envelopes (``txn_envelopes``) and the stream jobs
that store them.

The batch reports classify envelopes with the same stateless projection the stream uses,
so a report and the stored table agree row for row. Reports that describe what the
stream stores use the ingestion instant ``REPORT_INSTANT`` (2027-01-01T00:00:00Z).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.timing import seconds_between
from orderflow.operators import transactions as tx
from orderflow.operators.percentiles import nearest_rank_percentiles
from orderflow.plans.tables import (
    TableSpec,
    append_new,
    drop_partitions,
    partitions,
    read_table,
    run_namespace,
)
from orderflow.sources.tables import read_feed, stream_feed
from orderflow.streaming import safe_transactions as safe

REPORT_INSTANT = datetime(2027, 1, 1, tzinfo=timezone.utc)
SAFE_COLUMNS = tx.SAFE_COLUMNS


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "txn_envelopes")


def classified(spark: SparkSession, folder: str, now: datetime = REPORT_INSTANT) -> DataFrame:
    return tx.classify_transactions(envelopes(spark, folder), now)


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every refused delivery with its first failing check and missing fields."""
    return tx.rejects(classified(spark, folder))


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The restricted quarantine table after the ingest: refused deliveries with their raw payload."""
    tables = run_safe_ingest(spark, folder, with_quarantine=True)
    return read_table(spark, tables.quarantine).drop("replays", "load_id")


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return tx.decode_envelopes(envelopes(spark, folder))


def transaction_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    return tx.transaction_missing_fields(envelopes(spark, folder))


def coerce_transaction_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return tx.coerce_transaction_numbers(envelopes(spark, folder))


def mask_transaction_emails(spark: SparkSession, folder: str) -> DataFrame:
    return tx.mask_transaction_emails(envelopes(spark, folder))


def payload_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return tx.payload_schema_profile(envelopes(spark, folder))


def message_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """One receipt per stored delivery, naming the safe table."""
    return tx.receipts(classified(spark, folder), safe.DEFAULT_DESTINATION)


def safe_rows_per_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per event day, and how many had their event time defaulted."""
    stored = classified(spark, folder).filter(F.col("reason").isNull())
    return stored.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("event_time_defaulted").cast("long")).alias("defaulted"),
    )


def dedupe_transactions_by_event_id(spark: SparkSession, folder: str) -> DataFrame:
    """The table that holds every accepted delivery once, after loading the envelopes into it."""
    namespace, _ = run_namespace(spark, "safeonce")
    return load_deliveries_once(classified(spark, folder), f"{namespace}.orders_by_delivery")


def load_deliveries_once(deliveries: DataFrame, table: str, day: str = "publish_date") -> DataFrame:
    """Add the accepted deliveries whose id the table lacks, and return the table's rows.

    The table is partitioned by publish day, which all copies of a delivery share, so a load
    reads the days it brings and no others. It may be partitioned by ``event_date`` instead, if all
    loads use one ingestion instant for missing event times. ``dropDuplicates`` has a partial (map-side) step:
    a delivery repeated many times is collapsed before the shuffle.
    """
    rows = (
        deliveries.filter(F.col("reason").isNull())
        .select("id", *SAFE_COLUMNS, F.to_date("publish_time").alias("publish_date"))
        .dropDuplicates(["id"])
    )
    if day != "publish_date":
        rows = rows.drop("publish_date")
    spec = TableSpec(table, rows.schema, partition_by=(day,))
    append_new(rows, spec, "id")
    return read_table(deliveries.sparkSession, spec).drop("publish_date")


def duplicate_transaction_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload texts delivered under two or more envelope ids.

    Grouping is on the SHA-256 of the payload, so the shuffle moves 64-character keys
    instead of whole payloads.
    """
    raw = F.col("data.message.data")
    return (
        envelopes(spark, folder)
        .filter(raw.isNotNull() & (raw != ""))
        .select(F.sha2(F.encode(raw, "UTF-8"), 256).alias("payload_sha256"), "id", "time")
        .groupBy("payload_sha256")
        .agg(
            F.count_distinct("id").alias("ids"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("time").alias("first_publish"),
            F.max("time").alias("last_publish"),
        )
        .filter(F.col("ids") >= 2)
    )


def transaction_reject_rates_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per UTC publish hour and outcome (accepted or the reject reason)."""
    c = classified(spark, folder)
    return (
        c.select(
            F.date_trunc("hour", "publish_time").alias("hour"),
            F.coalesce("reason", F.lit("accepted")).alias("outcome"),
        )
        .groupBy("hour", "outcome")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def ingestion_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: n, nearest-rank p50 and p95, and the maximum publish delay.

    Rows are stored deliveries whose payload gave an event time, one per envelope id.
    Ranks are exact and computed without sorting a whole day in one task (see
    ``nearest_rank_percentiles``).
    """
    stored = (
        classified(spark, folder)
        .filter(F.col("reason").isNull() & ~F.col("event_time_defaulted"))
        .select("id", "event_date", seconds_between("publish_time", "event_time").alias("lag"))
        .dropDuplicates(["id"])
    )
    return nearest_rank_percentiles(stored, "event_date", "lag", {"p50": 0.5, "p95": 0.95}).select(
        "event_date", "n", "p50", "p95", F.col("max_lag")
    )


# --- Stream-backed reports ----------------------------------------------------------------


def run_safe_ingest(
    spark: SparkSession,
    folder: str,
    now: datetime = REPORT_INSTANT,
    with_quarantine: bool = False,
    files_at_a_time: int | None = None,
) -> safe.SafeTables:
    """Run the ingestion stream over the envelope feed until it has caught up."""
    namespace, run = run_namespace(spark, "safe")
    tables = safe.safe_tables(namespace, with_quarantine=with_quarantine)
    query = safe.start_safe_ingest(
        stream_feed(spark, folder, "txn_envelopes", files_at_a_time),
        tables,
        checkpoint=f"{run}/checkpoint",
        now=now,
        available_now=True,
    )
    query.awaitTermination()
    return tables


def ingest_safe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The safe table after streaming every envelope in (ingestion instant REPORT_INSTANT)."""
    tables = run_safe_ingest(spark, folder)
    return read_table(spark, tables.safe).select(*SAFE_COLUMNS)


def stream_daily_revenue_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per event day, country and category, maintained by the revenue stream."""
    namespace, run = run_namespace(spark, "saferev")
    tables = safe.safe_revenue_tables(namespace)
    query = safe.start_safe_revenue(
        stream_feed(spark, folder, "txn_envelopes"),
        tables,
        checkpoint=f"{run}/checkpoint",
        now=REPORT_INSTANT,
        available_now=True,
    )
    query.awaitTermination()
    return read_table(spark, tables.revenue).select(
        "event_date", "country", "category", "order_count", "units_sold", "revenue"
    )


def approx_distinct_orders_safe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and estimated distinct orders per event day, from the stateful stream."""
    namespace, run = run_namespace(spark, "safedistinct")
    table = safe.distinct_orders_spec(namespace)
    query = safe.start_safe_distinct_orders(
        stream_feed(spark, folder, "txn_envelopes"),
        table,
        checkpoint=f"{run}/checkpoint",
        now=REPORT_INSTANT,
        available_now=True,
    )
    query.awaitTermination()
    return read_table(spark, table).select("event_date", "rows", "orders")


def expire_safe_partitions(
    spark: SparkSession,
    tables: safe.SafeTables,
    as_of: date,
    retention_days: int,
) -> list[str]:
    """Drop safe-table day partitions older than ``as_of - retention_days``.

    The expired days are read from the catalog's partition list (one name per day, not
    rows) and dropped with ALTER TABLE, which deletes their data for managed tables.
    Returns the dropped days.
    """
    cutoff = (as_of - timedelta(days=retention_days)).isoformat()
    expired = partitions(spark, tables.safe).filter(F.col("event_date") < cutoff)
    dropped = drop_partitions(spark, tables.safe, expired)
    return sorted({part["event_date"] for part in dropped})


def expire_old_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the safe table, drop partitions older than 180 days before 2027-01-01, and
    report the remaining rows per event day."""
    tables = run_safe_ingest(spark, folder)
    expire_safe_partitions(spark, tables, date(2027, 1, 1), 180)
    return (
        read_table(spark, tables.safe)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
