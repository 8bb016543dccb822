"""Restartable order-event streams.

``start_event_landing`` types each micro-batch of bus messages by the fixed event schema
and appends accepted rows to an event table partitioned by event day (late events land in
their own day's partition) and refused messages (message_id, reason) to a side table.
Both writes overwrite only the batch's own ``load_id`` partitions, so a replayed batch
adds nothing.

``start_windowed_event_counts`` counts events per hourly event-time window and event
type as a stateful stream: deduplication by event id (state keeps every id seen; events
without id get a random key, so each copy counts once) followed by a windowed count. No watermark is set, so
late events still count in their own window; the full result is rewritten on each
trigger (complete mode), which stays small because it has one row per hour and type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.text import lower_trimmed
from orderflow.operators import events as ev
from orderflow.plans.tables import TableSpec, ensure_table, overwrite_partitions, replace_table
from orderflow.streaming.common import load_id, with_load_id

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("amount", T.DecimalType(38, 9)),
        T.StructField("currency", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)
EVENT_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("load_id", T.StringType()),
    ]
)
WINDOW_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


@dataclass(frozen=True)
class EventTables:
    events: TableSpec
    rejects: TableSpec


def event_tables(namespace: str = "ecommerce") -> EventTables:
    return EventTables(
        events=TableSpec(
            f"{namespace}.orders_streaming", EVENT_SCHEMA, partition_by=("event_date", "load_id")
        ),
        rejects=TableSpec(
            f"{namespace}.orders_streaming_rejects", EVENT_REJECT_SCHEMA, partition_by=("load_id",)
        ),
    )


def write_event_batch(batch: DataFrame, batch_id: int, tables: EventTables, checkpoint: str) -> None:
    load = load_id(checkpoint, batch_id)
    classified = ev.classify_events(batch).persist()
    try:
        accepted = classified.filter(F.col("reason").isNull())
        overwrite_partitions(with_load_id(accepted, load), tables.events)
        refused = classified.filter(F.col("reason").isNotNull()).select("message_id", "reason")
        overwrite_partitions(with_load_id(refused, load), tables.rejects)
    finally:
        classified.unpersist()


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_event_landing(
    messages: DataFrame,
    tables: EventTables,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start landing a streaming DataFrame of bus messages into the event tables."""
    spark = messages.sparkSession
    ensure_table(spark, tables.events)
    ensure_table(spark, tables.rejects)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_event_batch(batch, batch_id, tables, checkpoint)

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def window_start(ts: str, seconds: int) -> Column:
    """Start of the tumbling ``seconds``-long window (aligned to the epoch, UTC) holding ``ts``."""
    width = F.lit(seconds * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def windowed_counts(messages: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Event counts per event-time window and normalized type, deduplicated by event id.

    Works on a batch or a streaming DataFrame of bus messages.
    """
    accepted = (
        ev.classify_events(messages)
        .filter(F.col("reason").isNull() & F.col("event_timestamp").isNotNull())
        .select("event_id", "event_timestamp", lower_trimmed("event_type").alias("event_type"))
    )
    # Rows without an event id each get a random key, so every copy counts once; the
    # prefix keeps such keys apart from real ids.
    key = F.coalesce(F.col("event_id"), F.concat(F.lit("\u0000"), F.expr("uuid()")))
    return (
        accepted.withColumn("_key", key)
        .dropDuplicates(["_key"])
        .groupBy(window_start("event_timestamp", window_seconds).alias("window_start"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def start_windowed_event_counts(
    messages: DataFrame,
    table: TableSpec,
    checkpoint: str,
    window_seconds: int = 3600,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    ensure_table(messages.sparkSession, table)

    def process(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)

    writer = (
        windowed_counts(messages, window_seconds)
        .writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()
