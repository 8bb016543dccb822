"""Reports over the order-event messages (``order_messages``) and the event streams."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.json import field, parse_json
from orderflow.operators import baskets
from orderflow.operators import events as ev
from orderflow.operators.sessions import customer_sessions as sessions_of
from orderflow.plans.tables import TableSpec, append_new, one_of, overwrite_partitions, read_table, run_namespace
from orderflow.sources.tables import read_feed, stored, stream_feed
from orderflow.streaming import events as event_streams


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, folder, "order_messages")


def parse_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages typed by the event schema, with message id and publish time."""
    return ev.parse_order_events(messages(spark, folder))


def order_event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ev.order_event_rejects(messages(spark, folder))


def encode_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ev.encode_event_messages(parse_order_events(spark, folder))


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events with one row per event id."""
    return ev.dedupe_events(parse_order_events(spark, folder))


def dedupe_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """The table that holds every order event once, after loading the messages into it."""
    namespace, _ = run_namespace(spark, "eventsonce")
    return load_events_once(distinct_events(spark, folder), f"{namespace}.orders_by_event")


def load_events_once(events: DataFrame, table: str) -> DataFrame:
    """Add the events (one row per id) that the table lacks, and return the table's rows.

    Copies of an event have the same event day, so a load reads only the days it brings."""
    spec = TableSpec(table, events.schema, partition_by=("event_date",))
    append_new(events, spec, "event_id")
    return read_table(events.sparkSession, spec)


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return ev.order_lifecycle(distinct_events(spark, folder))


def late_order_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.late_order_events(parse_order_events(spark, folder), 3600.0)


def event_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_rows_per_day(parse_order_events(spark, folder))


def customer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each customer's events, split by more than 30 minutes of inactivity."""
    return sessions_of(distinct_events(spark, folder)).select(
        "customer_id", "session_start", "session_end", "events", "orders"
    )


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ev.store_daily_sales(distinct_events(spark, folder))


def attribute_body_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return ev.attribute_body_mismatches(messages(spark, folder))


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ev.approx_distinct_customers_daily(parse_order_events(spark, folder))


def heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    return ev.heavy_hitter_items(distinct_events(spark, folder), k=20)


def run_event_landing(spark: SparkSession, arrivals: DataFrame) -> event_streams.EventTables:
    """Land a stream of messages in tables of their own until it has caught up."""
    namespace, run = run_namespace(spark, "events")
    tables = event_streams.event_tables(namespace)
    query = event_streams.start_event_landing(arrivals, tables, checkpoint=f"{run}/checkpoint", available_now=True)
    query.awaitTermination()
    return tables


def land_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """The event table after streaming every message in, partitioned by event day."""
    tables = run_event_landing(spark, stream_feed(spark, folder, "order_messages"))
    return read_table(spark, tables.events).select(*ev.LANDED_COLUMNS)


def windowed_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly event counts per type, maintained by the stateful stream."""
    namespace, run = run_namespace(spark, "windows")
    table = TableSpec(f"{namespace}.event_counts_hourly", event_streams.WINDOW_COUNT_SCHEMA)
    query = event_streams.start_windowed_event_counts(
        stream_feed(spark, folder, "order_messages"),
        table,
        checkpoint=f"{run}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return read_table(spark, table)


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every item, the ten others that most of its buyers also ordered."""
    return baskets.items_bought_together(distinct_events(spark, folder))


def order_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ev.order_funnel_daily(distinct_events(spark, folder))


def unshipped_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    return ev.unshipped_backlog_daily(stored(order_lifecycle(spark, folder)))


def backfill_amounts(spark: SparkSession, table: TableSpec, messages: DataFrame) -> None:
    """Fill missing amounts of the landed event table from messages that carry them as ``amount_minor``, in cents.

    Stored rows have no message id, so they meet their messages by all other values; where equal rows have different
    amounts, each takes one of them. Only partitions with a filled amount are rewritten.
    """
    others = [name for name in ev.LANDED_COLUMNS if name != "amount"]
    content = F.sha2(F.to_json(F.struct(*others), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    landed = ev.classify_events(messages, keep=("data",)).filter(F.col("reason").isNull() & F.col("amount").isNull())
    minor = field(parse_json("data"), "amount_minor")
    cents = F.when(F.schema_of_variant(minor) == "BIGINT", F.try_variant_get(minor, "$", "long"))
    amount = (cents.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(ev.AMOUNT_TYPE)
    known = stored(landed.select(content.alias("content"), amount.alias("filled")).groupBy("content", "filled").agg(F.count("*").alias("n")))
    same = known.groupBy("content").agg(F.count("*").alias("amounts"), F.max("filled").alias("filled")).filter("filled is not null")

    rows = read_table(spark, table)
    missing = rows.filter(F.col("amount").isNull()).withColumn("content", content).join(same, "content")
    places = Window.partitionBy("content").orderBy("filled")
    ranges = known.join(same.filter("amounts > 1").select("content"), "content").select(
        "content", F.col("filled").alias("own"), F.sum("n").over(places).alias("to"), (F.sum("n").over(places) - F.col("n")).alias("from")
    )
    number = F.row_number().over(Window.partitionBy("content").orderBy("load_id"))
    unlike = missing.filter("amounts > 1").withColumn("number", number).join(ranges, "content")
    unlike = unlike.filter("number > from and number <= to").withColumn("filled", F.col("own")).select(missing.columns)
    filled = missing.filter("amounts = 1").unionByName(unlike).persist()
    try:
        parts = filled.filter("filled is not null").select("event_date", "load_id").distinct().collect()
        touched: dict[str, set] = {}
        for part in parts:
            touched.setdefault(part.load_id, set()).add(part.event_date)
        inside = reduce(Column.__or__, [(F.col("load_id") == k) & one_of("event_date", v) for k, v in touched.items()], F.lit(False))
        mended = filled.filter(inside).withColumn("amount", F.col("filled")).select(rows.columns)
        rest = rows.withColumn("content", content).join(same.select("content", F.lit(True).alias("met")), "content", "left")
        rest = rest.filter(inside & (F.col("amount").isNotNull() | F.col("met").isNull())).select(rows.columns)
        if parts:
            overwrite_partitions(rest.unionByName(mended), table)
    finally:
        filled.unpersist()


def backfill_v2_event_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The landed event table after its missing amounts were filled from the messages."""
    tables = run_event_landing(spark, stream_feed(spark, folder, "order_messages"))
    backfill_amounts(spark, tables.events, messages(spark, folder))
    return read_table(spark, tables.events).select(*ev.LANDED_COLUMNS)
