"""Order events from the message bus, typed by the fixed 12-column event schema.

Each message body is parsed once into a VARIANT and every field is checked against its
column type. A message is refused with the first reason that applies:

* ``no_data``: the body is NULL or empty;
* ``not_json``: the body is not valid JSON;
* ``not_object``: valid JSON that is not an object;
* ``bad_type``: a present, non-null value does not fit its column (text columns take
  JSON strings; event_timestamp takes ISO-8601 date-time text with 'Z' or a numeric
  offset and at most six fraction digits; amount takes a JSON number or a string holding
  a decimal number).

Absent or null keys give NULL; other keys and the message attributes are ignored; text is
kept exactly as sent. Redelivered copies are kept as separate rows here; ``dedupe_events``
keeps one row per event id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.json import parse_json, extract_fields, is_json_object
from orderflow.functions.parsing import DECIMAL_PATTERN
from orderflow.functions.text import lower_trimmed, strip_whitespace, upper_trimmed
from orderflow.functions.timing import seconds_between
from orderflow.operators.metrics import observe_outcomes

TEXT_FIELDS = [
    "event_id",
    "event_type",
    "order_id",
    "customer_id",
    "item_id",
    "item_category",
    "currency",
    "store_id",
    "country_code",
    "source",
]
EVENT_COLUMNS = [
    "event_id",
    "event_type",
    "event_timestamp",
    "order_id",
    "customer_id",
    "item_id",
    "item_category",
    "amount",
    "currency",
    "store_id",
    "country_code",
    "source",
]
LANDED_COLUMNS = EVENT_COLUMNS + ["event_date"]
PARSED_COLUMNS = ["message_id", "publish_time"] + LANDED_COLUMNS

# ISO-8601 date and time with seconds, up to six fraction digits, 'Z' or a numeric offset.
EVENT_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)
AMOUNT_TYPE = "decimal(38,9)"


def _present(k: str) -> Column:
    kind = F.col(f"_k_{k}")
    return kind.isNotNull() & (kind != "null")


def classify_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its reject reason (NULL when accepted) and typed event columns.

    Output: message_id, publish_time, reason, the 12 event columns, event_date and the columns
    named in ``keep``.
    """
    c = F.col
    data = c("data")
    keys = EVENT_COLUMNS
    parsed = messages.select(
        "message_id",
        "publish_time",
        (data.isNull() | (data == "")).alias("_no_data"),
        data.alias("_data"),
        parse_json(data).alias("_v"),
        *keep,
    )
    d = extract_fields(parsed, "_v", keys)
    ts_text = c("_t_event_timestamp")
    ts = F.when(
        (c("_k_event_timestamp") == "string") & ts_text.rlike(EVENT_TIMESTAMP_PATTERN),
        F.try_to_timestamp(ts_text),
    )
    amount_text = strip_whitespace(c("_t_amount"))
    amount = (
        F.when(c("_k_amount") == "number", F.try_variant_get(c("_f_amount"), "$", AMOUNT_TYPE))
        .when(
            (c("_k_amount") == "string") & amount_text.rlike(DECIMAL_PATTERN),
            amount_text.try_cast(AMOUNT_TYPE),
        )
    )
    bad_text = [_present(k) & (c(f"_k_{k}") != "string") for k in TEXT_FIELDS]
    typed = d.select(
        "message_id",
        "publish_time",
        "_no_data",
        c("_v").isNull().alias("_not_json"),
        is_json_object("_data", "_v").alias("_is_object"),
        F.greatest(*bad_text).alias("_bad_text"),
        (_present("event_timestamp") & ts.isNull()).alias("_bad_ts"),
        (_present("amount") & amount.isNull()).alias("_bad_amount"),
        *[F.when(c(f"_k_{k}") == "string", c(f"_t_{k}")).alias(k) for k in TEXT_FIELDS],
        ts.alias("event_timestamp"),
        amount.alias("amount"),
        *keep,
    )
    reason = (
        F.when(c("_no_data"), F.lit("no_data"))
        .when(c("_not_json"), F.lit("not_json"))
        .when(~c("_is_object"), F.lit("not_object"))
        .when(c("_bad_text") | c("_bad_ts") | c("_bad_amount"), F.lit("bad_type"))
    )
    with_reason = observe_outcomes(typed.withColumn("reason", reason), "events")
    return with_reason.select(
        "message_id",
        "publish_time",
        "reason",
        *EVENT_COLUMNS,
        F.to_date("event_timestamp").alias("event_date"),
        *keep,
    )


def parse_order_events(messages: DataFrame) -> DataFrame:
    """Accepted messages: message_id, publish_time, the 12 event columns and event_date."""
    return classify_events(messages).filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def order_event_rejects(messages: DataFrame) -> DataFrame:
    """Refused messages with their first reason."""
    return (
        classify_events(messages)
        .filter(F.col("reason").isNotNull())
        .select("message_id", "publish_time", "reason")
    )


def encode_event_messages(events: DataFrame) -> DataFrame:
    """Typed events back to bus messages: a JSON body with the 12 keys (NULL as JSON
    null, timestamps as ISO-8601 UTC with microseconds, amount as a JSON number) and
    event_type / source / schema_version attributes (NULL-valued entries left out)."""
    body = F.to_json(
        F.struct(*EVENT_COLUMNS),
        {
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "ignoreNullFields": "false",
        },
    )
    attributes = F.map_filter(
        F.create_map(
            F.lit("event_type"), F.col("event_type"),
            F.lit("source"), F.col("source"),
            F.lit("schema_version"), F.lit("v1"),
        ),
        lambda k, v: v.isNotNull(),
    )
    return events.select("event_id", body.alias("body"), attributes.alias("attributes"))


def dedupe_events(parsed: DataFrame) -> DataFrame:
    """One row per non-NULL event id: the copy published first (ties: smallest message id).

    ``min_by`` over a (publish_time, message_id) key is an ordinary aggregate with partial
    aggregation, so a heavily redelivered event is reduced on the map side.
    """
    others = [c for c in PARSED_COLUMNS if c != "event_id"]
    best = F.min_by(F.struct(*others), F.struct("publish_time", "message_id"))
    return (
        parsed.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(best.alias("_row"))
        .select("event_id", "_row.*")
        .select("event_id", "message_id", "publish_time", *[c for c in LANDED_COLUMNS if c != "event_id"])
    )


def _normalized_type() -> Column:
    return lower_trimmed("event_type")


LIFECYCLE_TYPES = {
    "created_at": "order_created",
    "paid_at": "payment_authorized",
    "shipped_at": "order_shipped",
    "cancelled_at": "order_cancelled",
    "refunded_at": "refund_issued",
}


def order_lifecycle(deduped: DataFrame) -> DataFrame:
    """Per order: first time of each lifecycle step, event count, and step durations."""
    t = _normalized_type()
    agg = (
        deduped.filter(F.col("order_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(
            *[
                F.min(F.when(t == kind, F.col("event_timestamp"))).alias(name)
                for name, kind in LIFECYCLE_TYPES.items()
            ],
            F.count(F.lit(1)).alias("events"),
        )
    )
    return agg.select(
        "order_id",
        *LIFECYCLE_TYPES.keys(),
        "events",
        seconds_between("paid_at", "created_at").alias("seconds_to_pay"),
        (seconds_between("shipped_at", "paid_at") / F.lit(3600.0)).alias("hours_to_ship"),
    )


def late_order_events(parsed: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Events published more than ``threshold_seconds`` after they happened."""
    late = seconds_between("publish_time", "event_timestamp")
    return (
        parsed.filter(F.col("event_timestamp").isNotNull())
        .select("message_id", "event_id", "event_timestamp", "publish_time", late.alias("late_seconds"))
        .filter(F.col("late_seconds") > F.lit(threshold_seconds))
    )


def event_rows_per_day(parsed: DataFrame) -> DataFrame:
    """Rows per event day (NULL included), rows published on a later UTC day, and orders."""
    later = F.to_date("publish_time") > F.col("event_date")
    return parsed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(later, F.lit(1))).alias("late_rows"),
        F.count_distinct("order_id").alias("orders"),
    )


def store_daily_sales(deduped: DataFrame) -> DataFrame:
    """Authorized payments per store, event day and currency (trimmed, upper-cased)."""
    return (
        deduped.filter(_normalized_type() == "payment_authorized")
        .groupBy("store_id", "event_date", upper_trimmed("currency").alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("amount"),
            F.count(F.when(F.col("amount").isNull(), F.lit(1))).alias("missing_amount"),
        )
    )


def attribute_body_mismatches(messages: DataFrame) -> DataFrame:
    """Messages whose routing attributes disagree with the body, or whose schema version
    is not v1 (exact comparison, NULL equal only to NULL)."""
    c = F.col
    parsed = messages.filter(c("attributes").isNotNull()).select(
        "message_id", "attributes", "data", parse_json("data").alias("_v")
    )
    kind = F.when(is_json_object("data", "_v"), F.lit("object")).otherwise(F.lit("other"))
    kinds = observe_outcomes(parsed.withColumn("_kind", kind), "message_kinds", "_kind")
    d = extract_fields(kinds.filter(c("_kind") == "object"), "_v", ["event_type", "source"])
    out = d.select(
        "message_id",
        F.element_at("attributes", F.lit("event_type")).alias("attr_event_type"),
        c("_t_event_type").alias("body_event_type"),
        F.element_at("attributes", F.lit("source")).alias("attr_source"),
        c("_t_source").alias("body_source"),
        F.element_at("attributes", F.lit("schema_version")).alias("schema_version"),
    )
    return out.filter(
        ~c("attr_event_type").eqNullSafe(c("body_event_type"))
        | ~c("attr_source").eqNullSafe(c("body_source"))
        | ~c("schema_version").eqNullSafe(F.lit("v1"))
    )


def approx_distinct_customers_daily(parsed: DataFrame) -> DataFrame:
    """Rows and estimated distinct customers per event day and country (sketches exact for small groups,
    merged with partial aggregation)."""
    return (
        parsed.filter(F.col("event_date").isNotNull())
        .groupBy("event_date", "country_code")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(14))), F.lit(0)).alias("customers"),
        )
    )


def heavy_hitter_items(deduped: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most ordered items among order_created events.

    Counts are exact: a grouped count with map-side combining costs one shuffle of at
    most (tasks x items) partial counts, and a distributed top-k keeps ``k`` per task.
    """
    counts = (
        deduped.filter((_normalized_type() == "order_created") & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    top = counts.orderBy(F.col("orders").desc(), F.col("item_id").asc()).limit(k)
    ranked = Window.orderBy(F.col("orders").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "item_id", "orders")


def order_funnel_daily(deduped: DataFrame) -> DataFrame:
    """Distinct orders created, paid, shipped, cancelled and refunded per event day.

    Every event day has a row, also one with events of other types alone. Each step counts on the
    day it happened.
    """
    steps = {name.removesuffix("_at"): kind for name, kind in LIFECYCLE_TYPES.items()}
    happened = [F.max(F.coalesce(_normalized_type() == kind, F.lit(False))).alias(name) for name, kind in steps.items()]
    # An order's events of a day come together first, which also spreads a day over many tasks.
    orders = deduped.groupBy("event_date", "order_id").agg(*happened)
    return orders.groupBy("event_date").agg(*(F.count_if(F.col("order_id").isNotNull() & F.col(name)).alias(name) for name in steps))


def unshipped_backlog_daily(lifecycle: DataFrame) -> DataFrame:
    """Paid orders that wait for shipment at the end of each day, and the earliest payment among them.

    An order waits from the day of its payment to the day before the first of its shipment,
    cancellation and refund. Orders are summed up by these two days, and the days are then swept
    once: arrivals and departures add up to the number waiting. The earliest payment among all orders
    that end after a day belongs to a waiting order, or else nobody waits.
    """
    paid = lifecycle.filter(F.col("paid_at").isNotNull())
    end = F.least("shipped_at", "cancelled_at", "refunded_at")
    spans = paid.select(
        F.to_date("paid_at").alias("start"),
        F.to_date(end).alias("end"),
        "paid_at",
        F.to_date(F.greatest("paid_at", "shipped_at", "cancelled_at", "refunded_at")).alias("last"),
    )
    days = spans.agg(F.min("start").alias("a"), F.max("last").alias("b")).filter("a is not null")
    days = days.select(F.explode(F.sequence("a", "b")).alias("day"))
    waits = spans.filter(F.col("end").isNull() | (F.col("end") > F.col("start")))
    arrivals = waits.groupBy(F.col("start").alias("day")).agg(F.count("*").alias("come"))
    # An open end lies behind all days.
    departures = waits.groupBy(F.coalesce("end", F.lit("9999-12-31").cast("date")).alias("day")).agg(
        F.count("*").alias("go"), F.min("paid_at").alias("oldest")
    )
    order = Window.orderBy("day")
    swept = days.join(arrivals, "day", "left").join(departures, "day", "full").select(
        "day",
        F.sum(F.coalesce("come", F.lit(0)) - F.coalesce("go", F.lit(0))).over(order).alias("waiting_orders"),
        F.min("oldest").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("oldest"),
    )
    waiting = F.when(F.col("waiting_orders") > 0, F.col("oldest")).alias("oldest_paid_at")
    return swept.join(days, "day", "left_semi").select("day", "waiting_orders", waiting)
