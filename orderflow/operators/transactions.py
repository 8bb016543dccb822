"""Safe transaction stream: decode, validate, normalize and mask pushed envelopes.

Each envelope carries ``data.message.data``: base64 of a UTF-8 JSON object with
order_id, event_time, country, category, quantity, price, status and email. The whole
classification is one stateless projection of built-in expressions (base64 check and
decode, UTF-8 check, ``try_parse_json`` into a VARIANT, typed field reads), so it runs the
same in batch and in a stream, needs no shuffle, and never stops on a bad message: a
failing delivery gets a reject reason instead.

Reject reasons, the first failing check winning:

1. ``no_data``: the message, or its data, is NULL or empty.
2. ``undecodable``: not padded standard base64, not UTF-8, or not JSON.
3. ``not_object``: JSON that is not an object.
4. ``missing_fields``: a required field is absent, JSON null or ``""``.
5. ``bad_value``: order_id or quantity not an integer, price not a finite number, or the
   email a non-zero number or ``true``.
6. ``schema_mismatch``: a truthy event_time that is not an ISO-8601 timestamp, or a price
   the DECIMAL(38,9) column cannot hold.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.json import (
    decode_base64_text,
    extract_fields,
    is_json_object,
    json_kind,
    parse_json,
    with_number_texts,
)
from orderflow.functions.masking import mask_email
from orderflow.functions.timing import instant
from orderflow.operators.metrics import observe_outcomes
from orderflow.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN
from orderflow.functions.text import lower_trimmed, strip_whitespace, upper_trimmed

# Required payload keys, in the order missing ones are reported.
REQUIRED_FIELDS = ["order_id", "country", "category", "quantity", "price", "status"]
# Payload keys the safe table stores (other keys are ignored).
PAYLOAD_FIELDS = [
    "order_id",
    "event_time",
    "country",
    "category",
    "quantity",
    "price",
    "status",
    "email",
]
# An ISO-8601 date and time: 'T' or space, optional seconds and fraction, optional zone.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)

SAFE_COLUMNS = [
    "order_id",
    "event_time",
    "country",
    "category",
    "quantity",
    "price",
    "status",
    "email",
    "ingested_at",
    "event_date",
]


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Unwrap each delivery: id, message_id, outcome (ok/no_data/undecodable), the decoded
    payload text when ok, and the JSON kind of that payload."""
    return _decoded(envelopes).select(
        "id",
        "message_id",
        "outcome",
        F.when(F.col("outcome") == "ok", F.col("_text")).alias("payload"),
        F.when(F.col("outcome") == "ok", json_kind("_v")).alias("kind"),
    )


def _decoded(envelopes: DataFrame) -> DataFrame:
    """Adds message_id, raw_data, the decoded text ``_text``, VARIANT ``_v`` and outcome."""
    raw = F.col("data.message.data")
    no_data = F.col("data.message").isNull() | raw.isNull() | (raw == "")
    step = envelopes.select(
        "*",
        F.col("data.message.messageId").alias("message_id"),
        raw.alias("raw_data"),
        no_data.alias("_no_data"),
        F.when(~no_data, decode_base64_text(raw)).alias("_text"),
    )
    step = step.withColumn("_v", parse_json("_text"))
    outcome = (
        F.when(F.col("_no_data"), F.lit("no_data"))
        .when(F.col("_v").isNull(), F.lit("undecodable"))
        .otherwise(F.lit("ok"))
    )
    return observe_outcomes(step.withColumn("outcome", outcome), "envelopes", "outcome")


def payload_texts(envelopes: DataFrame) -> DataFrame:
    """Each delivery's id and outcome, whether its payload is a JSON object, and the object's fields as text, case and spaces kept."""
    found = with_number_texts(_typed_fields(_decoded(envelopes), PAYLOAD_FIELDS), "_text", PAYLOAD_FIELDS)
    is_object = F.coalesce(is_json_object("_text", "_v"), F.lit(False)).alias("is_object")
    return found.select("id", "outcome", is_object, *(F.col(f"_t_{k}").alias(k) for k in PAYLOAD_FIELDS))


def _typed_fields(d: DataFrame, keys: list[str]) -> DataFrame:
    return extract_fields(d, "_v", keys)


def _missing(k: str) -> Column:
    kind, text = F.col(f"_k_{k}"), F.col(f"_t_{k}")
    return kind.isNull() | (kind == "null") | ((kind == "string") & (text == ""))


def _falsy(k: str) -> Column:
    kind, text = F.col(f"_k_{k}"), F.col(f"_t_{k}")
    return (
        kind.isNull()
        | (kind == "null")
        | ((kind == "string") & (text == ""))
        | ((kind == "number") & (text.try_cast("double") == 0))
        | ((kind == "boolean") & (text == "false"))
        | (kind.isin("array", "object") & text.isin("[]", "{}"))
    )


def _integer(k: str, repair: Callable[[Column], Column] = lambda text: text) -> Column:
    kind, text = F.col(f"_k_{k}"), repair(strip_whitespace(F.col(f"_t_{k}")))
    return (
        F.when(kind.isin("number", "boolean"), F.try_variant_get(F.col(f"_f_{k}"), "$", "long"))
        .when(kind == "string", F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")))
    )


def _number(k: str) -> Column:
    kind, text = F.col(f"_k_{k}"), strip_whitespace(F.col(f"_t_{k}"))
    value = (
        F.when(kind.isin("number", "boolean"), F.try_variant_get(F.col(f"_f_{k}"), "$", "double"))
        .when(kind == "string", F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))
    )
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


# Texts of integers that only a replay reads: order ids with their prefix, quantities with a fraction.
REPAIRED_INTEGERS = {
    "order_id": lambda text: F.regexp_replace(text, r"^O-(?=[0-9]+\z)", ""),
    "quantity": lambda text: F.regexp_replace(text, r"^([0-9]+)\.[0-9]+\z", "$1"),
}


def classify_transactions(
    envelopes: DataFrame,
    now: datetime | Column,
    repairs: dict[str, Callable[[Column], Column]] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Every delivery with its reject reason (NULL when accepted), missing fields, and the
    normalized, masked safe-table values.

    ``now`` is the ingestion instant: a UTC ``datetime`` or a timestamp Column. It stamps
    ``ingested_at`` and replaces a falsy event_time. Output columns: id, publish_time,
    message_id, raw_data, reason, missing_fields, event_time_defaulted, the safe
    columns and those named in ``keep``. ``repairs`` change the text of order_id or quantity
    before it is read as an integer.
    """
    repairs = repairs or {}
    now_col = now if isinstance(now, Column) else instant(now)
    c = F.col
    d = _typed_fields(_decoded(envelopes), PAYLOAD_FIELDS)
    d = with_number_texts(d, "_text", ["country", "category", "status"])
    missing = F.filter(
        F.array(*[F.when(_missing(k), F.lit(k)) for k in REQUIRED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    et_text = strip_whitespace(c("_t_event_time"))
    typed = d.select(
        "id",
        c("time").alias("publish_time"),
        "message_id",
        "raw_data",
        "outcome",
        is_json_object("_text", "_v").alias("_is_object"),
        missing.alias("_missing"),
        *(_integer(k, *([repairs[k]] if k in repairs else [])).alias(k) for k in ("order_id", "quantity")),
        _number("price").alias("_price"),
        (c("_k_email").isin("number", "boolean") & ~_falsy("email")).alias("_email_bad"),
        _falsy("event_time").alias("_et_falsy"),
        F.when(
            (c("_k_event_time") == "string") & et_text.rlike(ISO_TIMESTAMP_PATTERN),
            F.try_to_timestamp(et_text),
        ).alias("_et"),
        upper_trimmed(c("_t_country")).alias("country"),
        lower_trimmed(c("_t_category")).alias("category"),
        lower_trimmed(c("_t_status")).alias("status"),
        F.when(c("_k_email") == "string", mask_email(c("_t_email"))).alias("email"),
        *keep,
    ).withColumn("price", c("_price").try_cast("decimal(38,9)"))
    reason = (
        F.when(c("outcome") == "no_data", F.lit("no_data"))
        .when(c("outcome") == "undecodable", F.lit("undecodable"))
        .when(~c("_is_object"), F.lit("not_object"))
        .when(F.size("_missing") > 0, F.lit("missing_fields"))
        .when(
            c("order_id").isNull() | c("quantity").isNull() | c("_price").isNull() | c("_email_bad"),
            F.lit("bad_value"),
        )
        .when(
            (~c("_et_falsy") & c("_et").isNull()) | c("price").isNull(),
            F.lit("schema_mismatch"),
        )
    )
    event_time = F.when(c("_et_falsy"), now_col).otherwise(c("_et"))
    with_reason = observe_outcomes(typed.withColumn("reason", reason), "transactions")
    return with_reason.select(
        "id",
        "publish_time",
        "message_id",
        "raw_data",
        "reason",
        F.when(c("reason") == "missing_fields", c("_missing"))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing_fields"),
        c("_et_falsy").alias("event_time_defaulted"),
        "order_id",
        event_time.alias("event_time"),
        "country",
        "category",
        "quantity",
        "price",
        "status",
        "email",
        now_col.alias("ingested_at"),
        F.to_date(event_time).alias("event_date"),
        *keep,
    )


def accepted(classified: DataFrame, with_id: bool = False) -> DataFrame:
    """Rows the safe table stores."""
    cols = (["id"] if with_id else []) + SAFE_COLUMNS
    return classified.filter(F.col("reason").isNull()).select(*cols)


def rejects(classified: DataFrame) -> DataFrame:
    """The reject log: id, reason and missing fields, never the payload or the email."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "id", "reason", "missing_fields"
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected deliveries with their raw payload, for a restricted quarantine table."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "id", "reason", "missing_fields", "raw_data", "publish_time"
    )


def receipts(
    classified: DataFrame,
    destination_table: str = "ecom_dataset.orders_streaming_safe",
) -> DataFrame:
    """One receipt per stored row: envelope id, destination table, order id, 'inserted'."""
    return classified.filter(F.col("reason").isNull()).select(
        F.col("id").alias("event_id"),
        F.lit(destination_table).alias("destination_table"),
        "order_id",
        F.lit("inserted").alias("status"),
    )


def transaction_missing_fields(envelopes: DataFrame) -> DataFrame:
    """For each decoded payload that is a JSON object, the required keys it lacks."""
    d = _typed_fields(_decoded(envelopes).filter(is_json_object("_text", "_v")), REQUIRED_FIELDS)
    return d.select(
        "id",
        F.filter(
            F.array(*[F.when(_missing(k), F.lit(k)) for k in REQUIRED_FIELDS]),
            lambda x: x.isNotNull(),
        ).alias("missing_fields"),
    )


def coerce_transaction_numbers(envelopes: DataFrame) -> DataFrame:
    """Strict order_id, quantity and price conversion for complete payload objects."""
    d = _typed_fields(_decoded(envelopes).filter(is_json_object("_text", "_v")), REQUIRED_FIELDS)
    flagged = d.withColumn(
        "_state",
        F.when(F.greatest(*[_missing(k) for k in REQUIRED_FIELDS]), F.lit("missing_fields")),
    )
    complete = observe_outcomes(flagged, "complete_objects", "_state").filter(F.col("_state").isNull())
    out = complete.select(
        "id",
        _integer("order_id").alias("order_id"),
        _integer("quantity").alias("quantity"),
        _number("price").alias("price"),
    )
    return out.withColumn(
        "ok",
        F.col("order_id").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull(),
    )


def mask_transaction_emails(envelopes: DataFrame) -> DataFrame:
    """Masked email of each payload object whose email is a string, null or absent."""
    d = _typed_fields(_decoded(envelopes).filter(is_json_object("_text", "_v")), ["email"])
    kind = F.col("_k_email")
    return d.filter(kind.isNull() | kind.isin("string", "null")).select(
        "id", F.when(kind == "string", mask_email(F.col("_t_email"))).alias("masked_email")
    )


def payload_schema_profile(envelopes: DataFrame) -> DataFrame:
    """Top-level keys and JSON types across payload objects, with delivery counts.

    ``variant_explode`` (a lateral table function) turns each object into one row per
    key; the counts then reduce with partial aggregation.
    """
    spark = envelopes.sparkSession
    objects = _decoded(envelopes).filter(is_json_object("_text", "_v")).select("_v")
    entries = objects.lateralJoin(spark.tvf.variant_explode(F.col("_v").outer()))
    return (
        entries.select("key", json_kind("value").alias("json_type"))
        .groupBy("key", "json_type")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .withColumn("expected", F.col("key").isin(PAYLOAD_FIELDS))
    )
