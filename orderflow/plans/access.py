"""Access requests: every record that the feeds hold under a customer's email address."""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.text import lower_trimmed
from orderflow.operators import landing
from orderflow.operators.cleaning import ORDER_COLUMNS
from orderflow.operators.transactions import payload_texts
from orderflow.plans.daily import as_text
from orderflow.plans.tables import TableSpec, replace_table

EXPORT_COLUMNS = ["source", "source_id", "line", *ORDER_COLUMNS]
EXPORT_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "line" else T.StringType()) for c in EXPORT_COLUMNS])
UNSEARCHED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("source", "source_id", "reason")])


@dataclass(frozen=True)
class ExportTables:
    """The records found, and the files and deliveries that could not be searched."""

    records: TableSpec
    unsearched: TableSpec


def export_tables(namespace: str = "customer_exports") -> ExportTables:
    """Exports hold plain addresses, so they have a namespace of their own."""
    return ExportTables(TableSpec(f"{namespace}.records", EXPORT_SCHEMA), TableSpec(f"{namespace}.unsearched", UNSEARCHED_SCHEMA))


def _unzip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace gzip contents by what they hold; damaged ones become NULL."""
    for batch in batches:
        for row in range(batch.num_rows):
            content = batch.column("content")[row].as_py()
            try:
                content = None if content is None else gzip.decompress(content)
            except (OSError, EOFError, zlib.error):
                content = None
            one = batch.slice(row, 1)
            yield one.set_column(one.schema.get_field_index("content"), "content", pa.array([content], pa.binary()))


def unzipped(files: DataFrame) -> DataFrame:
    """Landed files with the contents of those named '.gz', in any case, unzipped."""
    files = files.select("path", "modification_time", "length", "content")
    zipped = F.lower("path").endswith(".gz")
    return files.filter(~zipped).unionByName(files.filter(zipped).mapInArrow(_unzip, files.schema))


def export_customer(orders: DataFrame, files: DataFrame, envelopes: DataFrame, emails: list[str], tables: ExportTables) -> None:
    """Store every record under one of the addresses, whatever their case and padding, with its place of origin.

    All landed files are searched, skipped and rejected ones too, and all deliveries with a JSON object. Files that
    aren't UTF-8 or name no order column, and other deliveries, are listed by path or id. Another export replaces both tables.
    """
    spark = orders.sparkSession
    wanted = spark.createDataFrame([(email,) for email in emails], "email string").select(lower_trimmed("email").alias("email"))
    match = lower_trimmed("email").isin([row.email for row in wanted.distinct().collect() if row.email is not None])

    contents = unzipped(files)
    readable = F.col("content").isNotNull() & F.is_valid_utf8(F.col("content").cast("string"))
    split = landing.split_files(contents.filter(readable), every=True)
    payloads = payload_texts(envelopes)
    nothing = F.lit(None).cast("string")
    found = [
        as_text(orders).select(F.lit("orders_raw").alias("source"), nothing.alias("source_id"), F.lit(None).cast("long").alias("line"), *ORDER_COLUMNS),
        landing.records(split).select(F.lit("landed_files").alias("source"), F.col("path").alias("source_id"), "line", *ORDER_COLUMNS),
        payloads.filter("is_object").select(
            F.lit("txn_envelopes").alias("source"),
            F.col("id").alias("source_id"),
            F.lit(None).cast("long").alias("line"),
            *(F.col("event_time" if c == "order_date" else c).alias(c) for c in ORDER_COLUMNS),
        ),
    ]
    found = [rows.filter(match) for rows in found]
    replace_table(found[0].unionByName(found[1]).unionByName(found[2]), tables.records)

    foreign = split.filter(~F.arrays_overlap("header", F.array(*map(F.lit, ORDER_COLUMNS))))
    unsearched = [
        contents.filter(~readable).select("path", F.lit("not_text")),
        foreign.select("path", F.lit("no_order_columns")),
        payloads.filter("not is_object").select("id", F.when(F.col("outcome") == "ok", "not_object").otherwise(F.col("outcome"))),
    ]
    lists = [
        rows.toDF("source_id", "reason").withColumn("source", F.lit(source))
        for rows, source in zip(unsearched, ("landed_files", "landed_files", "txn_envelopes"), strict=True)
    ]
    replace_table(lists[0].unionByName(lists[1]).unionByName(lists[2]), tables.unsearched)
