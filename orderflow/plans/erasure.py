"""Erasure requests: remove customers' email addresses from the stored order layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.text import lower_trimmed
from orderflow.plans.daily import DailyTables
from orderflow.plans.tables import TableSpec, append_rows, one_of, overwrite_partitions, read_table, replace_table
from orderflow.sources.tables import stored

ERASURE_SCHEMA = T.StructType(
    [T.StructField("erased_at", T.TimestampType()), T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())]
)


def erasure_log(tables: DailyTables) -> TableSpec:
    """How many rows each run changed in each table; never the addresses."""
    return TableSpec(f"{tables.cleaned.namespace}.email_erasures", ERASURE_SCHEMA)


def erase_emails(spark: SparkSession, tables: DailyTables, emails: list[str]) -> None:
    """Set listed addresses to NULL in the staged and the cleaned orders, whatever their case and padding.

    Only day partitions with a match are rewritten, and the staging table, which has none, only if it holds one. Their
    old files go. All other values stay, revenue among them, and a second run finds nothing to do.
    """
    wanted = spark.createDataFrame([(email,) for email in emails], "email string").select(lower_trimmed("email").alias("wanted"))
    listed = [row.wanted for row in wanted.distinct().collect() if row.wanted is not None]
    match = F.coalesce(lower_trimmed("email").isin(listed), F.lit(False))

    def erased(rows: DataFrame) -> DataFrame:
        return rows.withColumn("email", F.when(~match, F.col("email")))

    changed = []
    raw = read_table(spark, tables.raw)
    count = raw.filter(match).count()
    if count:
        # The table can't be read while it is replaced; the copy is free of the addresses.
        replace_table(stored(erased(raw)), tables.raw)
        changed.append((tables.raw.name, count))
    cleaned = read_table(spark, tables.cleaned)
    days = {row.order_date: row["count"] for row in cleaned.filter(match).groupBy("order_date").count().collect()}
    if days:
        overwrite_partitions(erased(cleaned.filter(one_of("order_date", set(days)))), tables.cleaned)
        changed.append((tables.cleaned.name, sum(days.values())))
    if changed:
        log = spark.createDataFrame(changed, "table_name string, rows long").withColumn("erased_at", F.current_timestamp())
        append_rows(log, erasure_log(tables))
