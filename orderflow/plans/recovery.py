"""Second chances for refused data: good records of rejected CSV files, and quarantined transactions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators import landing
from orderflow.operators import transactions as tx
from orderflow.operators.cleaning import ORDER_COLUMNS
from orderflow.plans.tables import TableSpec, drop_partitions, ensure_table, overwrite_partitions, partitions, read_table
from orderflow.streaming import csv_arrivals
from orderflow.streaming import safe_transactions as safe

RECOVERY = "recovery-"
BAD_RECORD_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in ORDER_COLUMNS]
    + [T.StructField("bad_columns", T.ArrayType(T.StringType())), T.StructField("load_id", T.StringType())]
)
RECOVERY_AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("recovered", T.LongType()),
        T.StructField("quarantined", T.LongType()),
        T.StructField("load_id", T.StringType()),
    ]
)


@dataclass(frozen=True)
class RecoveryTables:
    """The raw order table, the records that stay out of it, and what became of each file."""

    raw: TableSpec
    bad_records: TableSpec
    audit: TableSpec


def recovery_tables(namespace: str = "retail") -> RecoveryTables:
    by_load = ("load_id",)
    return RecoveryTables(
        raw=csv_arrivals.arrival_tables(namespace).raw,
        bad_records=TableSpec(f"{namespace}.orders_raw_bad_records", BAD_RECORD_SCHEMA, by_load),
        audit=TableSpec(f"{namespace}.orders_raw_recoveries", RECOVERY_AUDIT_SCHEMA, by_load),
    )


def recover_files(files: DataFrame, tables: RecoveryTables) -> None:
    """Load the good records of CSV files that the ingest rejects whole, and set their bad ones apart.

    Each file is recovered once. The audit is written last and numbers the runs, so a run that was stopped is
    repeated under its own number and replaces what it had written.
    """
    spark = files.sparkSession
    for spec in (tables.raw, tables.bad_records, tables.audit):
        ensure_table(spark, spec)
    load = f"{RECOVERY}{partitions(spark, tables.audit).count():06d}"
    known = read_table(spark, tables.audit).select("path")
    split = landing.split_files(files.join(known, "path", "left_anti"))
    texts = landing.records(split).withColumn("cells", F.struct(*ORDER_COLUMNS))
    # Addresses stay in the executors' own storage, not in a shared folder.
    typed = landing.conform(texts, keep=("cells",)).persist()
    try:
        rejected = landing.rejected_csv_files(landing.file_verdicts(split.drop("lines"), typed)).select("path").persist()
        found = typed.join(rejected, "path", "left_semi").withColumn("load_id", F.lit(load))
        good = F.size("bad_columns") == 0
        overwrite_partitions(found.filter(good), tables.raw)
        overwrite_partitions(found.filter(~good).select("path", "line", "cells.*", "bad_columns", "load_id"), tables.bad_records)
        counts = found.groupBy("path").agg(F.count_if(good).alias("recovered"), F.count_if(~good).alias("quarantined"))
        audit = rejected.join(counts, "path", "left").fillna(0, ["recovered", "quarantined"])
        overwrite_partitions(audit.withColumn("load_id", F.lit(load)), tables.audit)
        rejected.unpersist()
    finally:
        typed.unpersist()


REPLAY = "-replay-"


def replay_quarantine(
    spark: SparkSession,
    tables: safe.SafeTables,
    now: datetime,
    repairs: dict = tx.REPAIRED_INTEGERS,
    destination_table: str = safe.DEFAULT_DESTINATION,
) -> None:
    """Check quarantined deliveries again and move those that now pass to the safe table, with their receipts.

    The others stay with their payload and their present reason. Rows move load by load: what passes goes to a load named
    after its old one and the number of earlier replays, and only then the old load is rewritten without it. So
    a replay that was stopped writes the same loads again.
    """
    held = read_table(spark, tables.quarantine)
    message = F.struct(F.col("raw_data").alias("data"), F.lit(None).cast("string").alias("messageId"), F.col("publish_time").alias("publishTime"))
    envelopes = held.select("id", F.col("publish_time").alias("time"), F.struct(message.alias("message")).alias("data"), "load_id", "replays")
    checked = tx.classify_transactions(envelopes, now, repairs, keep=("load_id", "replays")).persist()
    try:
        passing = F.col("reason").isNull()
        # Rewriting the quarantine empties the stored frame, so everything else comes first.
        loads = checked.groupBy("load_id").agg(F.count_if(~passing).alias("left")).filter("left = 0").select("load_id").collect()
        moved = checked.withColumn("load_id", F.concat("load_id", F.lit(REPLAY), "replays"))
        overwrite_partitions(moved.filter(passing), tables.safe)
        receipts = moved.filter(passing).select(
            F.col("id").alias("event_id"), F.lit(destination_table).alias("destination_table"), "order_id", F.lit("inserted").alias("status"), "load_id"
        )
        overwrite_partitions(receipts, tables.receipts)
        overwrite_partitions(checked.filter(~passing).withColumn("replays", F.col("replays") + 1), tables.quarantine)
        if loads:
            drop_partitions(spark, tables.quarantine, spark.createDataFrame(loads, "load_id string"))
    finally:
        checked.unpersist()
