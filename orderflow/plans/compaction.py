"""Merge the small files that micro-batches leave in day-partitioned stream tables.

A day's loads are copied into one new load, in as few files as their size asks for. The copy counts,
and the old loads stop counting, in one step: when the merge is written to the table's merge log. A run that is
stopped before leaves the old loads in force, one that is stopped later the new one; the next run removes what
is left over. A micro-batch that is replayed after its load was merged stays out by the same log.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.plans.tables import (
    MERGED,
    TableSpec,
    append_rows,
    drop_partitions,
    ensure_table,
    hidden_partitions,
    merge_log,
    one_of,
    overwrite_partitions,
    partitions,
    read_table,
)
from orderflow.sources.tables import stored

TARGET_BYTES = 128 << 20


def day_files(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Per event day: stored ``rows``, data ``files`` and their ``bytes``."""
    rows = read_table(spark, spec).select("event_date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    files = rows.groupBy("event_date", "path", "size").agg(F.count("*").alias("rows"))
    return files.groupBy("event_date").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))


def remove_merged(spark: SparkSession, spec: TableSpec) -> None:
    """Delete the files of loads that no longer count."""
    hidden = hidden_partitions(spark, spec)
    if hidden:
        drop_partitions(spark, spec, spark.createDataFrame(hidden, "event_date string, load_id string"))


def merge_days(spark: SparkSession, spec: TableSpec, days: DataFrame, load: str) -> None:
    """Copy all rows of some days into a load of their own; ``days`` has ``event_date`` and the number of ``parts``."""
    chosen = {row.event_date for row in days.select("event_date").collect()}
    rows = read_table(spark, spec).filter(one_of("event_date", chosen)).alias("rows")
    rows = rows.join(days.alias("days"), F.col("rows.event_date").eqNullSafe(F.col("days.event_date"))).select("rows.*", "parts")
    part = F.pmod(F.xxhash64(*(name for name in spec.columns if name != "load_id")), F.col("parts"))
    dealt = rows.withColumn("part", part).repartition("event_date", "part").withColumn("load_id", F.lit(load))
    overwrite_partitions(dealt, spec, shuffle=False)


def compact(spark: SparkSession, spec: TableSpec, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of every day that has more than it needs.

    Returns ``event_date``, ``rows``, ``files_before`` and ``files_after`` of all days. The table must be partitioned by
    event_date and load_id, and no stream may write to the days that are merged meanwhile.
    """
    ensure_table(spark, merge_log(spec))
    remove_merged(spark, spec)
    before = stored(day_files(spark, spec))
    needed = F.ceil(F.col("bytes") / target_bytes)
    days = before.filter(F.col("files") > needed).select("event_date", needed.alias("parts"))
    if not days.isEmpty():
        load = f"{MERGED}{uuid.uuid4().hex}"
        old = stored(partitions(spark, spec))
        merge_days(spark, spec, days, load)
        new = partitions(spark, spec).filter(F.col("load_id") == load).select("event_date", F.lit(load).alias("merged_into"))
        append_rows(old.join(new, "event_date").coalesce(1), merge_log(spec))
        remove_merged(spark, spec)
    after = day_files(spark, spec).select(F.col("event_date").alias("day"), F.col("files").alias("files_after"))
    return before.join(after, F.col("event_date").eqNullSafe(F.col("day"))).select(
        "event_date", "rows", F.col("files").alias("files_before"), "files_after"
    )
