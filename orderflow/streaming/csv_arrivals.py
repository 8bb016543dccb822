"""Restartable ingest of order CSV files as they land.

The stream's rows are landed files (path, modification_time, length, content), as the
``binaryFile`` source lists a landing folder. Each micro-batch:

1. keeps names ending in '.csv' (any case) and skips the others without error;
2. parses every selected file, binding columns by its own header;
3. rejects a whole file when its header names an unknown column or a value does not
   convert, and goes on with the other files;
4. appends the rows of loaded files to the raw order table and one audit row per file
   (skipped, rejected or loaded) to the audit table, both in the same batch.

Both writes overwrite only the batch's own ``load_id`` partition, and the file source
records each file in the checkpoint, so a restart or a replayed batch never loads a file
twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import landing
from orderflow.plans.tables import (
    TableSpec,
    append_rows,
    ensure_table,
    overwrite_partitions,
    read_table,
)
from orderflow.streaming.common import load_id, with_load_id

RAW_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("country", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("load_id", T.StringType()),
    ]
)
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("header_columns", T.LongType()),
        T.StructField("destination", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("load_id", T.StringType()),
    ]
)


HASH_SCHEMA = T.StructType(
    [
        T.StructField("content_sha256", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("load_id", T.StringType()),
    ]
)


@dataclass(frozen=True)
class ArrivalTables:
    """Where the CSV ingest writes. With ``hashes`` the ingest also keeps the SHA-256 of
    every loaded content and skips files whose bytes were delivered before."""

    raw: TableSpec
    audit: TableSpec
    hashes: TableSpec | None = None


def arrival_tables(namespace: str = "retail", skip_known_contents: bool = False) -> ArrivalTables:
    return ArrivalTables(
        raw=TableSpec(f"{namespace}.orders_raw_arrivals", RAW_TYPED_SCHEMA, partition_by=("load_id",)),
        audit=TableSpec(f"{namespace}.orders_raw_audit", AUDIT_SCHEMA, partition_by=("load_id",)),
        hashes=(
            TableSpec(f"{namespace}.orders_raw_contents", HASH_SCHEMA, partition_by=("load_id",))
            if skip_known_contents
            else None
        ),
    )


#: The audit outcome of files that were taken back; they are not loaded again.
WITHDRAWN = "withdrawn"


def write_arrival_batch(
    batch: DataFrame,
    batch_id: int,
    tables: ArrivalTables,
    checkpoint: str,
    destination: str,
) -> None:
    load = load_id(checkpoint, batch_id)
    files = batch.persist()
    duplicates = None
    contents = None
    withdrawn = read_table(files.sparkSession, tables.audit).filter(F.col("outcome") == WITHDRAWN).select("path").distinct().persist()
    try:
        parsed_files = files.join(withdrawn, "path", "left_anti")
        if tables.hashes is not None:
            spark = files.sparkSession
            # Hashes recorded by this same load are ignored, so a replayed batch sees
            # exactly what its first attempt saw.
            known = read_table(spark, tables.hashes).filter(F.col("load_id") != load)
            contents = landing.redelivered_files(parsed_files, known).persist()
            duplicates = contents.filter(F.col("duplicate_of").isNotNull()).select("path")
            parsed_files = parsed_files.join(duplicates, "path", "left_anti")
            originals = contents.filter(F.col("duplicate_of").isNull()).select("content_sha256", "path")
            # Appended, not overwritten: the batch reads this table. A replay may add the
            # same rows again, which lookups (grouped by hash) do not mind.
            append_rows(with_load_id(originals, load), tables.hashes)
        split = landing.split_files(parsed_files)
        conformed = landing.conform(landing.records(split)).persist()
        verdicts = landing.file_verdicts(split, conformed).persist()
        try:
            overwrite_partitions(
                with_load_id(landing.loaded_rows(conformed, verdicts), load), tables.raw
            )
            audit = landing.file_audit(files.join(withdrawn, "path", "left_anti"), verdicts, destination, duplicates)
            taken_back = landing.file_audit(files.join(withdrawn, "path", "left_semi"), verdicts, destination)
            taken_back = taken_back.withColumns({"outcome": F.lit(WITHDRAWN), "rows": F.lit(0).cast("long"), "destination": F.lit(None).cast("string")})
            overwrite_partitions(with_load_id(audit.unionByName(taken_back), load), tables.audit)
        finally:
            verdicts.unpersist()
            conformed.unpersist()
    finally:
        files.unpersist()
        withdrawn.unpersist()
        if contents is not None:
            contents.unpersist()


def start_csv_ingest(
    files: DataFrame,
    tables: ArrivalTables,
    checkpoint: str,
    destination: str | None = None,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start ingesting a streaming DataFrame of landed files."""
    spark = files.sparkSession
    for spec in (tables.raw, tables.audit, tables.hashes):
        if spec is not None:
            ensure_table(spark, spec)
    label = destination or tables.raw.name

    def process(batch: DataFrame, batch_id: int) -> None:
        write_arrival_batch(batch, batch_id, tables, checkpoint, label)

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
