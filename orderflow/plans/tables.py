"""Stored tables: specs, creation, replace, partition overwrite, append and retention.

Tables are Parquet tables in the session catalog. A namespace can be created at a chosen
location, so managed tables live on shared storage. Layout follows each spec:

* ``partition_by``: directory partitions (one per day).
* ``cluster_by``: rows are range-partitioned on (partition keys, cluster keys) and sorted
  within each task, so every file is sorted by the cluster keys and Parquet min/max
  statistics skip files. Range partitioning also splits a hot day over several tasks,
  where hash partitioning on the day would send it all to one.
"""

from __future__ import annotations

import contextlib
import threading
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.sources.tables import new_run_folder


#: How the catalog names the partition of NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A stored table: qualified name, column schema and physical layout."""

    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    comment: str = field(default="", compare=False)

    @property
    def namespace(self) -> str:
        return self.name.rsplit(".", 1)[0] if "." in self.name else "default"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """CREATE SCHEMA IF NOT EXISTS, optionally at a given storage location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}{where}")


def ensure_table(spark: SparkSession, spec: TableSpec, location: str | None = None) -> None:
    """Create the namespace and the typed Parquet table if absent."""
    ensure_namespace(spark, spec.namespace, location)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
    parts = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {spec.name} ({cols}) USING parquet{parts}")


def read_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The table with its columns in declared order (partition columns are stored last).

    Loads that ``compaction`` has merged into others are left out, even where their files are still there.
    """
    rows = spark.table(spec.name).select(*spec.columns)
    hidden = reduce(Column.__or__, (same_partition(part) for part in hidden_partitions(spark, spec)), F.lit(False))
    return rows.filter(~hidden)


MERGED = "merged-"
MERGE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("event_date", "load_id", "merged_into")])


def merge_log(spec: TableSpec) -> TableSpec:
    """Which loads of a day another one has taken in; a merge counts from the moment that it stands here."""
    return TableSpec(f"{spec.name}_merges", MERGE_SCHEMA)


def hidden_partitions(spark: SparkSession, spec: TableSpec) -> list[dict]:
    """Existing partitions whose rows count elsewhere: merged loads, and merges that never finished.

    There are none but while a merge runs, after one that was stopped, or after a replay of a merged load.
    """
    log = merge_log(spec)
    if spec.partition_by != ("event_date", "load_id") or not spark.catalog.tableExists(log.name):
        return []
    there, merges = partitions(spark, spec), spark.table(log.name)
    taken = there.join(merges, ["event_date", "load_id"], "left_semi")
    done = merges.select(F.col("merged_into").alias("load_id"))
    stopped = there.filter(F.col("load_id").startswith(MERGED)).join(done, "load_id", "left_anti")
    return [row.asDict() for row in taken.unionByName(stopped).distinct().collect()]


def same_partition(part: dict) -> Column:
    """Whether a row lies in a partition, given by its values as text."""
    each = [F.col(k).isNull() if v == NULL_PARTITION else F.col(k).eqNullSafe(F.lit(v).cast("date" if k.endswith("_date") else "string")) for k, v in part.items()]
    return reduce(Column.__and__, each)


def laid_out(df: DataFrame, spec: TableSpec, shuffle: bool = True) -> DataFrame:
    """Order rows for writing: range-partition and sort by partition and cluster keys.

    Range partitioning gives each task a contiguous slice of the key space, so every
    directory partition receives files from a few tasks instead of one file per task. A
    hash of the row is the last key, so a day that holds most rows is cut over many tasks.
    Tables partitioned by load alone get one value per write; their rows stay where they are.
    """
    keys = list(spec.partition_by) + list(spec.cluster_by)
    if not keys or keys == ["load_id"]:
        return df
    if shuffle:
        hashable = [f.name for f in df.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
        df = df.repartitionByRange(*keys, F.xxhash64(*hashable))
    return df.sortWithinPartitions(*keys)


_LOCKS: dict[str, threading.RLock] = {}


@contextlib.contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    """Write with an overwrite mode, which only the session can hold: its other writers wait."""
    key = "spark.sql.sources.partitionOverwriteMode"
    with _LOCKS.setdefault(str(spark._jsparkSession), threading.RLock()):
        before = spark.conf.get(key)
        spark.conf.set(key, mode)
        try:
            yield
        finally:
            spark.conf.set(key, before)


def _insert(df: DataFrame, spec: TableSpec, overwrite: bool, mode: str, shuffle: bool = True) -> None:
    spark = df.sparkSession
    ensure_table(spark, spec)
    ordered = laid_out(df.select(*spec.columns), spec, shuffle)
    with _overwrite_mode(spark, mode):
        ordered.write.insertInto(spec.name, overwrite=overwrite)


def replace_table(df: DataFrame, spec: TableSpec) -> None:
    """Replace the whole content of the table (all partitions), keeping its definition."""
    _insert(df, spec, overwrite=True, mode="static")


def overwrite_partitions(df: DataFrame, spec: TableSpec, shuffle: bool = True) -> None:
    """Replace only the partitions that ``df`` has rows for; leave the others untouched.

    ``shuffle=False`` skips the layout shuffle for rows already clustered by the
    partition keys (for example an aggregate grouped by exactly those keys).
    """
    _insert(df, spec, overwrite=True, mode="dynamic", shuffle=shuffle)


def append_rows(df: DataFrame, spec: TableSpec) -> None:
    """Append rows; duplicates are kept."""
    _insert(df, spec, overwrite=False, mode="static")


def one_of(column: str, values: set) -> Column:
    """Whether a column has one of a few values, of which None stands for NULL.

    On a partition column this is a partition filter, unlike a null-safe join."""
    found = F.col(column).isin([value for value in values if value is not None])
    return found | F.col(column).isNull() if None in values else found


def append_new(df: DataFrame, spec: TableSpec, key: str) -> None:
    """Append the rows whose ``key`` the table lacks, so that a load may run again.

    ``df`` has each key once, and a key always comes with the same value of the table's first
    partition column: only the partitions that new rows name are read.
    """
    spark = df.sparkSession
    ensure_table(spark, spec)
    part = spec.partition_by[0]
    new = df.persist()
    try:
        named = {row[0] for row in new.select(part).distinct().collect()}
        stored = read_table(spark, spec).filter(one_of(part, named)).select(F.col(key).alias("_stored"))
        append_rows(new.join(stored, F.col(key).eqNullSafe(F.col("_stored")), "left_anti"), spec)
    finally:
        new.unpersist()


def partitions(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The table's partitions from the catalog, one row per partition, one column per
    partition key (values as text)."""
    parts = spark.sql(f"SHOW PARTITIONS {spec.name}")
    return parts.select(
        *[
            F.regexp_extract("partition", rf"(^|/){key}=([^/]*)", 2).alias(key)
            for key in spec.partition_by
        ]
    )


def drop_partitions(spark: SparkSession, spec: TableSpec, selected: DataFrame) -> list[dict]:
    """Drop the partitions listed in ``selected`` (rows of ``partitions``), data included
    for managed tables. Partition names are catalog metadata, not rows of the table, so
    they are brought to the driver to build the statement. Returns the dropped specs."""
    dropped = [row.asDict() for row in selected.collect()]
    for start in range(0, len(dropped), 500):
        chunk = dropped[start : start + 500]
        clauses = ", ".join(
            "PARTITION (" + ", ".join(f"{k} = '{v}'" for k, v in part.items()) + ")"
            for part in chunk
        )
        spark.sql(f"ALTER TABLE {spec.name} DROP {clauses}")
    return dropped


def run_namespace(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh catalog namespace stored under a fresh run folder of the work root, for
    one run of a job whose tables should not collide with earlier runs.

    Returns (namespace, run folder)."""
    folder = new_run_folder(spark, name)
    namespace = f"orderflow_{name}_{uuid.uuid4().hex[:10]}"
    ensure_namespace(spark, namespace, f"{folder}/warehouse")
    return namespace, folder
