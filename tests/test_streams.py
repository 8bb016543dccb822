"""Streams: equal to batch, restart and replay add nothing, new files add only new rows."""

from __future__ import annotations

import glob
import os
import shutil
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from orderflow.operators import events as ev
from orderflow.operators import landing
from orderflow.plans.tables import ensure_namespace, read_table
from orderflow.sources.tables import stream_feed
from tests.conftest import same_rows
from orderflow.streaming import csv_arrivals, events as event_streams

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def drop_file(spark, df, folder, feed, part):
    """Write ``df`` as one Parquet file named ``<feed>.parquet.<part>`` into ``folder``."""
    tmp = os.path.join(folder, f"_tmp_{uuid.uuid4().hex}")
    df.coalesce(1).write.parquet(tmp)
    src = glob.glob(os.path.join(tmp, "*.parquet"))[0]
    shutil.copy(src, os.path.join(folder, f"{feed}.parquet.{part}"))


def namespace(spark, scratch):
    ns = f"t_{uuid.uuid4().hex[:10]}"
    ensure_namespace(spark, ns, os.path.join(scratch, "warehouse"))
    return ns


@pytest.fixture()
def feed_dir(scratch):
    d = os.path.join(scratch, "feeds")
    os.makedirs(d)
    return d


def test_csv_ingest_restart(spark, sf_small, feed_dir, scratch):
    files = spark.read.parquet(f"{sf_small}/landed_files.parquet")
    drop_file(spark, files, feed_dir, "landed_files", 1)
    tables = csv_arrivals.arrival_tables(namespace(spark, scratch))
    ckpt = os.path.join(scratch, "ckpt")
    for _ in range(2):
        q = csv_arrivals.start_csv_ingest(stream_feed(spark, feed_dir, "landed_files"), tables, ckpt, available_now=True)
        q.awaitTermination()
    split = landing.split_files(files)
    conformed = landing.conform(landing.records(split))
    expected = landing.loaded_rows(conformed, landing.file_verdicts(split, conformed))
    stored = read_table(spark, tables.raw).select(expected.columns)
    assert same_rows(stored, expected)
    assert read_table(spark, tables.audit).count() == files.count()


def test_event_landing_equals_batch(spark, sf_tiny, feed_dir, scratch):
    msgs = spark.read.parquet(f"{sf_tiny}/order_messages.parquet")
    drop_file(spark, msgs, feed_dir, "order_messages", 1)
    tables = event_streams.event_tables(namespace(spark, scratch))
    q = event_streams.start_event_landing(
        stream_feed(spark, feed_dir, "order_messages"), tables, os.path.join(scratch, "ckpt"), available_now=True
    )
    q.awaitTermination()
    stored = read_table(spark, tables.events).select(*ev.LANDED_COLUMNS)
    batch = ev.parse_order_events(msgs).select(*ev.LANDED_COLUMNS)
    assert same_rows(stored, batch)
    assert read_table(spark, tables.rejects).count() == ev.order_event_rejects(msgs).count()


def test_windowed_counts_stream_equals_batch(spark, sf_tiny, feed_dir, scratch):
    msgs = spark.read.parquet(f"{sf_tiny}/order_messages.parquet")
    half1, half2 = msgs.filter(F.col("publish_time") < "2026-07-01"), msgs.filter(F.col("publish_time") >= "2026-07-01")
    drop_file(spark, half1, feed_dir, "order_messages", 1)
    from orderflow.plans.tables import TableSpec

    table = TableSpec(f"{namespace(spark, scratch)}.counts", event_streams.WINDOW_COUNT_SCHEMA)
    ckpt = os.path.join(scratch, "ckpt")
    for part in (None, half2):
        if part is not None:
            drop_file(spark, part, feed_dir, "order_messages", 2)
        q = event_streams.start_windowed_event_counts(
            stream_feed(spark, feed_dir, "order_messages"), table, ckpt, available_now=True
        )
        q.awaitTermination()
    stored = read_table(spark, table)
    batch = event_streams.windowed_counts(msgs)
    assert same_rows(stored, batch)


def test_csv_ingest_skips_known_contents(spark, sf_small, feed_dir, scratch):
    files = spark.read.parquet(f"{sf_small}/landed_files.parquet")
    first = files.filter(F.col("modification_time") < "2026-09-01")
    drop_file(spark, first, feed_dir, "landed_files", 1)
    tables = csv_arrivals.arrival_tables(namespace(spark, scratch), skip_known_contents=True)
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        q = csv_arrivals.start_csv_ingest(stream_feed(spark, feed_dir, "landed_files"), tables, ckpt, available_now=True)
        q.awaitTermination()

    run()
    # The second delivery repeats every earlier file's bytes under new names.
    again = first.withColumn("path", F.concat(F.col("path"), F.lit(".again.csv")))
    drop_file(spark, files.filter(F.col("modification_time") >= "2026-09-01").unionByName(again), feed_dir, "landed_files", 2)
    run()
    dup = {r.path: r.duplicate_of for r in landing.redelivered_files(files.unionByName(again)).collect()}
    originals = files.unionByName(again).join(
        spark.createDataFrame([(p,) for p, d in dup.items() if d is None], "path string"), "path", "left_semi"
    )
    split = landing.split_files(originals)
    conformed = landing.conform(landing.records(split))
    expected = landing.loaded_rows(conformed, landing.file_verdicts(split, conformed))
    assert same_rows(read_table(spark, tables.raw).select(expected.columns), expected)
    audit = {r.path: r.outcome for r in read_table(spark, tables.audit).collect()}
    assert all(audit[p] == "duplicate" for p, d in dup.items() if d is not None)
    assert len(audit) == files.count() + again.count()
