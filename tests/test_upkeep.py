"""Upkeep of stored tables: nothing is lost or repeated, not even by a run that stops halfway."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from orderflow.operators import events as ev
from orderflow.operators import landing
from orderflow.operators import transactions as tx
from orderflow.plans import compaction, daily, erasure, events, recovery, transactions
from orderflow.plans.tables import read_table, run_namespace
from orderflow.sources.tables import read_feed, stream_feed
from orderflow.streaming import events as event_streams
from tests.conftest import normalized, same_rows

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)


def rows_of(df):
    return Counter(normalized([tuple(r) for r in df.collect()]))


def failing(real, at):
    """A function that stops the run in the place of its call number ``at``."""
    calls = []

    def call(*args, **options):
        calls.append(1)
        if len(calls) == at:
            raise KeyboardInterrupt("stopped")
        return real(*args, **options)

    return call


def test_every_record_of_a_rejected_file_is_in_one_table(spark, sf_small, monkeypatch):
    files = read_feed(spark, sf_small, "landed_files")
    tables = recovery.recovery_tables(run_namespace(spark, "test")[0])
    with monkeypatch.context() as stopped:
        stopped.setattr(recovery, "overwrite_partitions", failing(recovery.overwrite_partitions, 2))
        with pytest.raises(KeyboardInterrupt):
            recovery.recover_files(files, tables)
    for _ in range(2):
        recovery.recover_files(files, tables)
        conformed = landing.conform(landing.read_csv_by_header(files))
        rejected = landing.rejected_csv_files(landing.file_verdicts(landing.split_files(files), conformed))
        expected = conformed.join(rejected.select("path"), "path", "left_semi")
        good = read_table(spark, tables.raw)
        bad = read_table(spark, tables.bad_records)
        assert same_rows(good.select(expected.columns[:-1]), expected.filter("size(bad_columns) = 0").drop("bad_columns"))
        assert same_rows(bad.select("path", "line", "bad_columns"), expected.filter("size(bad_columns) > 0").select("path", "line", "bad_columns"))
        audit = read_table(spark, tables.audit)
        assert audit.count() == rejected.count() > 0
        assert audit.agg(F.sum("recovered"), F.sum("quarantined")).first() == (good.count(), bad.count())


def test_a_replay_moves_each_delivery_once(spark, sf_small, monkeypatch):
    tables = transactions.run_safe_ingest(spark, sf_small, with_quarantine=True)
    before = read_table(spark, tables.safe).count()
    held = read_table(spark, tables.quarantine).count()
    envelopes = read_feed(spark, sf_small, "txn_envelopes")
    again = tx.classify_transactions(envelopes, NOW, tx.REPAIRED_INTEGERS)
    old = tx.classify_transactions(envelopes, NOW)
    assert old.filter("reason is null").count() == before
    for stop in (1, 3, None, None):  # stopped before anything moved, before the quarantine changed, then twice to the end
        with monkeypatch.context() as stopped:
            if stop:
                stopped.setattr(recovery, "overwrite_partitions", failing(recovery.overwrite_partitions, stop))
                with pytest.raises(KeyboardInterrupt):
                    recovery.replay_quarantine(spark, tables, NOW)
                continue
            recovery.replay_quarantine(spark, tables, NOW)
        assert same_rows(read_table(spark, tables.safe).select("id", *tx.SAFE_COLUMNS), tx.accepted(again, with_id=True))
        left = read_table(spark, tables.quarantine)
        assert same_rows(left.select("id", "reason"), again.filter("reason is not null").select("id", "reason"))
        assert 0 < left.count() < held
        assert same_rows(read_table(spark, tables.receipts).drop("load_id"), tx.receipts(again))


def test_repaired_integers_follow_their_rules(spark):
    texts = {"O-512": 512, " O-7 ": 7, "O- 7": None, "o-7": None, "O-+7": None, "12": 12}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(tx.REPAIRED_INTEGERS["order_id"](F.trim("t")).try_cast("long"))
    assert [r[0] for r in found.collect()] == list(texts.values())
    texts = {"2.7": "2", "2.": "2.", "x2.7": "x2.7", "19": "19"}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(tx.REPAIRED_INTEGERS["quantity"](F.col("t")))
    assert [r[0] for r in found.collect()] == list(texts.values())


def test_merged_days_hold_the_same_rows(spark, sf_tiny, monkeypatch):
    # Two weeks of messages, delivered in three parts.
    days = read_feed(spark, sf_tiny, "order_messages").filter("publish_time between '2026-11-20' and '2026-12-03'")
    tables = event_streams.event_tables(run_namespace(spark, "test")[0])
    parts = [days.filter(F.pmod(F.xxhash64("message_id"), F.lit(3)) == k) for k in range(3)]
    event_streams.ensure_table(spark, tables.events)
    for number, part in enumerate(parts):
        event_streams.write_event_batch(part, number, tables, "here")

    def stored():
        return rows_of(read_table(spark, tables.events).select(ev.LANDED_COLUMNS))

    before = stored()
    assert before == rows_of(ev.parse_order_events(days).select(ev.LANDED_COLUMNS))
    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "append_rows", failing(compaction.append_rows, 1))
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, tables.events)
    assert stored() == before  # stopped before the merge counts
    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "remove_merged", failing(compaction.remove_merged, 2))
        with pytest.raises(KeyboardInterrupt):
            compaction.compact(spark, tables.events)
    assert stored() == before  # stopped before the old files are gone
    report = compaction.compact(spark, tables.events).collect()
    assert stored() == before and sum(r.rows for r in report) == before.total()
    assert all(r.files_after == 1 for r in report)
    files = set(spark.table(tables.events.name).inputFiles())
    assert len(files) == len(report)

    event_streams.write_event_batch(parts[1], 1, tables, "here")  # a replay of a merged load
    assert stored() == before
    event_streams.write_event_batch(parts[0], 3, tables, "here")  # the stream goes on
    assert stored() == before + rows_of(ev.parse_order_events(parts[0]).select(ev.LANDED_COLUMNS))
    report = compaction.compact(spark, tables.events).collect()
    assert all(r.files_after == 1 <= r.files_before for r in report) and max(r.files_before for r in report) == 2
    small = compaction.compact(spark, tables.events, target_bytes=100).collect()
    assert all(r.files_after == r.files_before for r in small)  # no day has more files than it needs


def test_amounts_in_cents_are_filled_in(spark, scratch):
    # Made-up messages: copies, equal rows with different amounts, and amounts of other types.
    def message(k, minor, **more):
        body = {"event_id": None, "event_timestamp": "2026-05-0%dT10:00:00Z" % (k % 3 + 1), **more}
        return (f"m{k}", NOW, None, json.dumps(body)[:-1] + (f', "amount_minor": {minor}' if minor else "") + "}")

    rows = [message(0, "1999"), message(0, "1999"), message(3, "5"), message(3, None), message(1, '"12"'), message(1, "1.5", order_id="x")]
    rows += [message(2, "null", amount=7.5), message(1, "9223372036854775808", order_id="y"), message(4, "-250", currency="JPY")]
    os.makedirs(f"{scratch}/in")
    spark.createDataFrame(rows, "message_id string, publish_time timestamp, attributes map<string,string>, data string").write.parquet(f"{scratch}/in/order_messages.parquet")
    tables = events.run_event_landing(spark, stream_feed(spark, f"{scratch}/in", "order_messages"))
    files = set(spark.table(tables.events.name).inputFiles())
    for run in range(2):
        events.backfill_amounts(spark, tables.events, read_feed(spark, f"{scratch}/in", "order_messages"))
        stored = Counter((r.event_date.day, r.amount) for r in read_table(spark, tables.events).collect())
        cents = {(1, "19.99"): 2, (1, "0.05"): 1, (1, None): 1, (2, None): 3, (3, "7.5"): 1, (2, "-2.5"): 1}
        assert stored == {(day, amount and Decimal(amount)): n for (day, amount), n in cents.items()}
        now = set(spark.table(tables.events.name).inputFiles())
        # Nothing is filled on the third of May, and nothing at all the second time.
        assert files & now == (now if run else {f for f in files if "event_date=2026-05-03" in f})
        files = now


def test_no_file_keeps_an_erased_address(spark, sf_tiny):
    namespace, folder = run_namespace(spark, "test")
    tables = daily.daily_tables(namespace)
    daily.run_daily_elt(read_feed(spark, sf_tiny, "orders_raw"), tables)
    rare = read_table(spark, tables.cleaned).filter("email is not null and order_date is not null").groupBy("email").count().orderBy("count", "email").first().email
    before, revenue = read_table(spark, tables.cleaned), rows_of(read_table(spark, tables.revenue))
    expected = rows_of(before.withColumn("email", F.when(F.col("email") != rare, F.col("email"))))
    files = set(spark.table(tables.cleaned.name).inputFiles())
    for _ in range(2):
        erasure.erase_emails(spark, tables, [f" {rare.upper()}\t"])
        assert rows_of(read_table(spark, tables.cleaned)) == expected
    assert len(files - set(spark.table(tables.cleaned.name).inputFiles())) < len(files) / 4
    assert rows_of(daily.daily_revenue(read_table(spark, tables.cleaned)).select(daily.REVENUE_SCHEMA.names)) == revenue
    for name in ("orders_raw", "orders_cleaned"):
        held = ds.dataset(f"{folder.removeprefix('file:')}/warehouse/{name}", partitioning="hive").to_table(columns=["email"])["email"]
        assert held.null_count < len(held) and not any(rare in email.lower() for email in held.drop_null().to_pylist())
    assert [r.rows for r in read_table(spark, erasure.erasure_log(tables)).collect()] == [1, 1]
