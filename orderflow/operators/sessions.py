"""Gap-based sessionization that stays balanced when one customer is very active.

The textbook plan (a window over each customer ordered by time) puts every event of a
customer in one task; with one customer holding a tenth of the events, that task is the
job. Here events are split into (customer, UTC day) buckets:

1. A per-bucket summary (first and last event time) is aggregated, and a window over the
   buckets of each customer (one row per active day, so small) finds where the previous
   bucket ended. That tells whether a bucket's first event opens a session.
2. Within each bucket, ``lag`` marks events that follow a gap longer than the limit, and
   a running maximum gives the latest session start seen so far in the bucket.
3. Events before the first start of their bucket continue a session opened in an earlier
   bucket; that start is carried forward over the bucket summaries and joined back.

Every window over events is partitioned by (customer, day), and both joins use the same
keys, so the event rows are shuffled once on that key and the hot customer is spread
over all its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.sources.tables import stored


def sessionize(
    events: DataFrame,
    key: str = "customer_id",
    ts: str = "event_timestamp",
    gap_seconds: int = 1800,
) -> DataFrame:
    """Assign every event with non-NULL ``key`` and ``ts`` its ``session_start``.

    A session starts at a key's first event and wherever the gap from the previous event
    exceeds ``gap_seconds`` (a gap of exactly ``gap_seconds`` continues the session).
    """
    gap = F.lit(gap_seconds * 1_000_000)
    # The event rows feed several branches (bucket summary, joins, windows). They are
    # hash-partitioned once on (key, day), which spreads a hot key over its days, and
    # written once to the session's reliable checkpoint folder, so the upstream work
    # (parsing, deduplication) runs once and lost executors recompute nothing upstream.
    rows = stored(
        events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .select(key, ts, "order_id", F.to_date(ts).alias("_day"))
        .repartition(key, "_day")
    )
    by_key = Window.partitionBy(key).orderBy("_day")
    buckets = rows.groupBy(key, "_day").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )
    opens = buckets.select(
        key,
        "_day",
        (
            F.lag("_last").over(by_key).isNull()
            | ((F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(by_key))) > gap)
        ).alias("_opens"),
    )
    in_bucket = Window.partitionBy(key, "_day").orderBy(ts)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous = F.lag(ts).over(in_bucket)
    flagged = (
        rows.join(opens, [key, "_day"])
        .withColumn(
            "_is_start",
            F.when(previous.isNull(), F.col("_opens")).otherwise(
                (F.unix_micros(ts) - F.unix_micros(previous)) > gap
            ),
        )
        .withColumn("_start_here", F.max(F.when(F.col("_is_start"), F.col(ts))).over(running))
    )
    carried = (
        flagged.groupBy(key, "_day")
        .agg(F.max(F.when(F.col("_is_start"), F.col(ts))).alias("_last_start"))
        .select(
            key,
            "_day",
            F.last("_last_start", ignorenulls=True)
            .over(by_key.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carried"),
        )
    )
    return (
        flagged.join(carried, [key, "_day"])
        .withColumn("session_start", F.coalesce("_start_here", "_carried"))
        .drop("_day", "_opens", "_is_start", "_start_here", "_carried")
    )


def customer_sessions(
    events: DataFrame,
    key: str = "customer_id",
    ts: str = "event_timestamp",
    gap_seconds: int = 1800,
) -> DataFrame:
    """One row per session: key, session_start, session_end, events and distinct orders."""
    return (
        sessionize(events, key, ts, gap_seconds)
        .groupBy(key, "session_start")
        .agg(
            F.max(ts).alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
