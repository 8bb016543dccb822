"""Raw feed readers and session helpers.

Each feed is a Parquet dataset named ``<feed>.parquet`` inside a folder. Batch reads go
through ``spark.read.parquet`` so filters and column pruning reach the scan. Stream reads
use the file source on the folder, restricted to the feed's files by a path pattern,
so new files dropped next to the existing ones become new micro-batches.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw feed schemas, as delivered.
ORDERS_RAW_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "order_id",
            "order_date",
            "country",
            "category",
            "quantity",
            "price",
            "status",
            "email",
        )
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ORDER_MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
        T.StructField("data", T.StringType()),
    ]
)

TXN_ENVELOPES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "message",
                        T.StructType(
                            [
                                T.StructField("data", T.StringType()),
                                T.StructField("messageId", T.StringType()),
                                T.StructField("publishTime", T.TimestampType()),
                            ]
                        ),
                    ),
                    T.StructField("subscription", T.StringType()),
                ]
            ),
        ),
    ]
)

FEEDS = {
    "orders_raw": ORDERS_RAW_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "order_messages": ORDER_MESSAGES_SCHEMA,
    "txn_envelopes": TXN_ENVELOPES_SCHEMA,
}


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every date in this library is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # JSON may repeat a key; the last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def feed_path(folder: str, feed: str) -> str:
    return f"{folder.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Batch read of one raw feed (or any Parquet table) stored as ``<folder>/<feed>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(feed_path(folder, feed))


def stream_feed(
    spark: SparkSession,
    folder: str,
    feed: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a feed: every file or folder of part files ``<feed>.parquet*`` in ``folder``.

    The schema is fixed, so a new file never changes the stream's columns. With
    ``max_files_per_trigger`` each micro-batch takes at most that many new files.
    """
    use_utc(spark)
    reader = spark.readStream.schema(FEEDS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{feed}.parquet*")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output: ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor sees. Only a local session
    without the setting gets a fresh temporary folder, which is then recorded as the
    session's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="orderflow-")
    spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root for one job run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame) -> DataFrame:
    """Compute a frame once and read it from the session's checkpoint folder from now on."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_root(spark))
    return frame.checkpoint()
