"""File connectors: the daily CSV snapshot and a landing folder of order CSV files.

* ``load_order_snapshot`` reads the daily export with Spark's CSV reader, every column as
  text under the fixed schema, so a bad cell never changes a column's type (type
  detection is a separate report). The header is checked against the schema.
* ``read_landing_folder`` / ``stream_landing_folder`` list a landing folder with the
  ``binaryFile`` source, giving one row per file (path, modification_time, length,
  content), the shape the CSV ingest operators take. Each file is read once per run; a
  file source never re-reads a name it has already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.sources.tables import ORDERS_RAW_SCHEMA, use_utc


def load_order_snapshot(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The daily order snapshot CSV as text rows (header skipped, quotes honoured).

    Empty cells are NULL; all other text is kept as written, white space included.
    """
    use_utc(spark)
    return (
        spark.read.schema(ORDERS_RAW_SCHEMA)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def _as_landed(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` (recursively) as a landed-file row."""
    use_utc(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return _as_landed(files)


def stream_landing_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files under ``folder`` as a stream of landed-file rows."""
    use_utc(spark)
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_landed(reader.load(folder))
