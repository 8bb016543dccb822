"""Adding columns computed from a text column, one Arrow batch at a time."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text that is computed at a time.
BATCH_BYTES = 8 << 20


def with_text_columns(
    frame: DataFrame,
    text_column: str,
    schema: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    keep_text: bool = True,
) -> DataFrame:
    """Append the columns of ``schema`` that ``compute`` derives from a batch of texts.

    Columns of the same names, in any case, are replaced. No row is moved, added or dropped.
    """
    added = StructType.fromDDL(schema)
    new = {name.lower() for name in added.names}
    kept = [f.name for f in frame.schema if f.name.lower() not in new and (keep_text or f.name != text_column)]
    # The source travels first, apart from the kept columns, so that it may be replaced itself.
    source = frame.select(F.col(f"`{text_column}`").alias("source of the new columns"), *(f"`{n}`" for n in kept))
    out = StructType([*source.schema.fields[1:], *added.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows of long texts are computed a few at a time.
            step = max(1, batch.num_rows * BATCH_BYTES // max(BATCH_BYTES, batch.column(0).nbytes))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *compute(part.column(0))], names=out.names)

    return source.mapInArrow(run, out)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Only a session whose executors are threads of this process gets a temporary folder where
    ``spark.checkpoint.dir`` is unset.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="orderflow-"))
    return context.getCheckpointDir()


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame) -> DataFrame:
    """Compute a frame once and read it from the shared checkpoint folder from now on.

    Its shuffle files go at once; otherwise those of many steps stay until the driver collects its garbage.
    """
    spark = frame.sparkSession
    shared_folder(spark)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        # The setting holds for frames made under it.
        return frame.select("*").checkpoint()
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def in_few_parts(frame: DataFrame) -> DataFrame:
    """Short rows that come out of a shuffle, in one part for each core.

    The next shuffle writes files for each part, which soon take more room than short rows do.
    """
    return frame.coalesce(frame.sparkSession.sparkContext.defaultParallelism)


#: Rows that a table sent to all executors may have.
SENT_ROWS = 100_000


def sent_if_small(frame: DataFrame) -> DataFrame:
    """A stored table of short rows, marked for a broadcast join if it has few; larger ones are joined by a shuffle."""
    return F.broadcast(frame) if len(frame.limit(SENT_ROWS + 1).select(F.lit(1)).toArrow()) <= SENT_ROWS else frame
