"""Taking back CSV files that should not have been delivered, from every stored layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.cleaning import clean_orders
from orderflow.plans import daily
from orderflow.plans.tables import drop_partitions, one_of, overwrite_partitions, partitions, read_table
from orderflow.streaming.csv_arrivals import WITHDRAWN, ArrivalTables


def withdraw_files(paths: DataFrame, arrivals: ArrivalTables, tables: daily.DailyTables) -> None:
    """Leave the raw, cleaned and revenue tables as if the files in ``paths`` (``path``) had never been loaded.

    The cleaned and revenue tables of ``tables`` are made from the raw arrivals. The order days that the files touch are made
    anew from the other files' rows, so equal rows of those stay. The audit marks the files first, which keeps
    later ingest runs from loading them, and their raw rows go last: a run that was stopped can
    simply run again, and one after a finished run finds nothing to do.
    """
    spark = paths.sparkSession
    named = paths.select("path").distinct().persist()
    try:
        audit = read_table(spark, arrivals.audit)
        marked = audit.join(named.withColumn("named", F.lit(True)), "path", "left")
        newly = F.col("named").isNotNull() & (F.col("outcome") == "loaded")
        loads = {row.load_id for row in marked.filter(newly).select("load_id").distinct().collect()}
        if loads:
            changes = {"outcome": F.lit(WITHDRAWN), "rows": F.lit(0).cast("long"), "destination": F.lit(None).cast("string")}
            marks = [F.when(newly, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in arrivals.audit.columns]
            overwrite_partitions(marked.filter(one_of("load_id", loads)).select(marks), arrivals.audit)

        raw = read_table(spark, arrivals.raw)
        touched = raw.join(named, "path", "left_semi").select("order_date", "load_id").distinct().collect()
        if not touched:
            return
        days, loads = ({row[k] for row in touched} for k in range(2))
        others = raw.join(named, "path", "left_anti")
        cleaned = clean_orders(daily.as_text(others.filter(one_of("order_date", days)))).persist()
        try:
            overwrite_partitions(cleaned, tables.cleaned)
            daily.drop_days(spark, tables.cleaned, days - daily.days_of(cleaned))
        finally:
            cleaned.unpersist()
        daily.refresh_revenue(spark, tables, spark.createDataFrame([(day,) for day in days], "order_date date"))

        left = {row.load_id for row in others.filter(one_of("load_id", loads)).select("load_id").distinct().collect()}
        overwrite_partitions(others.filter(one_of("load_id", left)), arrivals.raw)
        drop_partitions(spark, arrivals.raw, partitions(spark, arrivals.raw).filter(F.col("load_id").isin(loads - left)))
    finally:
        named.unpersist()
