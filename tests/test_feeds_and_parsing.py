"""Feeds stored as folders, JSON validity, CSV cells and exact amounts."""

import csv
import random

from pyspark.sql import functions as F

from orderflow.functions.json import extract_fields, parse_json, with_number_texts
from orderflow.operators.landing import _cells
from orderflow.sources.tables import FEEDS, stream_feed, use_utc


def test_stream_reads_a_feed_of_part_files(spark, tmp_path):
    rows = spark.createDataFrame([(str(i),) + (None,) * 7 for i in range(40)], FEEDS["orders_raw"])
    rows.repartition(4).write.parquet(f"{tmp_path}/orders_raw.parquet")
    stream = stream_feed(spark, str(tmp_path), "orders_raw")
    query = stream.writeStream.format("memory").queryName("part_files").trigger(availableNow=True).start()
    query.awaitTermination(120)
    assert spark.table("part_files").count() == 40


def test_json_is_one_whole_value(spark):
    use_utc(spark)
    texts = ['{"a":1}', '{"a":1} x', '{"a":1} ] [', '{"a":1}, 2', '{"a":1,"a":2}', "null", "", "[1]"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_json("t").cast("string").alias("v"), parse_json("t").isNotNull().alias("ok"))
    found = {r.t: (r.ok, r.v) for r in frame.collect()}
    assert [found[t][0] for t in texts] == [True, False, False, False, True, True, False, True]
    assert found['{"a":1,"a":2}'][1] == '{"a":2}'


def test_cells_match_the_csv_module(spark):
    lines = [",a,b", "a,,b,", '"x, y",z', ',"say ""hi""",', "one"]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    for row in frame.select("line", _cells(F.col("line")).alias("cells")).collect():
        assert row.cells == next(csv.reader([row.line]))


def test_numbers_used_as_text_stay_as_written(spark):
    texts = ["1e3", "-0.50", "1.10", "33.0", "7", "12345678901234567890123", "0.1E-2"]
    rows = [(f'{{"x": {{"country": 5}}, "country" : {t}, "note": "\\"country\\": 9", "y": {{"country": 6}}}}',) for t in texts]
    frame = spark.createDataFrame(rows, "t string").withColumn("v", parse_json("t"))
    found = with_number_texts(extract_fields(frame, "v", ["country"]), "t", ["country"])
    assert [x._t_country for x in found.collect()] == texts
