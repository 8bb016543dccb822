"""Header-bound CSV parsing compared with Python's csv module over the sample landed files."""

from __future__ import annotations

import csv
import io

import pytest

from orderflow.operators import landing

ORDER = ["order_id", "order_date", "country", "category", "quantity", "price", "status", "email"]


def python_records(path: str, content: bytes):
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    lines = text.replace("\r\n", "\n").split("\n")
    header = next(csv.reader([lines[0]]))
    out = []
    data = [line for line in lines[1:] if line != ""]
    for n, row in enumerate(csv.reader(data), start=1):
        cells = dict(zip(header, row))
        out.append(
            (path, n, *[None if cells.get(c) in landing.NULL_TOKENS else cells.get(c) for c in ORDER])
        )
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_records_match_python_csv(spark, request, which):
    folder = request.getfixturevalue(which)
    files = spark.read.parquet(f"{folder}/landed_files.parquet")
    want = []
    for r in files.collect():
        if r.path.lower().endswith(".csv"):
            want += python_records(r.path, bytes(r.content))
    got = [tuple(r) for r in landing.read_csv_by_header(files).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_records_may_span_lines(spark):
    csv.field_size_limit(1_000_000)
    # Made-up files with awkward quotes, line ends and blank lines.
    bodies = [
        'order_id,category\n1,"two\nlines"\n2,"a ""b"",\r\n\r\nc"\r\n\r\n3,plain\n',
        'category,order_id\r\n"x"y,1\r\nit"s,2\r\n"",3\r\n,"4"\r\n"never closed,5\n6,7',
        "\n\norder_id\n7\n" + '"' + "long\n" * 30_000 + '"\n8',
        "",
        "order_id,order_id,extra\r1,2,3\r4\r",
    ]
    rows = [(f"f{k}.csv", None, len(b), b.encode()) for k, b in enumerate(bodies)]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    want = []
    for path, _, _, content in rows:
        records = [r for r in csv.reader(io.StringIO(content.decode(), newline="")) if r]
        for n, row in enumerate(records[1:], start=1):
            cells = dict(reversed(list(zip(records[0], row))))
            want.append((path, n, *[None if cells.get(c) in landing.NULL_TOKENS else cells.get(c) for c in ORDER]))
    got = [tuple(r) for r in landing.read_csv_by_header(files).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
