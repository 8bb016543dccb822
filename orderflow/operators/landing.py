"""Order CSV files as they land: selection, header-bound parsing, conformance, audit.

Input is a file listing with contents: ``path``, ``modification_time``, ``length`` and
``content`` (the bytes), which is what Spark's ``binaryFile`` source produces for a
landing folder. Everything below is Column expressions on that frame: files are split
into lines where they are read, lines are spread over tasks before their cells are
parsed, and only per-file verdicts are aggregated.

CSV rules: UTF-8, comma separated, double-quote quoting with doubled quotes as escape,
line ends inside quotes, CRLF, LF or CR behind a record, the first record is the header. Header names bind the columns, in any
order; absent order columns are NULL; columns outside the eight order columns are ignored
when reading but make the ingest reject the file. Empty lines are skipped. A cell is NULL
when it is empty or exactly one of the missing-value tokens below; other text keeps its
case and white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.parsing import parse_date, parse_double, parse_integral
from orderflow.operators.cleaning import ORDER_COLUMNS

# Cell texts read as missing values (the default missing-value tokens of common CSV
# readers), compared exactly.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# One CSV cell: a quoted part (doubled quotes and line ends inside) with what follows it, or plain
# characters. Possessive quantifiers keep Java's regex engine from backtracking (or recursing
# deeply) on long cells.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_CELL = rf"(?:{_QUOTED})?+[^,\r\n]*+"
# A record is a run of cells; it ends at a line end outside of quotes.
RECORD_PATTERN = rf"{_CELL}(?:,{_CELL})*+"
# A record gets a comma in front, so that every match of a cell takes one.
CELL_PATTERN = rf",({_CELL})"

DEFAULT_RAW_TABLE = "retail.orders_raw"


def file_name(path: Column | str = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def is_csv_name(path: Column | str = "path") -> Column:
    """True for names ending in '.csv' in any case ('A.CSV' yes, 'a.csv.gz' no)."""
    return F.lower(file_name(path)).endswith(".csv")


def select_csv_files(files: DataFrame) -> DataFrame:
    """Each landed file with its name and whether the CSV ingest takes it."""
    return files.select("path", file_name().alias("file_name"), is_csv_name().alias("selected"))


def _unquoted(cell: Column) -> Column:
    """A cell without its quotes: doubled ones inside become one, text behind them stays."""
    inside = F.regexp_replace(F.regexp_extract(cell, r'^"((?:[^"]++|"")*+)', 1), '""', '"')
    return F.concat(inside, F.regexp_replace(cell, f"^{_QUOTED}", ""))


def _cells(record: Column) -> Column:
    """Split one CSV record into cells."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CELL_PATTERN), 1)
    return F.transform(raw, lambda c: F.when(c.startswith('"'), _unquoted(c)).otherwise(c))


def _nullify(cell: Column) -> Column:
    return F.when(~cell.isin(NULL_TOKENS), cell)


def split_files(files: DataFrame, every: bool = False) -> DataFrame:
    """Selected files, or ``every`` file, with their header cells and data records.

    Adds ``header`` (array of names) and ``lines`` (the text of each data record, in order).
    Records end at line ends outside of quotes; empty lines are skipped.
    """
    text = F.regexp_replace(F.col("content").cast("string"), r"^\x{FEFF}", "")
    found = F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), F.lit(0)), lambda record: record != "")
    return (
        files.filter(F.lit(every) | is_csv_name())
        .select("path", "modification_time", "length", found.alias("_records"))
        .select(
            "path",
            "modification_time",
            "length",
            _cells(F.coalesce(F.get("_records", 0), F.lit(""))).alias("header"),
            F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))).alias("lines"),
        )
    )


def records(split: DataFrame) -> DataFrame:
    """One row per data record: path, line (1 = first record after the header) and the
    eight order columns as text bound by header name.

    Splitting a file into lines is cheap and happens where the file was read; the lines
    (with each order column's position in the header) are then spread by (file, line)
    before the cells are parsed, so one very large file is parsed by many tasks.
    """
    positions = [
        F.array_position("header", F.lit(name)).cast("int").alias(f"_at_{name}")
        for name in ORDER_COLUMNS
    ]
    exploded = split.select("path", *positions, F.posexplode("lines").alias("_pos", "_line"))
    spread = exploded.repartition("path", "_pos")
    parsed = spread.select(
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("line"),
        *[f"_at_{name}" for name in ORDER_COLUMNS],
        _cells(F.col("_line")).alias("_cells"),
    )
    cols = []
    for name in ORDER_COLUMNS:
        idx = F.col(f"_at_{name}")
        cols.append(F.when(idx > 0, _nullify(F.try_element_at("_cells", idx))).alias(name))
    return parsed.select("path", "line", *cols)


def read_csv_by_header(files: DataFrame) -> DataFrame:
    """Text records of every selected file (rejected or not)."""
    return records(split_files(files))


def conform(recs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind text records to the raw order schema by name and type.

    order_id and quantity: integral text (sign, digits, optional zero fraction, white
    space around allowed) within 64 bits; price: a number; order_date: a valid
    YYYY-MM-DD date. ``bad_columns`` lists, in that order, columns whose non-NULL text did
    not convert.
    """
    typed = {
        "order_id": parse_integral("order_id"),
        "order_date": parse_date("order_date", two_digit=True),
        "quantity": parse_integral("quantity"),
        "price": parse_double("price"),
    }
    bad = F.filter(
        F.array(
            *[
                F.when(F.col(k).isNotNull() & typed[k].isNull(), F.lit(k))
                for k in ("order_id", "order_date", "quantity", "price")
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return recs.select(
        "path",
        "line",
        typed["order_id"].alias("order_id"),
        typed["order_date"].alias("order_date"),
        "country",
        "category",
        typed["quantity"].alias("quantity"),
        typed["price"].alias("price"),
        "status",
        "email",
        bad.alias("bad_columns"),
        *keep,
    )


def unknown_columns(header: Column | str = "header") -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return F.filter(h, lambda name: ~name.isin(ORDER_COLUMNS))


BAD_VALUE_COLUMNS = ["order_date", "order_id", "price", "quantity"]


def file_verdicts(split: DataFrame, conformed: DataFrame) -> DataFrame:
    """Per selected file: records, reject reason and offending columns.

    A file is rejected when its header names an unknown column ('unknown_column') or any
    record has a value that does not convert ('bad_value'). One aggregation per file
    counts records and keeps one flag per convertible column (``max`` of a boolean), so
    the state per file is constant whatever the file size.
    """
    per_file = conformed.groupBy("path").agg(
        F.count(F.lit(1)).alias("_records"),
        *[F.max(F.array_contains("bad_columns", k)).alias(f"_bad_{k}") for k in BAD_VALUE_COLUMNS],
    )
    files = split.select(
        "path", "modification_time", "length", "header", unknown_columns().alias("_unknown")
    )
    joined = files.join(per_file, "path", "left")
    bad = F.filter(
        F.array(*[F.when(F.col(f"_bad_{k}"), F.lit(k)) for k in BAD_VALUE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    reason = (
        F.when(F.size("_unknown") > 0, F.lit("unknown_column"))
        .when(F.size(bad) > 0, F.lit("bad_value"))
    )
    return joined.select(
        "path",
        "modification_time",
        "length",
        F.size("header").cast("bigint").alias("header_columns"),
        F.coalesce("_records", F.lit(0)).cast("bigint").alias("records"),
        reason.alias("reason"),
        F.when(F.size("_unknown") > 0, F.array_sort(F.array_distinct("_unknown")))
        .otherwise(bad)
        .alias("bad_columns"),
    )


def rejected_csv_files(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("reason").isNotNull()).select("path", "reason", "bad_columns")


def loaded_rows(conformed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Typed rows of the files that load (no reject reason), with their path and line."""
    ok = verdicts.filter(F.col("reason").isNull()).select("path")
    return conformed.join(ok, "path", "left_semi").select("path", "line", *ORDER_COLUMNS)


def file_audit(
    files: DataFrame,
    verdicts: DataFrame,
    destination: str = DEFAULT_RAW_TABLE,
    duplicates: DataFrame | None = None,
) -> DataFrame:
    """One audit row per landed file: skipped, rejected or loaded, with counts.

    With ``duplicates`` (paths of redelivered contents that were not parsed), those
    files get the outcome 'duplicate'.
    """
    v = verdicts.select("path", "header_columns", "records", "reason")
    joined = files.select("path", "modification_time", "length").join(v, "path", "left")
    selected = is_csv_name()
    if duplicates is not None:
        marks = duplicates.select("path", F.lit(True).alias("_duplicate"))
        joined = joined.join(marks, "path", "left")
    else:
        joined = joined.withColumn("_duplicate", F.lit(None).cast("boolean"))
    outcome = (
        F.when(~selected, F.lit("skipped"))
        .when(F.col("_duplicate").isNotNull(), F.lit("duplicate"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return joined.select(
        "path",
        file_name().alias("file_name"),
        outcome.alias("outcome"),
        F.when(outcome == "loaded", F.col("records")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(selected, F.col("header_columns")).alias("header_columns"),
        F.when(outcome == "loaded", F.lit(destination)).alias("destination"),
        "modification_time",
        "length",
    )


def csv_arrival_daily_volume(audit: DataFrame) -> DataFrame:
    """Per UTC arrival day: files, bytes, selected/loaded/rejected files, rows loaded."""
    o = F.col("outcome")
    return audit.groupBy(F.to_date("modification_time").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.count(F.when(o != "skipped", F.lit(1))).alias("selected"),
        F.count(F.when(o == "loaded", F.lit(1))).alias("loaded"),
        F.count(F.when(o == "rejected", F.lit(1))).alias("rejected"),
        F.sum("rows").alias("rows_loaded"),
    )


def csv_schema_drift(split: DataFrame) -> DataFrame:
    """Distinct header layouts of selected files, with first/last sighting and the order
    columns each layout lacks."""
    layouts = split.select(
        F.array_join("header", ",").alias("_layout"),
        "modification_time",
        F.filter(
            F.array(*[F.lit(c) for c in ORDER_COLUMNS]),
            lambda c: ~F.array_contains(F.col("header"), c),
        ).alias("_missing"),
    )
    return layouts.groupBy(F.col("_layout").alias("header")).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"),
        F.first("_missing").alias("missing"),
    )


def redelivered_files(files: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Selected files with their content SHA-256; ``duplicate_of`` names the original
    (first by modification time, then path) of equal content, NULL for the original.

    ``known`` (content_sha256, path) lists contents delivered before; a file whose hash
    is known is a duplicate of the recorded path. The original per hash is a ``min_by``
    aggregate (partial aggregation), joined back on the hash; a hash shared by very many
    copies is a skewed join key that adaptive execution splits.
    """
    hashed = files.filter(is_csv_name()).select(
        "path", "modification_time", F.sha2("content", 256).alias("content_sha256")
    )
    originals = hashed.groupBy("content_sha256").agg(
        F.min_by("path", F.struct("modification_time", "path")).alias("_original")
    )
    out = hashed.join(originals, "content_sha256")
    first = F.when(F.col("path") != F.col("_original"), F.col("_original"))
    if known is not None:
        earlier = known.groupBy("content_sha256").agg(F.min("path").alias("_known"))
        out = out.join(earlier, "content_sha256", "left")
        first = F.coalesce(F.col("_known"), first)
    return out.select("path", "content_sha256", first.alias("duplicate_of"))
