"""Long byte strings that occur more than once in a corpus, and texts without them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import stored, with_text_columns
from orderflow.llm.suffixes import suffix_array
from orderflow.llm.text import Hashes, text_slices, word_spans

#: Bytes of text that one suffix array covers, or somewhat more to keep a group together.
BLOCK_BYTES = 1 << 20
#: Groups with more bytes than this are compared by the hashes of their strings instead.
GROUP_BYTES = 8 << 20

#: Low bits of a hash that give way to its place in the text.
_PLACES = (1 << 30) - 1
_STRETCH = "anchor long, mark long, key long, start int, run int"


def _stretches(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``width`` bytes that have the same anchor.

    A string's anchor is the leftmost substring of half its width with the least hash. Equal strings have
    equal anchors, wherever they stand. Returns anchor, hash of the run's text, document, start
    in the document, and number of strings in the run.
    """
    part = width // 2
    span = width - part + 1
    hashes = Hashes(data)
    values = hashes.windows(part)
    count = len(data) - width + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    # The leftmost place of the least hash decides; ties within a string stay apart by place.
    places = np.uint64(_PLACES)
    keys = (values & ~places) | np.arange(len(values), dtype=np.uint64)
    # The least of any ``span`` neighbours is that of a block's end and the next block's beginning.
    blocks = np.full((-(-len(values) // span), span), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = keys
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = np.minimum(behind[:count], ahead[span - 1 : span - 1 + count]) & places
    # Strings that reach over the end of a document don't count.
    inside = np.zeros(count + 1, np.int8)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= width:
            inside[a : b - width + 1] = 1
    edges = np.zeros(count, bool)
    edges[0] = True
    edges[1:] = (chosen[1:] != chosen[:-1]) | (inside[1:-1] != inside[:-2])
    edges[offsets[offsets < count]] = True
    first = np.flatnonzero(edges)
    runs = np.diff(np.append(first, count))
    real = inside[first] == 1
    first, runs = first[real], runs[real]
    owner = np.searchsorted(offsets, first, "right") - 1
    marks = hashes.spans(first, first + runs + width - 1)
    anchors = values[chosen[first].astype(np.int64)]
    return anchors.view(np.int64), marks.view(np.int64), owner, first - offsets[owner], runs


def _ranges(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    steps = np.diff(np.concatenate(([0], marks.astype(np.int8), [0])))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def repeated_strings(pieces: list[bytes], whole: np.ndarray, width: int) -> list[np.ndarray]:
    """For every start in each piece, whether its ``width`` bytes occur again in the pieces.

    Pieces named in ``whole`` occur more than once themselves. The suffix array over words brings
    equal word sequences together; strings whose words agree with a neighbour's are then
    compared in full.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    offsets = np.concatenate(([0], np.cumsum(list(map(len, pieces)))))
    hashes = Hashes(data)
    # A symbol is a word with the white space behind it, or what a piece begins with; each piece's last stands alone.
    starts = np.union1d(word_spans(data, offsets)[0], offsets[:-1])
    bounds = np.searchsorted(starts, offsets)
    ends = np.append(starts[1:], len(data))
    last = bounds[1:][np.diff(bounds) > 0] - 1
    _, symbols = np.unique(hashes.spans(starts, ends), return_inverse=True)
    symbols = symbols.ravel()
    symbols[last] = len(starts) + np.arange(len(last))
    order = np.array(suffix_array(symbols), np.int64)

    # Bytes that suffixes share with their neighbours, by bisection on hashes.
    owner = np.searchsorted(offsets, starts, "right") - 1
    room = np.minimum(offsets[owner + 1] - starts, width)
    a, b = order[:-1], order[1:]
    low, high = np.zeros(len(a), np.int64), np.minimum(room[a], room[b])
    for _ in range(width.bit_length()):
        middle = (low + high + 1) // 2
        same = hashes.spans(starts[a], starts[a] + middle) == hashes.spans(starts[b], starts[b] + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    shared = np.zeros(len(starts) + 1, np.int64)
    np.maximum.at(shared, a, low)
    np.maximum.at(shared, b, low)

    # A string can only occur again if the words that it holds from its first word's start on do.
    positions = np.concatenate([np.arange(x, y - width + 1) for x, y in zip(offsets[:-1], offsets[1:], strict=True)])
    first = np.searchsorted(starts, positions, "right")
    final = np.searchsorted(starts, positions + width, "left") - 1
    least = np.where(final > first, starts[np.minimum(final, len(starts) - 1)] - np.append(starts, 0)[first], 0)
    positions = positions[shared[first] >= least]
    values = hashes.windows(width)[positions]
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    found = np.zeros(len(data) + 1, bool)
    found[positions[counts[inverse.ravel()] > 1]] = True
    out = []
    for k, (x, y) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        out.append(np.ones(y - x - width + 1, bool) if whole[k] else found[x : y - width + 1])
    return out


def _found(width: int):
    """Mark repeated strings in pieces that come sorted by anchor, block by block."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        marks = repeated_strings([row[4] for row in rows], np.array([row[3] > 1 for row in rows]), width)
        out = [
            (row[0], row[1], row[2], a, b)
            for row, mark in zip(rows, marks, strict=True)
            for a, b in zip(*(x.tolist() for x in _ranges(mark)), strict=True)
        ]
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        columns = list(zip(*out, strict=True)) or [()] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["anchor", "mark", "run", "a", "b"]
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size >= BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield solve(rows)

    return run


def repeated_ranges(docs: DataFrame, width: int = 400) -> DataFrame:
    """The bytes of every document that lie in a ``width``-byte string which also starts elsewhere.

    ``docs`` has ``key`` (long) and ``text``. Returns ``key``, ``start`` and ``end`` of covered
    runs, which may overlap. Strings meet by their anchors: the corpus travels as one short row
    for each run of strings, and text only where anchors repeat.
    """

    def anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(1)):
                anchor, mark, owner, start, run = _stretches(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(mark), pa.array(keys[row + owner])]
                    + [pa.array(x.astype(np.int32)) for x in (start, run)],
                    names=["anchor", "mark", "key", "start", "run"],
                )

    stretches = docs.select("key", "text").filter("key is not null").mapInArrow(anchored, _STRETCH)
    # Rows of one anchor follow each other once they are sorted: one with a neighbour before or behind it isn't alone.
    group = Window.partitionBy("anchor").orderBy("anchor")
    beside = [function("anchor").over(group) for function in (F.lag, F.lead)]
    there = stored(stretches.withColumn("beside", F.coalesce(*beside)).filter("beside is not null").drop("beside"))

    same = ["anchor", "mark", "run"]
    texts = there.groupBy(*same).agg(F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("at"))
    groups = texts.groupBy("anchor").agg(
        F.count("*").alias("texts"),
        F.min("copies").alias("fewest"),
        F.sum(F.col("run") + F.lit(width - 1).cast("long")).alias("bytes"),
    )
    texts = stored(texts.join(groups, "anchor"))
    whole = texts.filter("copies > 1").select(*same, F.lit(0).alias("a"), F.col("run").alias("b"))

    # Texts that differ under one anchor may share some strings: fetch them from their documents.
    wanted = texts.filter("texts > 1 and fewest = 1").withColumn("large", F.col("bytes") > GROUP_BYTES)
    places = wanted.groupBy(F.col("at.key").alias("key")).agg(
        F.collect_list(F.struct(*same, "copies", "large", F.col("at.start").alias("start"))).alias("places")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column(0).cast(pa.binary()), batch.column(1), strict=True):
                data, rows = text.as_py(), found.as_py()
                columns = [[row[name] for row in rows] for name in (*same, "copies", "large")]
                pieces = [data[row["start"] : row["start"] + row["run"] + width - 1] for row in rows]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), pa.array(pieces, pa.binary())],
                    names=[*same, "copies", "large", "piece"],
                )

    pieces = stored(
        docs.join(places, "key")
        .select("text", "places")
        .mapInArrow(cut, "anchor long, mark long, run int, copies long, large boolean, piece binary")
    )
    ranges = "anchor long, mark long, run int, a int, b int"
    sorted_pieces = (
        pieces.filter("not large")
        .select(*same, "copies", "piece")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_found(width), ranges)
    )

    # Groups too large for one suffix array: count the strings of all their texts by hash.
    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                values = Hashes(np.frombuffer(row[3], np.uint8)).windows(width).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(values),
                        *(pa.array(np.full(len(values), x)) for x in row[:2]),
                        pa.array(np.full(len(values), row[2], np.int32)),
                        pa.array(np.arange(len(values), dtype=np.int32)),
                    ],
                    names=["value", *same, "a"],
                )

    single = pieces.filter("large").select(*same, "piece")
    single = single.mapInArrow(strings, "value long, anchor long, mark long, run int, a int")
    common = single.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1").select("value")
    counted = single.join(common, "value").select(*same, "a", (F.col("a") + 1).alias("b"))

    found = whole.unionByName(sorted_pieces).unionByName(counted)
    return there.join(found, same).select(
        "key", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b") + (width - 1)).alias("end")
    )


def remove_repeats(
    docs: DataFrame, width: int = 400, key: str = "doc_id", text_column: str = "text", least_words: int = 0
) -> DataFrame:
    """Add ``removed``, ``n_bytes`` and ``rest``: each text without its repeated strings.

    Every byte goes that lies in a ``width``-byte string which also starts anywhere else in the
    column, in the same text included. ``removed`` lists the maximal removed byte runs, ``rest``
    the remaining bytes joined. A null text is empty, and rows with a null key keep their text.
    Columns of these names are replaced. Runs of fewer than ``least_words`` words stay.
    """
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text_column).cast("string").alias("text"))
    covered = repeated_ranges(texts, width).groupBy(F.col("key").alias("key of the ranges"))
    covered = covered.agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("covered ranges"))
    joined = docs.join(covered, docs[key] == covered["key of the ranges"], "left").drop("key of the ranges")
    source = joined.withColumn("text and ranges", F.struct(F.col(text_column).cast("binary").alias("text"), "covered ranges"))

    def compute(rows: pa.Array) -> list[pa.Array]:
        removed, sizes, rests = [], [], []
        for row in rows:
            data, ranges = (row["text"].as_py() or b""), (row["covered ranges"].as_py() or [])
            runs: list[dict] = []
            for found in ranges:
                if runs and found["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], found["end"])
                else:
                    runs.append(dict(found))
            runs = [run for run in runs if not least_words or len(data[run["start"] : run["end"]].split()) >= least_words]
            edges = [0, *(x for run in runs for x in (run["start"], run["end"])), len(data)]
            removed.append(runs)
            sizes.append(len(data))
            rests.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(removed, kind), pa.array(sizes, pa.int64()), pa.array(rests, pa.binary())]

    added = "removed array<struct<start:int,end:int>>, n_bytes long, rest binary"
    return with_text_columns(source.drop("covered ranges", text_column), "text and ranges", added, compute, keep_text=False)
