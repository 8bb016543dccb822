"""Packing token sequences of bounded length, planned on the histogram of their lengths."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderflow.llm.batches import stored
from orderflow.llm.bpe import WORDS, _byte_names

#: Shares into which the pieces of one length are split while they are numbered.
SHARES = 1024


class LibraryEncoder:
    """Token ids of whole texts by a compiled library, from the content of a tokenizer file."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        value = {name: byte for byte, name in enumerate(_byte_names())}
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.ranks = {
            bytes(value[c] for c in name): i
            for name, i in loaded["model"]["vocab"].items()
            if name not in self.special
        }
        self.encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"encoding": None}

    def __call__(self, text: str) -> np.ndarray:
        if self.encoding is None:
            import tiktoken

            self.encoding = tiktoken.Encoding(
                "packing", pat_str=WORDS.pattern, mergeable_ranks=self.ranks, special_tokens=self.special
            )
        if any(map(text.__contains__, self.special)):
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        return self.encoding.encode_to_numpy(text)


def token_pieces(
    docs: DataFrame, definition: str, most: int = 2048, end: int = 0, key: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The token ids of every document, closed by id ``end``, in pieces of at most ``most``.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``token_ids``
    (little-endian unsigned 32-bit). Only the first piece of a document may be shorter than
    ``most``. A null or empty text is its closing id alone.
    """
    encode = LibraryEncoder(definition)
    out = StructType(
        [
            StructField(key, docs.schema[key].dataType),
            *(StructField(name, LongType()) for name in ("piece", "start", "length")),
        ]
    ).add("token_ids", "binary")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                owner, rows = [], []
                for k, text in enumerate(part.column(1).to_pylist()):
                    ids = np.append(encode(text or ""), end).astype("<u4")
                    cuts = [0, *range(len(ids) % most or most, len(ids) + 1, most)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        owner.append(k)
                        rows.append((piece, a, b - a, ids[a:b].tobytes()))
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner)), *columns], names=out.names)

    return docs.select(key, F.col(text_column).cast("string")).mapInArrow(run, out)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts of lengths.

    Returns slots (length, first rank, end rank, first sequence, offset): the pieces of a length
    with these ranks stand at ``offset`` of consecutive sequences. Sequences that are filled
    alike are one run, so the plan depends on the number of lengths, not of pieces.
    """
    rooms: list[int] = []  # ascending free space of open runs
    runs: dict[int, list[tuple[int, int]]] = {}  # free space: (first sequence, number of sequences)
    slots, sequences = [], 0

    def open_run(room: int, first: int, count: int) -> None:
        if room:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
                taken = min(count, end - rank)
                if taken < count:
                    open_run(room, first + taken, count - taken)
            else:
                # As many new sequences as the rest needs, each filled with this length alone.
                room, first = capacity, sequences
                taken = math.ceil((end - rank) / (capacity // length))
                sequences += taken
            slots.append((length, rank, rank + taken, first, capacity - room))
            open_run(room - length, first, taken)
            rank += taken
    return slots


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: the place of every piece in as few sequences as possible.

    The histogram of lengths (at most ``capacity`` rows) is planned on the driver. The pieces of
    a length are numbered in shares, so a length that many have isn't gathered, and take the slots
    that their numbers name. ``pieces`` must be stored rows: they are read twice and must be the
    same both times. Columns named like the new ones are replaced.
    """
    rows = pieces.drop("sequence_id", "offset")
    share = F.pmod(F.xxhash64(*(F.col(f"`{name}`") for name in rows.columns)), F.lit(SHARES))
    rows = rows.withColumn("_share", share)
    sizes = stored(rows.groupBy(F.col(length).alias("_length"), "_share").agg(F.count("*").alias("n")))
    counts = {r["_length"]: r["n"] for r in sizes.groupBy("_length").agg(F.sum("n").alias("n")).collect()}
    if counts and (max(counts) > capacity or min(counts) < 1):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    spark = pieces.sparkSession
    by_length: dict[int, list] = {}
    for size, rank, end, first, offset in plan_slots(counts, capacity):
        by_length.setdefault(size, []).append((rank, end, first, offset))
    plan = spark.sparkContext.broadcast({k: np.array(sorted(v)) for k, v in by_length.items()})

    before = Window.partitionBy("_length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_length", "_share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("places before"))
    own = Window.partitionBy(length, "_share").orderBy(F.xxhash64(*(F.col(f"`{n}`") for n in pieces.columns)))
    numbered = (
        rows.withColumn("_rank", F.row_number().over(own) - 1)
        .withColumnRenamed("_share", "_own")
        .join(offsets, (F.col(length) == F.col("_length")) & (F.col("_own") == F.col("_share")))
        .withColumn("_rank", F.col("_rank") + F.col("places before"))
        .select(*rows.drop("_share").columns, "_rank")
    )
    kept = numbered.columns[:-1]
    out = StructType([*numbered.drop("_rank").schema.fields]).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(kept.index(length)).to_numpy()
            ranks = batch.column(len(kept)).to_numpy()
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for size in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == size)
                slots = plan.value[size]
                slot = slots[np.searchsorted(slots[:, 0], ranks[own], "right") - 1]
                sequence[own] = slot[:, 2] + ranks[own] - slot[:, 0]
                offset[own] = slot[:, 3]
            columns = [*batch.columns[:-1], pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return numbered.mapInArrow(place, out)
