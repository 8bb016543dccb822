"""Exact top-k inner products by a three-phase uniform threshold."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import stored

#: Vectors and numbers in a block, and parts into which dimensions are split.
BLOCK = 4096
BLOCK_NUMBERS = 1 << 20
PARTS = 4
#: Vectors around which the others are gathered, and how many of these groups set a query's cutoff.
PIVOTS = 1024
NEAREST = 4
#: Numbers of the queries that are sent to all executors at a time.
SENT_NUMBERS = 1 << 22

_FOUND = "query_id long, vec_id long, score long"


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The positions of the ``k`` highest scores, ties to smaller ids."""
    at = np.arange(len(scores))
    if len(at) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(at) - k)[len(at) - k])
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _matrix(values: pa.Array, size: int) -> np.ndarray:
    """Whole numbers of all vectors as rows, with zeros behind shorter ones."""
    lengths = values.value_lengths().to_numpy()
    out = np.zeros((len(values), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = values.flatten().to_numpy()
    return out


def _products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, if they fit 64 bits and no number is beyond 2**40.

    Floating-point products are exact while they stay small, so large numbers are multiplied by parts.
    """
    most = [float(max(abs(int(z.min(initial=0))), int(z.max(initial=0)))) for z in (x, y)]
    if most[0] * most[1] * x.shape[1] < 2**53:
        return (x.astype(np.float64) @ y.T.astype(np.float64)).astype(np.int64)
    (a, b), (c, d) = ((z >> 20, z & 0xFFFFF) for z in (x, y))
    return (_products(a, c) << 40) + ((_products(a, d) + _products(b, c)) << 20) + _products(b, d)


def _reach(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each row of ``x``, a score that no row of ``y`` exceeds, from the centre and radius of ``y`` alone."""
    x, y = x.astype(np.float64), y.astype(np.float64)
    centre = y.mean(0)
    radius, length = (np.sqrt((z * z).sum(-1)) for z in (y - centre, x))
    # A little more makes up for rounding.
    return x @ centre + length * (radius.max() + 1e-9 * np.abs(y).sum(1).max()) + 1e-6


def likely_entries(x: np.ndarray, y: np.ndarray, cutoffs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each query (row of ``x``), the rows of ``y`` with a part score that reaches its share of the cutoff.

    Every row whose whole score reaches the cutoff is among them. Nothing is multiplied for a query that
    the block can't satisfy, nor in a part of the dimensions where no row can reach the share.
    """
    open_ = np.flatnonzero(_reach(x, y) >= cutoffs)
    likely = np.zeros((len(open_), len(y)), bool)
    for a, b in zip(np.array_split(x[open_], PARTS, 1), np.array_split(y, PARTS, 1), strict=True):
        share = cutoffs[open_] / PARTS
        some = np.flatnonzero(_reach(a, b) >= share)
        if len(some):
            likely[some] |= _products(a[some], b) >= share[some, None]
    for query, found in zip(open_.tolist(), likely, strict=True):
        if found.any():
            yield query, np.flatnonzero(found)


def _grouped(pivots: np.ndarray):
    """Add to every vector its nearest pivot, and the pivots with which its product is highest."""
    half = (pivots * pivots).sum(1) / 2

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = _matrix(batch.column(1), pivots.shape[1]).astype(np.float64) @ pivots.T
            near = pa.array((products - half).argmax(1).astype(np.int32))
            first = np.argsort(-products, 1, kind="stable")[:, :NEAREST].astype(np.int32)
            columns = [*batch.columns, near, pa.array(list(first), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "values", "asked", "near", "first"])

    return run


def _scored(queries, k: int, size: int, gather: bool):
    """The ``k`` best entries of each block for the queries sent.

    ``gather`` scores a query against all of its first groups; otherwise only likely entries are scored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, x, more = queries.value
        for batch in batches:
            for near, block in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = block.values.field("id").to_numpy()
                y = _matrix(block.values.field("values"), size)
                if gather:
                    some = np.flatnonzero((more == near).any(1))
                    entries = zip(some.tolist(), _products(x[some], y), strict=True)
                    entries = ((q, np.arange(len(ids)), scores) for q, scores in entries)
                else:
                    entries = ((q, at, _products(x[q : q + 1], y[at])[0]) for q, at in likely_entries(x, y, more))
                out = [(np.zeros(0, np.int64),) * 3]
                for q, at, scores in entries:
                    wanted = ids[at] != asked[q]
                    if not gather:
                        wanted &= scores >= more[q]
                    at, scores = at[wanted], scores[wanted]
                    best = _best(scores, ids[at], k)
                    out.append((np.full(len(best), asked[q]), ids[at][best], scores[best]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows, ties to smaller ids.

    ``vectors`` has ``id`` (long, unique) and ``values`` (whole numbers). Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``. Shorter vectors count as if zeros followed, so an empty one scores 0. Scores are
    exact 64-bit integers for components of up to 2**40. Rows without an id or values take no part.

    Vectors are stored once in blocks of neighbours and stay in place; queries are sent to them, a
    bounded number at a time. First the blocks nearest to a query list their best scores, and the
    k-th best of these is a safe cutoff. An entry whose total reaches it has a part of its
    dimensions that reaches an equal share of it, so the second pass collects only such entries and
    resolves their scores in full. Blocks too far away to hold one are skipped unmultiplied.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("id").cast("long"), F.col("values").cast("array<long>"), is_query.alias("asked"))
    rows = stored(rows.filter("id is not null and values is not null"))
    count, asked, size = rows.agg(F.count("*"), F.count_if("asked"), F.coalesce(F.max(F.size("values")), F.lit(0))).first()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    wanted = min(PIVOTS, math.isqrt(count) + 1, max(1, BLOCK_NUMBERS // max(1, size)))
    chosen = rows.select("values").orderBy(F.xxhash64("id")).limit(wanted).toArrow().column(0).combine_chunks()
    pivots = _matrix(chosen, size).astype(np.float64)
    schema = "id long, values array<long>, asked boolean, near int, first array<int>"
    grouped = stored(rows.mapInArrow(_grouped(pivots), schema))

    # Large groups fill several blocks.
    most = max(1, min(BLOCK, BLOCK_NUMBERS // max(1, size)))
    splits = grouped.groupBy("near").agg(F.ceil(F.count("*") / most).alias("splits"))
    blocks = grouped.join(splits, "near").groupBy("near", F.pmod(F.xxhash64("id"), "splits").alias("split"))
    blocks = stored(blocks.agg(F.collect_list(F.struct("id", "values")).alias("members")).select("near", "members"))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rounds = math.ceil(asked * max(1, size) / SENT_NUMBERS)
    found = []
    for number in range(rounds):
        mine = F.pmod(F.xxhash64("id"), F.lit(rounds)) == number
        part = grouped.filter("asked").filter(mine).select("id", "values", "first").toArrow().combine_chunks()
        if not part.num_rows:
            continue
        ids, values, first = (part.column(c).combine_chunks() for c in part.column_names)
        ids, x = ids.to_numpy(), _matrix(values, size)
        near = first.flatten().to_numpy().reshape(len(ids), -1)
        sent = spark.sparkContext.broadcast((ids, x, near))
        lists = blocks.mapInArrow(_scored(sent, k, size, gather=True), _FOUND).withColumn("rank", F.row_number().over(best))
        lowest = lists.filter(F.col("rank") == k).select("query_id", "score").toArrow()
        sent.unpersist()
        # With fewer entries than asked for, everything takes part.
        order = np.argsort(ids)
        cutoffs = np.full(len(ids), -math.inf)
        at = order[np.searchsorted(ids, lowest.column(0).to_numpy(), sorter=order)]
        cutoffs[at] = lowest.column(1).to_numpy()
        sent = spark.sparkContext.broadcast((ids, x, cutoffs))
        scores = blocks.mapInArrow(_scored(sent, k, size, gather=False), _FOUND).withColumn("rank", F.row_number().over(best))
        found.append(stored(scores.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")))
        sent.unpersist()
    return reduce(DataFrame.union, found)
