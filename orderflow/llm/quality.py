"""Quality rules for documents: exact text statistics and robust outliers per language and source."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import in_few_parts, stored, with_text_columns
from orderflow.llm.text import Hashes, mix, owners, rolling, text_slices, word_spans

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_echo_words long"
#: Transformed statistics that are compared within a language and source.
FEATURES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "echo_share")
#: Least spread of each feature, so that a feature that hardly varies doesn't reject by rounding.
FLOORS = (0.5, 0.5, 0.02, 0.1, 0.08, 0.05)
#: Documents that a group's wider estimate counts for: its language's, and for that the one of all documents.
WIDER = 20
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their group, and which come after an equal one."""
    keys = mix(hashes + mix(groups.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    later[order] = same[:-1]
    twice[order] = same[:-1] | same[1:]
    return twice, later


def text_statistics(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """The columns of ``STATISTICS`` for the documents of one slice."""
    count = len(offsets) - 1
    if not len(data):
        return [np.zeros(count, np.int64)] * 7

    def per_document(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])

    starts, ends, bounds = word_spans(data, offsets)
    hashes = Hashes(data)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    lengths = np.concatenate(([0], np.cumsum(points[ends] - points[starts])))

    # Lines end at a line feed or with the document; those without a word don't count.
    feeds = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], feeds + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    owner = np.searchsorted(offsets, line_starts, "right") - 1
    _, again = _repeated(owner, hashes.spans(line_starts, line_ends))

    words = hashes.spans(starts, ends)
    grams = rolling(words, width)
    owner_of_word = owners(bounds)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(grams):
        inside = owner_of_word[: len(grams)] == owner_of_word[width - 1 :]
        at = np.flatnonzero(inside)
        twice, _ = _repeated(owner_of_word[at], grams[at])
        np.add.at(covered, at[twice], 1)
        np.add.at(covered, at[twice] + width, -1)
    echoes = (words[1:] == words[:-1]) & (owner_of_word[1:] == owner_of_word[:-1])
    repeats = np.concatenate(([0], np.cumsum(np.cumsum(covered[:-1]) > 0)))
    return [
        np.diff(bounds),
        np.diff(lengths[bounds]),
        per_document(_SYMBOL[data]),
        np.bincount(owner[again], minlength=count),
        np.diff(repeats[bounds]),
        np.bincount(owner, minlength=count),
        np.bincount(owner_of_word[1:][echoes], minlength=count),
    ]


def with_statistics(docs: DataFrame, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Add exact statistics of each whole text; a null text has zeros."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = [text_statistics(data, offsets) for _, data, offsets in text_slices(texts)]
        return [pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*parts, strict=True)]

    return with_text_columns(docs, text_column, STATISTICS, compute, keep_text)


def _features() -> list:
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [
        F.log1p("n_words"),
        F.col("word_chars") / words,
        F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_echo_words") / words),
    ]


def _levels(rows: DataFrame, *columns) -> DataFrame:
    """Aggregates of each language and source (``own``), of its language (``language``) and of all rows (``all``)."""
    found = rows.rollup("lang", "source").agg(F.grouping_id().alias("level"), F.struct(*columns).alias("own"))
    found = stored(in_few_parts(found))
    languages = found.filter("level = 1").select(F.col("lang").alias("_l"), F.col("own").alias("language"))
    groups = found.filter("level = 0").drop("level").join(languages, F.col("lang").eqNullSafe(F.col("_l"))).drop("_l")
    return groups.crossJoin(F.broadcast(found.filter("level = 3").select(F.col("own").alias("all"))))


def _blended(value) -> F.Column:
    """``value`` of a level's aggregates, each level weighted by its ``n`` against the wider one."""
    found = value(F.col("all"))
    for level in (F.col("language"), F.col("own")):
        found = (level["n"] * value(level) + WIDER * found) / (level["n"] + WIDER)
    return found


def _estimate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blended centre and inverse scatter of each group from the sums of its levels; one row for each group."""
    size = len(FEATURES)
    floor = np.diag(np.square(FLOORS))
    upper = np.triu_indices(size)
    for batch in batches:
        centres, inverses = [], []
        for levels in zip(*(batch.column(name).to_pylist() for name in ("all", "language", "own")), strict=True):
            centre, scatter, wider = np.zeros(size), np.zeros((size, size)), 0
            for level in levels:
                n, sums, products = level["n"], np.array(level["sums"]), np.zeros((size, size))
                products[upper] = level["products"]
                products = products + np.triu(products, 1).T - np.outer(sums, sums) / max(n, 1)
                centre = (sums + wider * centre) / max(n + wider, 1)
                scatter = (products + wider * scatter) / max(n + wider, 1)
                wider = WIDER
            centres.append(centre.tolist())
            inverses.append(np.linalg.inv(scatter + floor).ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), batch.column("source"), pa.array(centres), pa.array(inverses)],
            names=["lang", "source", "centre", "inverse"],
        )


def with_distances(documents: DataFrame, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Add ``distance``: the squared robust Mahalanobis distance within language and source.

    Minimum covariance determinant by concentration steps over all rows: beginning at the
    medians, each step keeps the ``share`` of a group's rows that lie nearest and estimates
    centre and scatter from them anew. Medians, the limit of what is near, centres and scatters
    are blended with those of the language and of all documents, which count as ``WIDER`` rows:
    a small group is judged by the wider estimate, a large one by its own. Groups meet only as
    sums, so none is gathered in a task. Null languages and sources are groups of their own.
    ``documents`` must be stored rows, as they are read again for every step.
    """
    size = len(FEATURES)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    rows = documents.withColumn("x", F.array(*_features()))

    def matched(left: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
        groups = groups.select(F.col("lang").alias("_l"), F.col("source").alias("_s"), *columns)
        same = F.col("lang").eqNullSafe(F.col("_l")) & F.col("source").eqNullSafe(F.col("_s"))
        return left.join(groups, same, "left").drop("_l", "_s")

    def joined(estimates: DataFrame) -> DataFrame:
        found = matched(rows, estimates, "centre", "inverse")
        apart = [F.col("x")[i] - F.col("centre")[i] for i in range(size)]
        terms = [apart[i] * apart[j] * F.col("inverse")[i * size + j] for i in range(size) for j in range(size)]
        return found.withColumn("distance", sum(terms[1:], terms[0])).drop("centre", "inverse")

    n = F.count("*").alias("n")
    medians = _levels(rows, n, *(F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"x{i}") for i in range(size)))
    start = np.linalg.inv(np.diag(np.square(FLOORS))).ravel().tolist()
    estimates = medians.select(
        "lang",
        "source",
        F.array(*(_blended(lambda level, i=i: level[f"x{i}"]) for i in range(size))).alias("centre"),
        F.array(*map(F.lit, start)).alias("inverse"),
    )
    for _ in range(steps):
        near = joined(estimates)
        limits = _levels(near, n, F.percentile_approx("distance", share, 1000).alias("most"))
        limits = limits.withColumn("most", _blended(lambda level: level["most"]))
        # A group may have no near row at all; it still needs its estimate.
        near = matched(near, limits, "most").withColumn("near", (F.col("distance") <= F.col("most")).cast("double"))
        sums = _levels(
            near,
            F.sum("near").alias("n"),
            F.array(*(F.sum(F.col("near") * F.col("x")[i]) for i in range(size))).alias("sums"),
            F.array(*(F.sum(F.col("near") * F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).alias("products"),
        )
        # Stored, so that a step doesn't repeat the steps before it.
        estimates = stored(
            sums.mapInArrow(_estimate, "lang string, source string, centre array<double>, inverse array<double>")
        )
    return joined(estimates).drop("x")


def judge_quality(
    docs: DataFrame, cutoff: float = 60.0, key: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Statistics and verdict for every document: ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules with fewer than ten words, or if more than a fifth of its
    words lie in repeated five-word windows. Others are dropped if their squared distance from
    their language and source exceeds ``cutoff``; small groups are judged by wider ones.
    """
    narrow = docs.select(key, text_column, "lang", "source")
    measured = stored(with_statistics(narrow, text_column, keep_text=False))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        with_distances(measured)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(math.inf)) <= cutoff))
    )
