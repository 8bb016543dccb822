"""Words that are probably other spellings of a more frequent word, one edit away.

Two words one edit apart share their first half or their last half. Words with an equal half
are brought together, and a scan of their sorted list finds the pairs: rows of the edit matrix that
belong to letters shared with the word before are reused, and a range of words is skipped once the
letters that they share are more than one edit away.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import stored

LAST = chr(0x10FFFF)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column | str) -> Column:
    """The runs of Latin letters in a text, with only A to Z in lower case; none for null."""
    lowered = F.translate(text, CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def near_words(words: list[str], shared: int) -> Iterator[tuple[int, int]]:
    """Pairs of places of words exactly one edit apart. ``words`` is sorted, distinct and equal in ``shared`` letters.

    The edit matrix of a word and a listed one is kept to the three diagonals that matter.
    """
    for place, word in enumerate(words):
        size = len(word)
        ends = word + "\0\0"
        # rows[d]: edits from d letters of the listed word to d-1, d and d+1 letters of the word.
        rows = [(1, 0, 1)] * (shared + 1)
        before, at = word, place + 1
        while at < len(words):
            listed = words[at]
            depth = shared
            while depth < len(rows) - 1 and depth < len(listed) and listed[depth] == before[depth]:
                depth += 1
            del rows[depth + 1 :]
            low, same, high = rows[depth]
            while depth < len(listed):
                letter = listed[depth]
                new_low = min(low + (depth < 1 or ends[min(depth - 1, size)] != letter), same + 1)
                new_same = min(same + (ends[min(depth, size)] != letter), high + 1, new_low + 1)
                high = min(high + (ends[min(depth + 1, size)] != letter), new_same + 1)
                low, same = new_low, new_same
                depth += 1
                rows.append((low, same, high))
                if low > 1 and same > 1 and high > 1:
                    break
            before = listed
            if low > 1 and same > 1 and high > 1:
                at = bisect_left(words, listed[:depth] + LAST, at + 1)
                continue
            if abs(size - len(listed)) < 2 and (low, same, high)[size - len(listed) + 1] == 1:
                yield place, at
            at += 1


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words in rows that come sorted by least length, side, half and word; each pair both ways."""

    def solved(group: tuple, words: list[str], counts: list[int]) -> pa.RecordBatch:
        least, back, half = group
        out = []
        for a, b in near_words(words, len(half)):
            # Words of other lengths meet elsewhere, and so do those whose first halves are equal too.
            if min(len(words[a]), len(words[b])) == least:
                one, other = (words[a][::-1], words[b][::-1]) if back else (words[a], words[b])
                if not back or one[: least // 2] != other[: least // 2]:
                    out += [(one, other, counts[b]), (other, one, counts[a])]
        columns = list(zip(*out, strict=True)) or [(), (), ()]
        types = (pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["word", "near", "near_n"])

    group, words, counts = None, [], []
    for batch in batches:
        for *key, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != group:
                if len(words) > 1:
                    yield solved(group, words, counts)
                group, words, counts = key, [], []
            words.append(word)
            counts.append(n)
    if len(words) > 1:
        yield solved(group, words, counts)


def near_pairs(counts: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, each both ways.

    ``counts`` has distinct ``word`` of two letters or more and ``n``. Returns ``word``, ``near`` and ``near_n``.
    A group shares half of its letters and its length, so its size is bounded by the spellings of the other half.
    """
    size = F.length("word")
    # A pair meets by the length of its shorter word, which is a word's own or one less.
    rows = counts.select("word", "n", F.explode(F.array(size - 1, size)).alias("least")).filter("least > 1")
    half = F.floor(F.col("least") / 2).cast("int")
    rest = F.reverse("word").alias("word")
    sides = [
        rows.select("least", F.lit(False).alias("back"), F.substring("word", F.lit(1), half).alias("half"), "word", "n"),
        rows.select("least", F.lit(True).alias("back"), F.substring(F.reverse("word"), F.lit(1), F.col("least") - half).alias("half"), rest, "n"),
    ]
    key = ["least", "back", "half"]
    grouped = sides[0].union(sides[1]).repartition(*key).sortWithinPartitions(*key, "word")
    return grouped.mapInArrow(_pairs, "word string, near string, near_n long")


def spelling_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """For each word its most frequent near word, if that is ``times`` as frequent, and the end of that chain.

    ``counts`` has distinct ``word`` and ``n``. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and
    ``form_n``. Ties go to the word that comes first by code points; a word without a form is its own root.
    """
    counts = stored(counts.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = counts.join(near, "word", "left")
    enough = -F.col("best.less") >= times * F.col("n")
    found = stored(
        found.select(
            "word",
            F.when(enough, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, -F.col("best.less")).alias("form_n"),
        )
    )
    # Counts grow along a chain, so it ends; each round doubles the steps taken.
    chains = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        chains = stored(chains)
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if chains.join(further, "root", "left_semi").isEmpty():
            break
        chains = chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    rooted = found.join(chains, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_groups(words: DataFrame, letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """``spelling_variants`` of the words in a column ``word`` that have so many letters and occur ``least`` times."""
    counts = words.filter(F.length("word") >= letters).groupBy("word").agg(F.count("*").alias("n"))
    return spelling_variants(counts.filter(F.col("n") >= least), times)
