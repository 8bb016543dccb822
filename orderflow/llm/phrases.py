"""Phrases whose words occur together unusually often, by levelwise counting with tries.

A phrase of k + 1 words can only be frequent if its first k words are. So frequent phrases are
grown a word at a time: a double-array trie of the phrases found so far is broadcast, the states of
all text positions advance together, and what follows the positions that reach an accepting state
makes the next candidates. A last pass counts all candidates by their accepting states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import stored
from orderflow.llm.text import Hashes, mix, owners, text_slices, word_spans

#: Phrases in one trie. More of them are dealt to several tries, each with a pass of its own.
TRIE_PHRASES = 1_000_000
#: Keys that a task gathers before it adds up equal ones.
GATHERED = 1 << 21
MOST_WORDS = 4
#: Counts that travel as one array.
BLOCK = 1 << 13

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[9, 32]] = True


class PhraseTrie:
    """A double-array trie: state ``s`` goes to ``base[s] + symbol`` if ``check`` there is ``s``.

    ``phrases`` has a row of word hashes for each phrase, padded with zeros. ``item`` is the row
    that a state accepts, or -1. The first word's number names a state by itself; every further word
    takes three symbols, its number's digits, so that the children of a state stand close together.
    """

    def __init__(self, phrases: np.ndarray):
        self.words = np.unique(phrases[phrases != 0])
        count = len(self.words)
        self.digit = max(2, int(np.ceil(count ** (1 / 3) + 1e-6)))
        codes = np.searchsorted(self.words, phrases)
        self.base = np.zeros(count, np.int32)
        self.check = np.full(count, -1, np.int32)
        random = np.random.default_rng(len(phrases))
        states = codes[:, 0].copy()
        for depth in range(1, phrases.shape[1]):
            live = np.flatnonzero(phrases[:, depth])
            for symbols in self._digits(codes[live, depth]):
                edges, place = np.unique(states[live] * self.digit + symbols, return_inverse=True)
                if len(edges):
                    states[live] = self._place(*np.divmod(edges, self.digit), random)[place.ravel()]
        self.item = np.full(len(self.check), -1, np.int32)
        self.item[states] = np.arange(len(phrases))

    def _digits(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        for unit in (self.digit**2, self.digit, 1):
            yield codes // unit % self.digit

    def _place(self, parents: np.ndarray, symbols: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """Give every parent a base at which the places of all its children are free; returns these places."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(first, len(parents)))
        order = np.argsort(-sizes, kind="stable")
        # Large families get a stretch of their own, whose gaps smaller ones fill.
        large = order[sizes[order] * 8 >= self.digit]
        self.base[parents[first[large]]] = len(self.check) + self.digit * np.arange(len(large))
        self._grow(self.digit * (len(large) + 2))
        own = self.base[parents] > 0
        self.check[self.base[parents[own]] + symbols[own]] = parents[own]
        order = order[len(large) :]
        while len(order):
            # Families of similar size try together; one that meets another tries again.
            now = order[sizes[order] * 2 >= sizes[order[0]]]
            order = order[len(now) :]
            low = len(self.words)
            while len(now):
                own = sizes[now]
                family = np.repeat(np.arange(len(now)), own)
                edge = first[now][family] + np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
                bases = random.integers(low, len(self.check) - self.digit, len(now))
                slots = bases[family] + symbols[edge]
                free = np.zeros(len(slots), bool)
                free[np.unique(slots, return_index=True)[1]] = True
                placed = np.bincount(family[free & (self.check[slots] < 0)], minlength=len(now)) == own
                self.base[parents[first[now[placed]]]] = bases[placed]
                self.check[slots[placed[family]]] = parents[edge[placed[family]]]
                now = now[~placed]
                if placed.mean() < 0.2:
                    # The array is too full for families of this size: the rest of them go behind it.
                    low = len(self.check)
                    self._grow(3 * int(own.sum()) + 2 * self.digit)
        return self.base[parents] + symbols

    def _grow(self, more: int) -> None:
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.check = np.append(self.check, np.full(more, -1, np.int32))

    def matches(self, words: np.ndarray, joined: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the positions where a phrase of that length starts, and its items.

        ``joined`` says of each word whether the next one belongs to the same piece of text.
        """
        codes = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[codes] == words
        at = np.flatnonzero(known)
        states = codes[at]
        length = 1
        while len(at):
            items = self.item[states]
            accepted = items >= 0
            yield length, at[accepted], items[accepted]
            on = joined[at + length - 1]
            at, states = at[on], states[on]
            on = known[at + length] & (self.base[states] > 0)
            at, states = at[on], states[on]
            symbols = np.stack(list(self._digits(codes[at + length])))
            for step in range(len(symbols)):
                targets = self.base[states] + symbols[step]
                on = self.check[targets] == states
                at, states, symbols = at[on], targets[on], symbols[:, on]
            length += 1


def _language_seed(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Slices of a batch of (language, text): bytes, word starts and ends, hashes, joints and rows.

    Hashes differ by language and are never 0.
    """
    languages = batch.column(0).dictionary_encode()
    seeds = np.array([_language_seed(x) for x in languages.dictionary.to_pylist()], np.uint64)
    own = languages.indices.to_numpy(zero_copy_only=False)
    for row, data, offsets in text_slices(batch.column(1)):
        starts, ends, bounds = word_spans(data, offsets, _GAPS)
        if not len(starts):
            continue
        rows = row + owners(bounds)
        words = mix(Hashes(data, lower=True).spans(starts, ends) ^ seeds[own[rows]]) | np.uint64(1)
        breaks = np.concatenate(([0], np.cumsum(_BREAKS[data], dtype=np.int64)))
        joined = np.zeros(len(starts), bool)
        joined[:-1] = (breaks[starts[1:]] == breaks[ends[:-1]]) & (rows[1:] == rows[:-1])
        yield data, starts, ends, words, joined, rows


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for data, starts, ends, words, _, rows in _texts(batch):
            found, first, counts = np.unique(words, return_index=True, return_counts=True)
            whole = data.tobytes()
            spans = zip(starts[first].tolist(), ends[first].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([languages[k] for k in rows[first].tolist()], pa.string()),
                    pa.array([whole[a:b].lower().decode() for a, b in spans], pa.string()),
                    pa.array(found.view(np.int64)),
                    pa.array(counts, pa.int64()),
                ],
                names=["lang", "word", "hash", "n"],
            )


def _added_up(keys: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of equal keys, so many at a time as fit in memory."""

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts.astype(np.int32))], names=["key", "n"])

    parts, size = [], 0
    for part in keys:
        parts.append(part)
        size += len(part)
        if size >= GATHERED:
            yield counted(parts)
            parts, size = [], 0
    if size:
        yield counted(parts)


def _tries(phrases: DataFrame, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, PhraseTrie]]:
    """Phrases in groups of bounded size: their ids, their word hashes and their trie."""
    groups = -(-phrases.count() // TRIE_PHRASES)
    for group in range(groups):
        own = phrases.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group)
        table = own.select("id", *(F.get("words", k).alias(f"w{k}") for k in range(words))).toArrow()
        if table.num_rows:
            columns = [c.fill_null(0).to_numpy() for c in table.columns]
            hashes = np.stack(columns[1:], 1).view(np.uint64)
            yield columns[0], hashes, PhraseTrie(hashes)


def _extended(texts: DataFrame, phrases: DataFrame, words: DataFrame, length: int, least: int) -> DataFrame:
    """Phrases of one word more that may occur ``least`` times: their first words do, and the sum says so.

    The added word travels as half of its hash, so sums can only be too high.
    """
    found, sent = [], []
    for _, hashes, trie in _tries(phrases, length):
        shared = texts.sparkSession.sparkContext.broadcast((trie, hashes.view(np.int64)))
        sent.append(shared)

        def following(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            def keys() -> Iterator[np.ndarray]:
                for batch in batches:
                    for _, _, _, words, joined, _ in _texts(batch):
                        for size, at, items in shared.value[0].matches(words, joined):
                            if size == length:
                                on = joined[at + length - 1]
                                after = words[at[on] + length] >> np.uint64(32)
                                yield items[on].astype(np.int64) << 32 | after.astype(np.int64)

            return _added_up(keys())

        def resolved(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).to_numpy()
                first = shared.value[1][keys >> 32]
                lists = pa.ListArray.from_arrays(np.arange(0, first.size + 1, length, dtype=np.int32), pa.array(first.ravel()))
                yield pa.RecordBatch.from_arrays([lists, pa.array(keys & 0xFFFFFFFF)], names=["first", "half"])

        sums = texts.mapInArrow(following, "key long, n int").groupBy("key").agg(F.sum("n").alias("n"))
        found.append(sums.filter(F.col("n") >= least).select("key").mapInArrow(resolved, "first array<long>, half long"))
    if not found:
        return phrases.limit(0)
    halves = words.select(F.shiftrightunsigned("hash", 32).alias("half"), "hash")
    longer = reduce(DataFrame.union, found).join(halves, "half").select(F.concat("first", F.array("hash")).alias("words"))
    longer = stored(longer.select(F.xxhash64("words").alias("id"), "words"))
    for shared in sent:
        shared.destroy()
    return longer


def _counted(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each phrase occurs, overlaps included: ``id`` and ``f``.

    Every task counts all accepting states of its texts; the counts travel and are summed as arrays.
    """
    parts, sent = [], []
    for ids, _, trie in _tries(phrases, MOST_WORDS):
        shared = texts.sparkSession.sparkContext.broadcast((ids, trie))
        sent.append(shared)

        def accepted(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, trie = shared.value
            counts = np.zeros(len(ids), np.int64)
            for batch in batches:
                for _, _, _, words, joined, _ in _texts(batch):
                    for _, _, items in trie.matches(words, joined):
                        counts += np.bincount(items, minlength=len(ids))
            for block in range(0, len(counts), BLOCK):
                part = counts[block : block + BLOCK].tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([part])], names=["block", "counts"])

        def summed(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            def finished(block: int, total: np.ndarray) -> pa.RecordBatch:
                there = np.flatnonzero(total)
                return pa.RecordBatch.from_arrays([pa.array(shared.value[0][block + there]), pa.array(total[there])], names=["id", "f"])

            last, total = None, None
            for batch in batches:
                for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    if block != last and last is not None:
                        yield finished(last, total)
                    counts = np.frombuffer(part, np.int64)
                    total = counts + (total if block == last else 0)
                    last = block
            if last is not None:
                yield finished(last, total)

        counts = texts.mapInArrow(accepted, "block long, counts binary").repartition("block").sortWithinPartitions("block")
        parts.append(counts.mapInArrow(summed, "id long, f long"))
    counts = stored(reduce(DataFrame.union, parts))
    for shared in sent:
        shared.destroy()
    return counts


def count_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Occurrences of all phrases of up to four words that occur ``least`` times in a language.

    ``docs`` has ``lang`` and ``text``. ASCII letters are lower-cased, words end at blanks and
    phrases at ``.,;:!?`` and line ends. Returns ``lang``, ``phrase`` (a list of words) and ``f``,
    and a table of all words a language has: ``lang`` and ``n``. A null language is ``und``, a
    null text empty.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words = texts.mapInArrow(_word_counts, "lang string, word string, hash long, n long")
    words = stored(words.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")))
    frequent = words.filter(F.col("n") >= least)

    levels = [frequent.select(F.col("hash").alias("id"), F.array("hash").alias("words"))]
    for length in range(1, MOST_WORDS):
        levels.append(_extended(texts, levels[-1], frequent, length, least))
    phrases = reduce(DataFrame.union, levels)
    if phrases.isEmpty():
        counts = phrases.select("id", F.lit(0).cast("long").alias("f"))
    else:
        counts = _counted(texts, phrases).filter(F.col("f") >= least)

    spelled = phrases.join(counts, "id").select("id", "f", F.posexplode("words").alias("place", "hash"))
    spelled = spelled.join(frequent.select("hash", "lang", "word"), "hash").groupBy("id", "lang", "f")
    in_order = F.sort_array(F.collect_list(F.struct("place", "word"))).getField("word")
    return spelled.agg(in_order.alias("phrase")).drop("id"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def score_phrases(phrases: DataFrame, share: int = 80) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut.

    A cut after the first k words scores ``2000000 * a / (l + r)``, rounded down, where a, l and r count the
    phrase and its two parts. Phrases go that lie inside a longer one with ``share`` percent of
    their occurrences. Returns ``lang``, ``phrase`` (joined by spaces), ``a``, ``l``, ``r`` and ``score``.
    """

    def text(words) -> F.Column:
        return F.array_join(words, " ")

    size = F.size("phrase")
    known = stored(phrases)
    whole = known.filter(size > 1).select("lang", "phrase", text("phrase").alias("whole"), F.col("f").alias("a"))
    parts = known.select("lang", text("phrase").alias("part"), "f")

    cuts = whole.select("lang", "phrase", "whole", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "whole", "a", "k", text(F.slice("phrase", 1, F.col("k"))).alias("first"),
        text(F.slice("phrase", F.col("k") + 1, size)).alias("rest"),
    )
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "whole", "a").agg(weakest)

    starts = whole.filter(size > 2).withColumn("start", F.explode(F.sequence(F.lit(1), size - 1)))
    inner = starts.withColumn("n", F.explode(F.sequence(F.lit(2), F.greatest(F.lit(2), size - F.col("start") + 1))))
    inner = inner.filter((F.col("n") < size) & (F.col("start") + F.col("n") <= size + 1))
    inner = inner.select("lang", text(F.slice("phrase", F.col("start"), F.col("n"))).alias("whole"), "a")
    longer = inner.groupBy("lang", "whole").agg(F.max("a").alias("most"))
    apart = scored.join(longer, ["lang", "whole"], "left")
    apart = apart.filter(F.coalesce(100 * F.col("most").cast("decimal(20,0)") < share * F.col("a").cast("decimal(20,0)"), F.lit(True)))
    return apart.select("lang", F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", F.col("cut.score").alias("score"))


def collocations(docs: DataFrame, least: int = 30, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language by score, with their rank and the language's word count ``n``."""
    phrases, totals = count_phrases(docs, least)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrases).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
