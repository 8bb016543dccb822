"""Language of words and documents by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.batches import stored, with_text_columns
from orderflow.llm.text import Hashes, text_slices, word_spans

#: Documents that a model is fitted on, shared evenly by the languages; what each language may always
#: have; and words taken from each document.
SAMPLE_DOCUMENTS = 3000
LANGUAGE_DOCUMENTS = 50
SAMPLE_WORDS = 64
#: Characters taken at most, which matters for texts without spaces.
SAMPLE_CHARACTERS = 2048
#: Words in one chain; a longer text is several chains.
CHAIN = 64
_BUCKETS = 1 << 16


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as in ``word_spans``, but long runs of scripts without spaces in units of 6 to 12 bytes.

    Those scripts have three bytes or more to a character. The features of a unit cover all its bytes.
    """
    starts, ends, bounds = word_spans(data, offsets)
    if not len(starts):
        return starts, ends, bounds
    wide = np.concatenate(([0], np.cumsum(data >= 0xE0)))
    sizes = ends - starts
    parts = np.where((sizes > 12) & (6 * (wide[ends] - wide[starts]) >= sizes), -(-sizes // 9), 1)
    before = np.concatenate(([0], np.cumsum(parts)))
    number = np.arange(before[-1]) - np.repeat(before[:-1], parts)
    cuts = np.repeat(starts, parts) + number * np.repeat(sizes, parts) // np.repeat(parts, parts)
    for _ in range(3):  # on to the next character's first byte
        cuts += (number > 0) & (data[cuts] & 0xC0 == 0x80)
    behind = np.append(cuts[1:], 0)
    behind[before[1:] - 1] = ends
    return cuts, behind, before[bounds]


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Feature numbers of every word: itself (lexicon), prefixes and suffixes, and inner three-byte grams."""
    hashes = Hashes(data, lower=True)
    spans = [(starts, ends)]
    for size in (1, 2, 3, 4):
        spans += [(starts, np.minimum(starts + size, ends)), (np.maximum(ends - size, starts), ends)]
    for place in range(1, 6):
        first = np.minimum(starts + place, ends)
        spans.append((first, np.minimum(first + 3, ends)))
    columns = [
        (hashes.spans(a, b) + np.uint64(k)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48) for k, (a, b) in enumerate(spans)
    ]
    return np.stack(columns, 1).astype(np.int64)


def _marginals(emissions: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal length: label marginals and expected transitions."""
    scores = np.exp(emissions - emissions.max(2, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(scores), np.ones_like(scores)
    forward[:, 0] = scores[:, 0] / scores[:, 0].sum(1, keepdims=True)
    for t in range(1, scores.shape[1]):
        now = forward[:, t - 1] @ step * scores[:, t]
        forward[:, t] = now / now.sum(1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        now = (backward[:, t + 1] * scores[:, t + 1]) @ step.T
        backward[:, t] = now / now.sum(1, keepdims=True)
    both = forward * backward
    ahead = scores[:, 1:] * backward[:, 1:]
    before = forward[:, :-1] / (forward[:, :-1] @ step * ahead).sum(2, keepdims=True)
    labels = scores.shape[2]
    return both / both.sum(2, keepdims=True), step * (before.reshape(-1, labels).T @ ahead.reshape(-1, labels))


class LanguageModel:
    """Weights of word features and of transitions between the languages of neighbouring words."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((_BUCKETS, len(labels)), np.float32)
        self.transitions = np.zeros((len(labels), len(labels)), np.float32)

    def fit(self, texts: Iterable[tuple[str, str]], steps: int = 40, seed: int = 5) -> LanguageModel:
        """Learn from (text, language) pairs; half of the chains switch from one text to another."""
        random = np.random.default_rng(seed)
        half, parts, gold = CHAIN // 2, [], []
        for text, label in texts:
            data = np.frombuffer(text.encode(), np.uint8)
            starts, ends, _ = units(data, np.array([0, len(data)]))
            if len(starts):
                first = int(random.integers(0, max(1, len(starts) - SAMPLE_WORDS + 1)))
                chosen = np.resize(np.arange(first, min(len(starts), first + SAMPLE_WORDS)), SAMPLE_WORDS)
                found = word_features(data, starts[chosen], ends[chosen])
                parts += [found[:half], found[half:]]
                gold += [self.labels.index(label)] * 2
        if not parts:
            return self
        order = np.arange(len(parts))
        order[1::4] = random.permutation(order[1::4])
        features = np.stack([parts[k] for k in order]).reshape(-1, CHAIN, parts[0].shape[1])
        truth = np.eye(len(self.labels), dtype=np.float32)[np.repeat(np.array(gold)[order], half)].reshape(len(features), CHAIN, -1)
        seen = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        flat = features.reshape(-1)
        squares = np.full_like(self.weights, 1e-6)
        for _ in range(steps):
            emissions = sum(self.weights[features[:, :, k]] for k in range(features.shape[2]))
            found, pairs = _marginals(emissions, self.transitions)
            errors = np.repeat((truth - found).reshape(-1, len(self.labels)), features.shape[2], 0)
            slope = np.stack([np.bincount(flat, e, _BUCKETS) for e in errors.T], 1) / len(features) - 1e-5 * self.weights
            squares += slope**2
            self.weights += (0.2 * slope / np.sqrt(squares)).astype(np.float32)
            self.transitions += ((seen - pairs) / seen.sum()).astype(np.float32)
        return self

    def word_marginals(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of every language for every word, and the documents' bounds in words."""
        starts, ends, bounds = units(data, offsets)
        if not len(starts):
            return np.zeros((0, len(self.labels)), np.float32), bounds
        features = word_features(data, starts, ends)
        emissions = self.weights[features[:, 0]]
        for column in features.T[1:]:
            emissions = emissions + self.weights[column]
        # Each document begins a chain of its own; missing words at a chain's end say nothing.
        counts = np.diff(bounds)
        chains = -(-counts // CHAIN)
        first = np.concatenate(([0], np.cumsum(chains)[:-1])) * CHAIN
        places = np.arange(len(starts)) + np.repeat(first - bounds[:-1], counts)
        padded = np.zeros((int(chains.sum()) * CHAIN, len(self.labels)), np.float32)
        padded[places] = emissions
        found = np.concatenate(
            [_marginals(part, self.transitions)[0] for part in np.array_split(padded.reshape(-1, CHAIN, len(self.labels)), -(-len(padded) // (CHAIN * 2048)))]
        )
        return found.reshape(-1, len(self.labels))[places], bounds


def fit_languages(labelled: DataFrame, most: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit a model on rows of ``text`` and ``lang``: of every language, the texts with the lowest hashes.

    Each language has an even share of ``most`` rows, or ``LANGUAGE_DOCUMENTS`` if that is more, so
    every labelled language is learned from a table of any size. Only a run of words from anywhere
    in each chosen text reaches the fit, and copies count once.
    """
    rows = labelled.filter("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("drawn"))
    texts = stored(rows.select("lang", "drawn").distinct().groupBy("lang").agg(F.count("*").alias("texts")))
    each = max(LANGUAGE_DOCUMENTS, most // max(1, texts.count()))
    # About twice as many as are needed, so that few rows of a language meet.
    share = F.least(F.lit(1.0), 2 * each / F.col("texts"))
    place = F.pmod("drawn", F.lit(1 << 30))
    words = F.split("text", r"[\x20\x09-\x0D]+")
    first = F.pmod(F.xxhash64("drawn"), F.greatest(F.lit(1), F.size(words) - SAMPLE_WORDS + 1)) + 1
    run = F.array_join(F.slice(words, first.cast("int"), SAMPLE_WORDS), " ")
    start = F.pmod(F.xxhash64("drawn"), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARACTERS + 1)) + 1
    chosen = rows.join(F.broadcast(texts), "lang").filter(place < share * (1 << 30)).select("drawn", run.alias("text"), "lang")
    chosen = chosen.withColumn("text", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARACTERS)))
    lowest = Window.partitionBy("lang").orderBy(place, "drawn")
    rows = chosen.distinct().withColumn("rank", F.row_number().over(lowest)).filter(F.col("rank") <= each)
    rows = rows.orderBy("drawn", "lang").collect()
    return LanguageModel(sorted({row.lang for row in rows})).fit([(row.text, row.lang) for row in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``: the language most words of the whole text have, and its share.

    Texts without letters, null and empty ones too, are ``und`` with score 0.
    """
    if not model.labels:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)}).drop(text_column)

    def compute(texts: pa.Array) -> list[pa.Array]:
        languages, scores = [], []
        for _, data, offsets in text_slices(texts):
            words, bounds = model.word_marginals(data, offsets)
            sums = np.concatenate((np.zeros((1, len(model.labels))), np.cumsum(words, 0, dtype=np.float64)))[bounds]
            shares = np.diff(sums, axis=0) / np.maximum(np.diff(bounds), 1)[:, None]
            languages += [model.labels[k] for k in shares.argmax(1)]
            scores += np.clip(shares.max(1), 0, 1).tolist()
        return [pa.array(languages), pa.array(scores, pa.float64())]

    letters = docs.withColumn("_letters", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    found = with_text_columns(letters, text_column, "lang_pred string, score double", compute, keep_text=False)
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("_letters"), F.col("lang_pred")).otherwise("und"),
            "score": F.when(F.col("_letters"), F.col("score")).otherwise(0.0),
        }
    ).drop("_letters")
