"""Byte-level byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Each word keeps a segment tree over the ranks of its adjacent token pairs. The root names the
leftmost pair of lowest rank; merging it changes three leaves and their ancestors. The trees of
many words are columns of one array, so a step merges one pair in every word at once.
"""

from __future__ import annotations

import gc
import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from orderflow.llm.batches import with_text_columns

WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Memory that remembered pieces may take, and the longest piece that is remembered, in bytes.
CACHED_BYTES = 96 << 20
CACHED_PIECE = 64
#: Words from this length on are merged one rank at a time, at all its places.
LONG_WORD = 1024
_NONE = np.iinfo(np.int64).max


def _byte_names() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairEncoder:
    """Encodes texts as little-endian unsigned 32-bit token ids and decodes them.

    ``definition`` is the content of a tokenizer file with a byte-level pre-tokenizer.
    """

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        vocabulary = loaded["model"]["vocab"]
        names = _byte_names()
        value = {name: byte for byte, name in enumerate(names)}
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.bytes = {i: bytes(value[c] for c in name) for name, i in vocabulary.items() if name not in self.special}
        self.bytes |= {i: content.encode() for content, i in self.special.items()}
        self.symbols = np.array([vocabulary[name] for name in names])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in loaded["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs])
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.cache: dict[str, bytes] = {}
        self.cached_bytes = 0
        # Where each merge makes a token of its own from earlier ones, no merge makes room for a lower rank.
        made = {int(token): rank for rank, token in enumerate(self.merged)}
        parts = zip(keys >> 32, keys & 0xFFFFFFFF, strict=True)
        self.rising = len(made) == len(keys) and all(
            made.get(int(a), -1) < rank and made.get(int(b), -1) < rank for rank, (a, b) in enumerate(parts)
        )

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}, "cached_bytes": 0}

    def _rank(self, left: np.ndarray, right: np.ndarray, there: np.ndarray, size: int) -> np.ndarray:
        """Tree values of pairs: rank times size, to which the position is added; or none."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(there & (self.keys[at] == wanted), self.ranks[at] * size, _NONE)

    def _merge(self, words: list[bytes], size: int) -> list[bytes]:
        """Token ids of words of at most ``size`` bytes, a power of two."""
        count = len(words)
        lengths = np.fromiter(map(len, words), np.int64, count)
        filled = np.arange(size) < lengths[:, None]
        tokens = np.full((count, size + 1), -1)
        tokens[:, :size][filled] = self.symbols[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, size + 2), (count, 1))
        before = after - 2
        tree = np.full((count, 2 * size), _NONE)
        pairs = self._rank(tokens[:, :-1], tokens[:, 1:], np.arange(1, size + 1) < lengths[:, None], size)
        tree[:, size:] = np.where(pairs == _NONE, _NONE, pairs + np.arange(size))
        level = size
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], size)
            gone, last = after[row, at], before[row, at]
            following = after[row, gone]
            tokens[row, at] = self.merged[rank]
            tokens[row, gone] = -1
            after[row, at] = following
            before[row, np.minimum(following, size)] = at
            here = tokens[row, at]
            right = self._rank(here, tokens[row, np.minimum(following, size)], following < lengths[row], size)
            left = self._rank(tokens[row, last], here, last >= 0, size)
            tree[row, size + gone] = _NONE
            tree[row, size + at] = np.where(right == _NONE, _NONE, right + at)
            known = last >= 0
            tree[row[known], size + last[known]] = np.where(left == _NONE, _NONE, left + last)[known]
            rows = np.concatenate([row, row, row[known]])
            node = np.concatenate([at, gone, last[known]]) + size
            for _ in range(size.bit_length() - 1):
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            row = row[tree[row, 1] != _NONE]
        kept = tokens >= 0
        ids = tokens[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_long(self, word: bytes) -> bytes:
        """Token ids of one long word. The tree names the lowest rank, and all its pairs merge in one step.

        Pairs that share a token give way to the one on their left.
        """
        length = len(word)
        size = 1 << (length - 1).bit_length()
        tokens = np.append(self.symbols[np.frombuffer(word, np.uint8)], -1)
        after, before = np.arange(1, length + 2), np.arange(-1, length)
        tree = np.full(2 * size, _NONE)

        def update(at: np.ndarray) -> None:
            following = np.minimum(after[at], length)
            tree[size + at] = self._rank(tokens[at], tokens[following], (tokens[at] >= 0) & (following < length), 1)

        update(np.arange(length))
        level = size
        while level > 1:
            tree[level // 2 : level] = np.minimum(tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2])
            level //= 2
        while (rank := tree[1]) != _NONE:
            nodes = np.ones(1, np.int64)
            while nodes[0] < size:
                nodes = np.stack([2 * nodes, 2 * nodes + 1], 1).ravel()
                nodes = nodes[tree[nodes] == rank]
            at = nodes - size
            starts = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))
            chain = np.repeat(starts, np.diff(np.append(starts, len(at))))
            at = at[(np.arange(len(at)) - chain) % 2 == 0]
            gone = after[at]
            following = after[gone]
            tokens[at], tokens[gone] = self.merged[rank], -1
            after[at] = following
            before[np.minimum(following, length)] = at
            last = before[at]
            changed = np.unique(np.concatenate([at, gone, last[last >= 0]]))
            update(changed)
            node = changed + size
            while node[0] > 1:
                node = node >> 1
                node = node[np.append(True, node[1:] != node[:-1])]
                tree[node] = np.minimum(tree[2 * node], tree[2 * node + 1])
        return tokens[tokens >= 0].astype("<u4").tobytes()

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode pieces that the cache lacks, all their words together."""
        split = []
        for piece in pieces:
            body, end = piece[1:], piece[-1:]
            if piece[:1] != " ":
                split.append(WORDS.findall(piece))
            elif body.isalpha():
                split.append((piece,))
            elif end in ".," and body[:-1].isalpha():
                split.append((piece[:-1], end))
            else:
                split.append(WORDS.findall(piece))
        words = {word: b"" for found in split for word in found}
        sizes: dict[int, list[str]] = {}
        for word in words:
            sizes.setdefault(1 << max(1, (len(word.encode()) - 1).bit_length()), []).append(word)
        for size, group in sizes.items():
            if size > LONG_WORD and self.rising:
                words.update((word, self._merge_long(word.encode())) for word in group)
                continue
            step = max(1, (1 << 16) // size)
            for k in range(0, len(group), step):
                part = group[k : k + step]
                words.update(zip(part, self._merge([word.encode() for word in part], size), strict=True))
        learned = {piece: b"".join([words[word] for word in found]) for piece, found in zip(pieces, split, strict=True)}
        short = {piece: ids for piece, ids in learned.items() if len(piece) <= CACHED_PIECE}
        self.cached_bytes += sum(map(len, short)) + sum(map(len, short.values())) + 200 * len(short)
        self.cache.update(short)
        return learned

    def _pieces(self, text: str) -> list[str]:
        """Cut a text before spaces that follow a character other than white space.

        No word of the pattern reaches over such a place, so pieces can be encoded by themselves.
        """
        first, *others = text.split(" ")
        pieces = [first, *[" " + piece for piece in others]]
        if re.search(r"\s ", text) or not first:
            joined = [""]
            for piece in pieces:
                if joined[-1] and not joined[-1][-1].isspace():
                    joined.append(piece)
                else:
                    joined[-1] += piece
            return joined
        return pieces

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece, from the cache or else learned together."""
        ids = list(map(self.cache.get, pieces))
        missing = [k for k, found in enumerate(ids) if found is None]
        if missing:
            learned = self._learn(list({pieces[k] for k in missing}))
            for k in missing:
                ids[k] = learned[pieces[k]]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text; special tokens that stand in a text are recognised."""
        if self.cached_bytes > CACHED_BYTES:
            self.cache.clear()
            self.cached_bytes = 0
        pieces, ends = [], []
        for text in texts:
            if any(map(text.__contains__, self.special)):
                for k, part in enumerate(re.split(f"({'|'.join(map(re.escape, self.special))})", text)):
                    if k % 2:
                        self.cache[part] = self.special[part].to_bytes(4, "little")
                        pieces.append(part)
                    else:
                        pieces += self._pieces(part)
            else:
                pieces += self._pieces(text)
            ends.append(len(pieces))
        ids = self._ids(pieces)
        return [b"".join(ids[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        known = self.bytes.__getitem__
        return b"".join(map(known, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def text_groups(texts: list[str], most: int = 1 << 20):
    """Runs of texts of about ``most`` characters, so that memory doesn't grow with the batch."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= most:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(
    docs: DataFrame, definition: str, text_column: str = "text", keep_text: bool = True, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``: the ids of each whole text as little-endian unsigned 32-bit integers.

    ``definition`` is the tokenizer file's content. Null and empty texts have no ids. With ``decode``, the text
    that the ids stand for comes back as ``decoded``, from the same pass.
    """
    encoder = BytePairEncoder(definition)

    def compute(texts: pa.Array) -> list[pa.Array]:
        whole = ["" if text is None else text for text in texts.to_pylist()]
        gc.disable()  # millions of short-lived strings and no reference cycles
        try:
            ids = [one for group in text_groups(whole) for one in encoder.encode(group)]
            return [pa.array(ids, pa.binary()), *([pa.array(map(encoder.decode, ids), pa.string())] if decode else [])]
        finally:
            gc.enable()

    schema = "token_ids binary" + ", decoded string" * decode
    return with_text_columns(docs, text_column, schema, compute, keep_text)


def decode_texts(encoded: DataFrame, definition: str, keep_ids: bool = True) -> DataFrame:
    """Add ``decoded``: the text that ``token_ids`` stand for; null ids give null."""
    encoder = BytePairEncoder(definition)

    def compute(ids: pa.Array) -> list[pa.Array]:
        return [pa.array([None if one is None else encoder.decode(one) for one in ids.to_pylist()], pa.string())]

    return with_text_columns(encoded, "token_ids", "decoded string", compute, keep_ids)
