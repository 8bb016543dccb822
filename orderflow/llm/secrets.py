"""Credentials in texts: one automaton for all rules, exact spans, and redaction."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.automata import Scanner
from orderflow.llm.batches import with_text_columns


class SecretRule(NamedTuple):
    """A kind of secret: its pattern over bytes, the least length of its last group, and its rest.

    A pattern without groups counts as a whole. A match that is too short is dropped, but the
    search goes on behind it. ``rest`` matches what belongs to the secret behind the pattern; it
    has no groups, may use all of ``re``'s syntax and must also match nothing.
    """

    kind: str
    pattern: bytes
    least: int = 0
    rest: bytes = b""


ASSIGNMENT = SecretRule(
    "assign",
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    6,
)
ACCESS_KEY = SecretRule("access", rb"AKIA[A-Z0-9]{16,}")
HEX_KEY = SecretRule("hex", rb"[0-9a-f]{24,}")

# Line ends may be written as \n, as in JSON and source code, and lines may be quoted or indented.
_BREAK = rb"(?:\r|\\r)?(?:\n|\\n)"
_MARGIN = rb"[\x20\t>\"',|#*]*+"
_KEY_LINE = rb"(?:[A-Za-z0-9+/]{16,}+={0,2}|[A-Za-z0-9+/]++={0,2}(?=[\x20\t\"',]*+(?:[\r\n\\]|\Z)))"
#: The body of a private key up to its END line. Without one, header fields and lines of base64.
KEY_BODY = (
    rb"(?:(?:(?!-----(?:BEGIN|END)\x20)[\s\S])*+-----END [A-Z\x20]*PRIVATE KEY-----"
    rb"|(?:" + _MARGIN + _BREAK + _MARGIN + rb"[A-Za-z-]++:\x20[^\r\n\\]*+)*+"
    rb"(?:" + _MARGIN + _BREAK + rb")*+(?:" + _MARGIN + rb"(?:" + _BREAK + _MARGIN + rb")?+" + _KEY_LINE + rb")*+)"
)
DEFAULT_RULES = (
    ASSIGNMENT,
    ACCESS_KEY,
    HEX_KEY,
    SecretRule("private_key", rb"-----BEGIN [A-Z\x20]*PRIVATE KEY-----", rest=KEY_BODY),
    SecretRule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    SecretRule("code_host", rb"gh[oprsu]_[A-Za-z0-9]+", 36),
    SecretRule("chat_host", rb"xox[abprs]-[A-Za-z0-9-]+", 20),
)

_SPANS = "array<struct<kind:string,start:long,end:long>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class SecretFinder:
    """All rules compiled into one scanner; built once and shipped to the tasks."""

    def __init__(self, rules: Sequence[SecretRule] = DEFAULT_RULES):
        self.rules = tuple(rules)
        self.scanner = Scanner([rule.pattern for rule in rules])
        self.patterns = [re.compile(rule.pattern + rule.rest) for rule in rules]

    def spans(self, data: bytes) -> list[tuple[str, int, int]]:
        """Leftmost non-overlapping matches of each rule as (kind, start, end) in code points.

        Ordered by start, then by the order of the rules. The automaton tells where matches
        begin; only there is a rule's own pattern applied, for the end and the length.
        """
        behind = [0] * len(self.rules)
        found = []
        for start, numbers in self.scanner.starts(data):
            for number in numbers:
                if start >= behind[number]:
                    match = self.patterns[number].match(data, start)
                    behind[number] = match.end()
                    if len(match[match.lastindex or 0]) >= self.rules[number].least:
                        found.append((start, number, match.end()))
        points, last, total = {}, 0, 0
        for position in sorted({p for start, _, end in found for p in (start, end)}):
            total += len(data[last:position].decode("utf-8", "replace"))
            points[position], last = total, position
        return [(self.rules[number].kind, points[start], points[end]) for start, number, end in sorted(found)]


@lru_cache(maxsize=4)
def _finder(rules: tuple[SecretRule, ...]) -> SecretFinder:
    return SecretFinder(rules)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, text_column: str = "text", keep_text: bool = True
) -> DataFrame:
    """Add ``spans``, the secrets of each whole text, as an array of (kind, start, end).

    Positions are code points, ends exclusive. A null or empty text has an empty array. A column
    that is already called ``spans`` is replaced.
    """
    finder = _finder(tuple(rules))

    def compute(texts: pa.Array) -> list[pa.Array]:
        spans = [
            [{"kind": k, "start": a, "end": b} for k, a, b in finder.spans(text.as_py())]
            if text.is_valid
            else []
            for text in texts.cast(pa.binary())
        ]
        return [pa.array(spans, _ARROW_SPANS)]

    return with_text_columns(docs, text_column, f"spans {_SPANS}", compute, keep_text)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, text_column: str = "text", mark: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret in the texts by ``mark``; overlapping secrets get one mark.

    Rows and columns stay as they are; null texts stay null.
    """
    finder = _finder(tuple(rules))

    def clean(text: str) -> str:
        out, last = [], 0
        for _, start, end in finder.spans(text.encode()):
            if start >= last:
                out += [text[last:start], mark]
            last = max(last, end)
        return "".join([*out, text[last:]]) if out else text

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([None if text is None else clean(text) for text in texts.to_pylist()], pa.string())]

    return with_text_columns(docs, text_column, f"`{text_column}` string", compute).select(
        *(F.col(f"`{name}`") for name in docs.columns)
    )


def span_report(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of ``find_secrets``: counts of the base kinds and digests of the spans.

    ``base_sha256`` covers ``kind:start:end`` of the base kinds, comma-joined; ``spans`` lists all.
    """
    base = [ASSIGNMENT.kind, ACCESS_KEY.kind, HEX_KEY.kind]

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        key,
        *(count(kind) for kind in base),
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
