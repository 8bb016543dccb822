"""Allow and block rules for hosts and paths, applied in one sorted sweep."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rules that one list may have; the whole list travels to every task.
MOST_RULES = 1_000_000


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


def _canonical(host: str) -> str:
    """Labels from the top level down, each closed by a dot: subdomains follow their domain."""
    return "".join(label + "." for label in reversed(host.split(".")))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for every url.

    Of the rules that fit, the one with the longest host, then the longest path, decides; without
    one, ``rule`` is null and ``default`` the verdict. A null url, or one without ``://``, has
    an empty host and path. Columns of these names are replaced.

    Reversed hosts turn each rule into an interval of keys. Pages are sorted where they are, so
    a host that many pages share needs no shuffle, and each task sweeps over pages and rules
    side by side with a stack of the rules whose intervals are open.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"a list may have at most {MOST_RULES} rules")
    by_host: dict[str, list[UrlRule]] = {}
    for rule in sorted(rules, key=lambda r: -len(r.path)):
        by_host.setdefault(_canonical(rule.host), []).append(rule)
    # Byte order, as Spark sorts strings.
    opened = sorted(by_host.items(), key=lambda item: item[0].encode())

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(F.col(url_column), F.lit(""))
    frame = pages.drop("host", "path", "rule", "verdict") if url_column not in ("host", "path") else pages
    frame = frame.withColumns(
        {"host": F.translate(F.regexp_extract(url, parts, 1), upper, lower), "path": F.regexp_extract(url, parts, 2)}
    )
    key = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    out = StructType([*frame.schema.fields]).add("rule", "string").add("verdict", "string")

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coming, stack = 0, []
        for batch in batches:
            chosen = []
            paths = batch.column(out.names.index("path")).to_pylist()
            for host, path in zip(batch.column(batch.num_columns - 1).to_pylist(), paths, strict=True):
                while coming < len(opened) and opened[coming][0].encode() <= host.encode():
                    while stack and not opened[coming][0].startswith(stack[-1][0]):
                        stack.pop()
                    stack.append(opened[coming])
                    coming += 1
                while stack and not host.startswith(stack[-1][0]):
                    stack.pop()
                chosen.append(next((r for _, own in reversed(stack) for r in own if path.startswith(r.path)), None))
            added = [
                pa.array([r and r.host + r.path for r in chosen], pa.string()),
                pa.array([r.verdict if r else default for r in chosen], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], names=out.names)

    return frame.withColumn("_key", key).sortWithinPartitions("_key").mapInArrow(sweep, out)
