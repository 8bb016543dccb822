"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.batches import in_few_parts, stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id that occurs in ``links``.

    ``links`` has the columns ``a`` and ``b``. Each round hangs the larger neighbours of an id,
    then the id itself, on its smallest neighbour, until every id hangs on its component's
    smallest. Rounds grow with the logarithm of the longest path.
    """

    def hung(edges: DataFrame, both: bool) -> DataFrame:
        out = edges.select("a", "b")
        if both:
            out = out.union(edges.select("b", "a"))
        least = out.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
        moved = out.join(least, F.col("a") == F.col("id"))
        if both:
            found = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            found = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
            found = found.union(least.select("id", "least"))
        return in_few_parts(found.filter("a <> b").distinct())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(in_few_parts(edges.filter("a <> b").distinct()))
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        edges = stored(hung(hung(edges, both=True), both=False))
    leaves = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())
