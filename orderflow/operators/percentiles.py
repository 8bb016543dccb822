"""Exact nearest-rank percentiles per group that stay balanced when one group is huge.

The nearest-rank q-percentile of n values is the k-th smallest with k = ceil(q * n). A
window ordered within each group would sort a whole group in one task. Instead:

1. Rows are range-partitioned on (group, value): Spark samples the keys and cuts the
   sorted key space into partitions of similar size, so a hot group spans many of them.
2. Within each (partition, group) block, ``row_number`` gives the local rank and a count
   gives the block size.
3. The blocks (at most one per partition and group) are small; a running sum over them,
   ordered by partition id, gives each block's rank offset in its group.
4. Global rank = offset + local rank; only the rows at the wanted ranks are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.sources.tables import stored


def nearest_rank_percentiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """One row per group: ``n``, one column per named quantile, and ``max_<value>``.

    NULL values are ignored. ``quantiles`` maps output names to q in (0, 1].
    """
    for q in quantiles.values():
        if not 0 < q <= 1 or math.isnan(q):
            raise ValueError("quantiles must lie in (0, 1]")
    rows = df.select(group, value).filter(F.col(value).isNotNull())
    # Both the block sizes and the local ranks read these rows; a reliable checkpoint
    # computes them (and their block ids) once.
    ranged = stored(rows.repartitionByRange(group, value).withColumn("_block", F.spark_partition_id()))
    in_block = Window.partitionBy("_block", group).orderBy(value)
    whole_block = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = ranged.select(
        group,
        value,
        "_block",
        F.row_number().over(in_block).alias("_local"),
        F.count(F.lit(1)).over(whole_block).alias("_size"),
    )
    blocks = local.groupBy(group, "_block").agg(F.max("_size").alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(group)
    offsets = blocks.select(
        group,
        "_block",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("_n"),
    )
    ranked = local.join(offsets, [group, "_block"]).select(
        group, value, (F.col("_offset") + F.col("_local")).alias("_rank"), "_n"
    )
    targets = {name: F.ceil(F.col("_n") * F.lit(q)) for name, q in quantiles.items()}
    wanted = F.col("_rank") == F.col("_n")
    for k in targets.values():
        wanted = wanted | (F.col("_rank") == k)
    picked = ranked.filter(wanted)
    return picked.groupBy(group).agg(
        F.max("_n").alias("n"),
        *[F.max(F.when(F.col("_rank") == k, F.col(value))).alias(name) for name, k in targets.items()],
        F.max(value).alias(f"max_{value}"),
    )
