"""Items that the same customers bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.text import lower_trimmed
from orderflow.sources.tables import stored

#: Customers with more items than this are counted by groups of items instead of pairs.
WIDE = 200


def _first(rows: DataFrame, key: str, most: int, *order) -> DataFrame:
    """The first ``most`` rows of each ``key``, numbered by ``rank``."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= most)


def items_bought_together(deduped: DataFrame, k: int = 10, wide: int = WIDE) -> DataFrame:
    """For every item, the ``k`` others with the most common buyers, ties by item id.

    ``share`` is the part of the item's buyers who also bought the other. A customer buys every item of
    their order_created events, once.

    Pairs are formed within customers of up to ``wide`` items. The few customers beyond that would pair nearly all
    items, so items that the same ones of them bought form a group, and common wide buyers are
    counted between groups. Among items without other common buyers, only the first ``k`` + 1 by these
    counts can be in an item's result, and they are the same for the whole group.
    """
    bought = deduped.filter((lower_trimmed("event_type") == "order_created") & F.col("customer_id").isNotNull() & F.col("item_id").isNotNull())
    baskets = stored(bought.select("customer_id", F.col("item_id").alias("item")).distinct())
    sizes = baskets.groupBy("customer_id").agg(F.count("*").alias("size"))
    sized = stored(baskets.join(sizes, "customer_id"))

    small = sized.filter(F.col("size") <= wide).groupBy("customer_id").agg(F.collect_list("item").alias("items"))
    pairs = small.select(F.explode("items").alias("item"), "items").select("item", F.explode("items").alias("other"))
    pairs = pairs.filter("item <> other").groupBy("item", "other").agg(F.count("*").alias("common"))

    buyers = sized.filter(F.col("size") > wide).groupBy("item").agg(F.sort_array(F.collect_list("customer_id")).alias("buyers"))
    groups = buyers.groupBy("buyers").agg(F.min("item").alias("group"))
    grouped = stored(buyers.join(groups, "buyers").select("item", "group"))
    members = groups.select("group", F.explode("buyers").alias("customer_id"))
    others = members.withColumnRenamed("group", "other_group")
    shared = stored(members.join(others, "customer_id").groupBy("group", "other_group").agg(F.count("*").alias("wide")))

    # Pairs of small baskets, with the wide buyers that both items have.
    other_items = grouped.toDF("other", "other_group")
    known = pairs.join(grouped, "item", "left").join(other_items, "other", "left").join(shared, ["group", "other_group"], "left")
    known = known.select("item", "other", (F.col("common") + F.coalesce("wide", F.lit(0))).alias("common"))
    # Other pairs have wide buyers alone.
    leading = _first(grouped, "group", k + 1, "item").select(F.col("group").alias("other_group"), F.col("item").alias("other"))
    leading = _first(shared.join(leading, "other_group"), "group", k + 1, F.desc("wide"), "other").select("group", "other", "wide")
    rest = grouped.join(leading, "group").filter("item <> other").select("item", "other", F.col("wide").alias("common"))

    common = known.unionByName(rest).groupBy("item", "other").agg(F.max("common").alias("common"))
    best = _first(common, "item", k, F.desc("common"), "other")
    totals = baskets.groupBy("item").agg(F.count("*").alias("all"))
    return best.join(totals, "item").select(
        F.col("item").alias("item_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("other_item_id"),
        F.col("common").alias("common_buyers"),
        (F.col("common") / F.col("all")).alias("share"),
    )
