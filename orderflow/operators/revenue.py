"""Revenue analytics over the cleaned order layer.

All aggregates use Spark's hash aggregation with map-side partial aggregation, so a hot
key (one business customer holds about a tenth of the rows, one peak day about 6%) is
pre-combined in every map task before the shuffle. Exact distinct counts are planned by
Spark as a two-level aggregation keyed first on (group, order_id), which spreads a hot
group over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.money import line_amount, round_money
from orderflow.operators.cleaning import is_eligible, revenue_eligible


def daily_revenue(cleaned: DataFrame) -> DataFrame:
    """Order count, units sold and revenue per order day, country and category.

    Rows with status NULL, cancelled, canceled or refunded are left out. NULL keys form
    their own groups. order_count counts distinct non-NULL order ids, so repeated rows
    count once there but every time in units_sold and revenue. Revenue is the sum of
    quantity times price, rounded once to two places.
    """
    return (
        revenue_eligible(cleaned)
        .groupBy("order_date", "country", "category")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units_sold"),
            round_money(F.sum(line_amount())).alias("revenue"),
        )
    )


def revenue_per_order(cleaned: DataFrame) -> DataFrame:
    """Per order id: lines, distinct categories, units, amount and first/last order day."""
    return (
        revenue_eligible(cleaned)
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("category").alias("categories"),
            F.sum("quantity").alias("units"),
            round_money(F.sum(line_amount())).alias("amount"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def customer_daily_spend(cleaned: DataFrame) -> DataFrame:
    """Spend per cleaned customer email and order day over revenue-eligible rows."""
    return (
        revenue_eligible(cleaned)
        .filter(F.col("email").isNotNull())
        .groupBy("email", "order_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").alias("units"),
            round_money(F.sum(line_amount())).alias("amount"),
        )
    )


def top_customers_by_revenue(cleaned: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customer emails with the highest total spend.

    Ranking uses the unrounded sum (descending, ties by email); emails whose spend is
    NaN are left out. ``orderBy(...).limit(k)`` plans a distributed top-k
    (TakeOrderedAndProject), so only ``k`` rows per task reach the final merge.
    """
    per_email = (
        revenue_eligible(cleaned)
        .filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.sum(line_amount()).alias("amount"),
            F.count_distinct("order_id").alias("orders"),
        )
        .filter(~F.isnan("amount"))
    )
    top = per_email.orderBy(F.col("amount").desc(), F.col("email").asc()).limit(k)
    ranked = Window.orderBy(F.col("amount").desc(), F.col("email").asc())
    return top.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        "email",
        round_money("amount").alias("amount"),
        "orders",
    )


def status_breakdown_daily(cleaned: DataFrame) -> DataFrame:
    """Lines and distinct orders per order day and cleaned status (all cleaned rows)."""
    return cleaned.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def revenue_rollup(cleaned: DataFrame) -> DataFrame:
    """Monthly revenue by country and category with country, month and grand subtotals.

    One ``rollup`` pass; ``grouping_id`` tells a subtotal's NULL from a NULL data value.
    """
    gid = F.col("_gid")
    level = (
        F.when(gid == 0, F.lit("category"))
        .when(gid == 1, F.lit("country"))
        .when(gid == 3, F.lit("month"))
        .otherwise(F.lit("total"))
    )
    return (
        revenue_eligible(cleaned)
        .withColumn("month", F.trunc("order_date", "month"))
        .rollup("month", "country", "category")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units_sold"),
            round_money(F.sum(line_amount())).alias("revenue"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            level.alias("level"),
            "month",
            "country",
            "category",
            "order_count",
            "units_sold",
            "revenue",
        )
    )


def daily_revenue_anomalies(
    revenue: DataFrame,
    lookback_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Flag country-days whose revenue departs sharply from the preceding weeks.

    ``revenue`` is a daily revenue table. Revenue is summed over categories per
    (country, order_date); each day is compared with the ``lookback_days`` calendar days
    before it, a day without rows counting 0. The window is a range frame over the day
    number, so it holds at most ``lookback_days`` values per row, and the data it runs on
    has one row per country and day. A NaN revenue (from a NaN price) gives NaN
    statistics, which are not flagged as anomalous.
    """
    per_day = (
        revenue.filter(F.col("country").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("country", "order_date")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("_day", F.unix_date("order_date"))
    )
    frame = (
        Window.partitionBy("country")
        .orderBy("_day")
        .rangeBetween(-lookback_days, -1)
    )
    n = float(lookback_days)
    prior = per_day.withColumn("_prior", F.collect_list("revenue").over(frame))
    total = F.aggregate("_prior", F.lit(0.0), lambda acc, x: acc + x)
    mean = total / F.lit(n)
    present = F.size("_prior").cast("double")
    squared = F.aggregate(
        "_prior", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) * (x - F.col("mean"))
    )
    return (
        prior.withColumn("mean", mean)
        .withColumn(
            "sd",
            F.sqrt((squared + (F.lit(n) - present) * F.col("mean") * F.col("mean")) / F.lit(n)),
        )
        .withColumn(
            "z",
            F.when(F.col("sd") != 0, (F.col("revenue") - F.col("mean")) / F.col("sd")),
        )
        .select(
            "country",
            "order_date",
            "revenue",
            "mean",
            "sd",
            "z",
            (
                F.col("z").isNotNull() & ~F.isnan("z") & (F.abs("z") >= F.lit(threshold))
            ).alias("anomalous"),
        )
    )


def approx_order_value_quantiles(
    cleaned: DataFrame,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quartiles and 99th percentile of line value per category.

    ``percentile_approx`` is a mergeable sketch computed with partial aggregation; with
    ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    q = F.percentile_approx(
        line_amount(), [0.25, 0.5, 0.75, 0.99], accuracy
    )
    return (
        cleaned.filter(is_eligible() & ~F.isnan("price"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "category",
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
            F.col("_q")[3].alias("p99"),
        )
    )


def customer_cohort_retention(cleaned: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each month from then on.

    Customers are cleaned emails; only revenue-eligible rows with an order day count.
    """
    rows = revenue_eligible(cleaned).filter(F.col("email").isNotNull() & F.col("order_date").isNotNull())
    # A customer has one row a month from here on, however many orders they placed.
    months = rows.select("email", F.trunc("order_date", "month").alias("month")).distinct()
    first = months.groupBy("email").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(first, "email").groupBy("cohort_month", since).agg(F.count("*").alias("customers"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )
