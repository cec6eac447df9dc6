"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both merge
partial sketches map-side, so their shuffle is one small sketch per group
and partition whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start
from orderlake.sources.storage import reliable_checkpoint

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_active_customers_by_channel_month(grain: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per channel and month."""
    return (
        grain.filter(F.col("order_date").isNotNull())
        .groupBy("canal", month_start("order_date").alias("month"))
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("approx_customers"),
            F.count(F.lit(1)).alias("orders"),
        )
    )


def approx_distinct_products_by_month(fact: DataFrame) -> DataFrame:
    """Approximate distinct products sold per month."""
    return (
        fact.filter(F.col("line_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double").alias("approx_products"))
    )


def approx_order_value_quantiles(grain: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate median, 90th and 99th percentile order total per channel."""
    q = F.percentile_approx("order_total", list(probabilities), QUANTILE_ACCURACY)
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return (
        grain.filter(F.col("order_total").isNotNull())
        .groupBy("canal")
        .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
        .select("canal", "n_orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def approx_top_products(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of kept lines, with their line counts.

    Counts per product are exact: a grouped count with map-side partial
    aggregation costs one row per product and partition, which is within
    any heavy-hitter sketch's budget for a product catalog. They are stored
    once, and their sum is the total that the threshold refers to.
    """
    lines = fact.filter(F.col("line_id").isNotNull())
    counts = reliable_checkpoint(
        lines.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    )
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.filter(F.col("est_lines") >= F.lit(min_share) * total)
