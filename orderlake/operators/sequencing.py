"""Per-customer order sequences and global rankings that tolerate hot keys.

A window partitioned by customer alone sends all orders of one customer to
one task; a wholesale customer with a large share of all orders would make
that task the whole job. The sequence operators here split each customer's
orders by order day instead:

1. a per-(customer, day) aggregate, whose per-customer window has at most
   one row per calendar day (bounded by the date span, not the volume);
2. a window partitioned by (customer, day) for positions inside one day;
3. an equi-join of the two on (customer, day), NULL-safe on both keys.

Global positions (``global_positions``) are computed from range partitions:
rows are range-partitioned on the sort key, numbered in place per
partition, and offset by the sizes of the preceding partitions, a table with
one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.storage import reliable_checkpoint

_KEYS = ("customer_id", "order_date")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, on=cond, how=how).select(
        left["*"], *[right[c] for c in right.columns if c not in keys]
    )


def order_gaps(orders: DataFrame) -> DataFrame:
    """Each order's previous order date for the same customer and the days between.

    Orders sort by order date then order id, NULLs first. The predecessor of
    an order that is not the first of its day is on the same day (gap 0);
    for the first order of a day it is the latest earlier day, or a NULL-dated
    order, or nothing. NULL-dated orders get NULL.
    """
    days = orders.groupBy(*_KEYS).agg(
        F.min("order_id").alias("_min_id"),
        F.max(F.col("order_id").isNull()).alias("_has_null_id"),
    )
    by_day = Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_first())
    days = days.withColumn("_prev_day", F.lag("order_date").over(by_day))
    joined = _null_safe_join(orders, days, _KEYS)
    first_of_day = F.when(F.col("_has_null_id"), F.col("order_id").isNull()).otherwise(
        F.col("order_id") == F.col("_min_id")
    )
    prev = F.when(F.col("order_date").isNull(), F.lit(None).cast("date")).when(
        first_of_day, F.col("_prev_day")
    ).otherwise(F.col("order_date"))
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        prev.alias("prev_order_date"),
    ).withColumn("diff_dias", F.datediff("order_date", "prev_order_date"))


def customer_order_history(orders: DataFrame) -> DataFrame:
    """Orders numbered per customer in time order, with running sales.

    ``order_seq`` is the 1-based position by order date then order id (NULLs
    first); ``cumulative_sales`` sums ``order_total`` (NULL as 0) up to it.
    Counts and sums of earlier days come from the per-(customer, day)
    aggregate; positions inside a day from a (customer, day) window.
    """
    total = F.coalesce(F.col("order_total"), F.lit(0.0))
    days = orders.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_n"), F.sum(total).alias("_s"))
    before = (
        Window.partitionBy("customer_id")
        .orderBy(F.col("order_date").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days = days.select(
        *_KEYS,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s_before"),
    )
    in_day = (
        Window.partitionBy(*_KEYS)
        .orderBy(F.col("order_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = orders.select(
        "order_id",
        *_KEYS,
        F.row_number().over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_pos"),
        F.sum(total).over(in_day).alias("_cum"),
    )
    joined = _null_safe_join(within, days, _KEYS)
    seq = (F.col("_n_before") + F.col("_pos")).cast("int")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        seq.alias("order_seq"),
        (F.col("_s_before") + F.col("_cum")).alias("cumulative_sales"),
        (seq == 1).alias("is_first_order"),
    )


def global_positions(df: DataFrame, order_by: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total order.

    ``order_by`` must be a total order (end with a unique key). Rows are
    range-partitioned on it and sorted within each partition, so every
    partition holds a contiguous run of positions. ``monotonically_increasing_id``
    then numbers each partition in place (partition id in the upper bits,
    record number in the lower 33 bits, as documented), with no further
    shuffle; each row's position adds the row count of all earlier
    partitions, from a table with one row per partition (broadcast: its size
    is the configured partition count).

    The numbered rows are stored once: range boundaries come from a sample, so
    a second evaluation could place rows in other partitions than the first.
    """
    numbered = reliable_checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), on="_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_mid", "_part", "_local", "_offset")
    )


def quantile_scores(df: DataFrame, order_by: Sequence[Column], name: str, buckets: int = 5) -> DataFrame:
    """Score 1..``buckets`` from the position p in a total order: 1 + floor(b * (p - 1) / n)."""
    n = df.agg(F.count(F.lit(1))).scalar()
    ranked = global_positions(df, order_by, "_p")
    return ranked.withColumn(
        name, (F.lit(1) + F.floor(F.lit(buckets) * (F.col("_p") - 1) / n)).cast("int")
    ).drop("_p")
