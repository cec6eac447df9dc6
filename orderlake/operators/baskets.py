"""Market-basket analysis over product categories.

A basket is the set of distinct non-NULL categories of one order. Its size
is bounded by the number of categories, not by the order's lines, so pairs
are generated per basket from a small set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.storage import reliable_checkpoint


def category_baskets(fact: DataFrame) -> DataFrame:
    """One row per order with at least one category: its sorted category set."""
    return (
        fact.filter(F.col("product_category").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_category")).alias("items"))
    )


def category_pair_affinity(fact: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of categories bought together.

    Orders with the same category set count together. That small table is stored
    once, and the total, the single categories and the pairs all come from it.
    """
    sets = reliable_checkpoint(category_baskets(fact).groupBy("items").agg(F.count(F.lit(1)).alias("orders")))
    n = sets.agg(F.sum("orders")).scalar()
    singles = sets.select("orders", F.explode("items").alias("category")).groupBy("category").agg(
        F.sum("orders").alias("baskets")
    )
    pairs = sets.select(
        "orders",
        F.explode(
            F.expr(
                "flatten(transform(items, (a, i) -> "
                "transform(slice(items, i + 2, size(items)), b -> named_struct('a', a, 'b', b))))"
            )
        ).alias("p"),
    ).groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("orders").alias("pair_orders")
    )
    a = singles.select(F.col("category").alias("category_a"), F.col("baskets").alias("_na"))
    b = singles.select(F.col("category").alias("category_b"), F.col("baskets").alias("_nb"))
    support = F.col("pair_orders") / n
    return (
        pairs.join(a, "category_a")
        .join(b, "category_b")
        .select(
            "category_a",
            "category_b",
            "pair_orders",
            support.alias("support"),
            (F.col("pair_orders") / F.col("_na")).alias("confidence_a_b"),
            (support / ((F.col("_na") / n) * (F.col("_nb") / n))).alias("lift"),
        )
    )


def frequent_category_sets(fact: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every category set found together in at least ``min_support`` of baskets.

    Mined with Spark ML's parallel FP-growth over the baskets; the result
    is downward closed (every subset of a returned set is returned).
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = reliable_checkpoint(category_baskets(fact))
    n = baskets.agg(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("set_size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / n).alias("support"),
    )
