"""Data-quality audits of the raw feeds and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.parsing import drop_date_of_feed_file
from orderlake.sources.feeds import FEEDS


def duplicate_key_conflicts(landed: dict[str, DataFrame]) -> DataFrame:
    """Keys that arrive more than once with differing content, per feed.

    Content is every raw column except ``feed_file`` (NULL equals NULL);
    ``versions`` counts distinct contents, ``files`` distinct export files.
    Keys that came only once are left out first, so contents are compared for
    repeated keys alone.
    """
    parts = []
    for name, df in landed.items():
        feed = FEEDS[name]
        parts_of_key = []
        for i, k in enumerate(feed.key):
            parts_of_key += ([F.lit("#")] if i else []) + [F.col(k)]
        key = F.concat(*parts_of_key)
        content = F.struct(*[F.col(c) for c in feed.columns if c != "feed_file"])
        keyed = df.withColumn("key_value", key)
        sizes = keyed.groupBy(F.col("key_value").alias("sent_key")).agg(F.count(F.lit(1)).alias("sent"))
        repeated = F.col("key_value").eqNullSafe(F.col("sent_key"))
        parts.append(
            keyed.join(sizes.filter("sent > 1"), repeated, "left_semi")
            .groupBy("key_value")
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct(content).alias("versions"),
                F.count_distinct("feed_file").alias("files"),
            )
            .filter(F.col("versions") >= 2)
            .select(F.lit(name).alias("table_name"), "key_value", "copies", "versions", "files")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_quality_summary(
    landed: dict[str, DataFrame], valid: dict[str, DataFrame]
) -> DataFrame:
    """Row counts per feed through landing, validity and deduplication.

    Deduplication keeps one row per key, so distinct keys of the valid rows are
    counted (NULL as one key) and no survivor has to be chosen.
    """
    def rows(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    parts = []
    for name, df in landed.items():
        raw_cols = list(FEEDS[name].columns)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("raw_rows")).select(
                F.lit(name).alias("table_name"),
                "raw_rows",
                rows(df.select(*raw_cols).distinct()).alias("distinct_rows"),
                rows(valid[name]).alias("valid_rows"),
                rows(valid[name].select(*FEEDS[name].key).distinct()).alias("unique_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_customers_in_orders(grain: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids on valid orders that the customer dimension lacks.

    Orders are aggregated per customer first, so the anti join shuffles one
    row per customer instead of one per order. A NULL id matches nothing and
    is reported as one row.
    """
    per_customer = grain.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull())
    return per_customer.join(known, on="customer_id", how="left_anti")


def unknown_products_in_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids on kept lines that the product dimension lacks."""
    per_product = (
        fact.filter(F.col("line_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("line_net_amount").alias("net_sales"))
    )
    known = products.select("product_id").filter(F.col("product_id").isNotNull())
    return per_product.join(known, on="product_id", how="left_anti")


def channel_value_audit(landed_headers: DataFrame, headers: DataFrame, used: str = "tradicional") -> DataFrame:
    """Every raw spelling of the channel with its volume and whether features use it."""
    raw = landed_headers.groupBy("canal").agg(F.count(F.lit(1)).alias("raw_rows"))
    valid = headers.groupBy("canal").agg(F.count(F.lit(1)).alias("valid_orders"))
    return raw.join(valid, on=raw["canal"].eqNullSafe(valid["canal"]), how="left").select(
        raw["canal"],
        "raw_rows",
        F.coalesce("valid_orders", F.lit(0).cast("long")).alias("valid_orders"),
        F.coalesce(raw["canal"] == F.lit(used), F.lit(False)).alias("used_by_features"),
    )


def late_arrival_report(typed_headers: DataFrame, max_days: int = 7) -> DataFrame:
    """Header rows that arrived more than ``max_days`` after their order date."""
    arrival = drop_date_of_feed_file("feed_file")
    return (
        typed_headers.filter(F.col("order_date").isNotNull())
        .select(
            "order_id",
            "customer_id",
            "order_date",
            arrival.alias("arrival_date"),
            F.datediff(arrival, F.col("order_date")).alias("days_late"),
            "feed_file",
        )
        .filter(F.col("days_late") > max_days)
    )
