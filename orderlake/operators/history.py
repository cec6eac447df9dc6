"""Customer dimension with history, and orders joined to it as of their date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start
from orderlake.functions.parsing import drop_date_of_feed_file


def dim_customer_history(landed_customers: DataFrame) -> DataFrame:
    """One row per customer name version with the dates it was valid.

    A row's drop date is the date in its export file name. Per customer and
    drop date only the smallest name counts (NULL last); a new version starts
    where the name differs from the previous drop's (NULL is a value).
    The windows run over one row per (customer, drop date): at most one row
    per export, however many rows a customer has.
    """
    drops = (
        landed_customers.withColumn("_drop", drop_date_of_feed_file("feed_file"))
        .groupBy("customer_id", "_drop")
        .agg(F.min("customer_name").alias("customer_name"))
    )
    by_drop = Window.partitionBy("customer_id").orderBy(F.col("_drop").asc_nulls_first())
    prev = F.lag("customer_name").over(by_drop)
    first = F.row_number().over(by_drop) == 1
    versions = drops.withColumn(
        "_starts", first | ~F.col("customer_name").eqNullSafe(prev)
    ).filter("_starts")
    by_start = Window.partitionBy("customer_id").orderBy(F.col("_drop").asc_nulls_first())
    return versions.select(
        "customer_id",
        F.col("_drop").alias("valid_from"),
        "customer_name",
        F.lead("_drop").over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def orders_with_customer_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the customer name valid on its order date.

    An as-of (range) join done as an equi-join on (customer, month): each
    version is expanded to the calendar months it overlaps, orders join the
    versions of their own month, and the exact ``valid_from <= date <
    valid_to`` test picks the one version in force. A month holds few
    versions of one customer, so no order meets more than a handful of
    candidates, and the hot customer's orders spread over all months. The
    open-ended current version is expanded up to the last order date.
    """
    # Each customer's versions are expanded only up to that customer's own
    # last order month, so one far-future order date cannot stretch every
    # customer's current version over decades.
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("_last"))
    spans = (
        history.join(last, on="customer_id", how="inner")
        .filter(F.col("valid_from").isNotNull() & (F.col("valid_from") <= F.col("_last")))
        .select(
            "customer_id",
            "valid_from",
            "valid_to",
            "customer_name",
            F.explode(
                F.sequence(
                    month_start("valid_from"),
                    month_start(F.least(F.coalesce(F.date_sub("valid_to", 1), F.col("_last")), F.col("_last"))),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ).alias("_month"),
        )
    )
    keyed = orders.select(
        "order_id", "customer_id", "order_date", month_start("order_date").alias("_month")
    )
    hit = keyed.join(
        spans,
        on=[
            keyed["customer_id"] == spans["customer_id"],
            keyed["_month"] == spans["_month"],
            spans["valid_from"] <= keyed["order_date"],
            spans["valid_to"].isNull() | (keyed["order_date"] < spans["valid_to"]),
        ],
        how="left",
    )
    return hit.select(
        keyed["order_id"],
        keyed["customer_id"],
        keyed["order_date"],
        spans["customer_name"],
        spans["valid_from"].isNotNull().alias("matched"),
    )
