"""Sales as they stood at each month close, before later exports changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start
from orderlake.functions.parsing import drop_date_of_feed_file
from orderlake.operators import cleaning
from orderlake.sources.feeds import FEEDS


def sales_restatement_by_month(landed_headers: DataFrame) -> DataFrame:
    """Orders and net sales of each month as known at the end of every later one.

    A close is the end of a month in which header files were dropped. At a close an
    order counts with the copy that survives among the valid ones dropped by then. Only
    the months in which that copy changes are worked out for each order; orders with the
    same span of closes are added up before a span is spread over its closes. Files
    without a drop date in their name are never closed on and leave their rows out.
    """
    close = month_start(drop_date_of_feed_file())
    closes = landed_headers.select(close.alias("close_month")).distinct().filter("close_month IS NOT NULL")
    feed = FEEDS["orders_header"]
    order = cleaning.survivor_order(feed.content_columns)
    copies = landed_headers.filter(cleaning.header_is_valid()).withColumn("close_month", close).filter("close_month IS NOT NULL")
    # The best copy of each month is enough, so a copy sent over and over is cut before the shuffle.
    monthly = cleaning.dedupe(copies, [*feed.key, "close_month"], order)
    best = F.row_number().over(Window.partitionBy(*feed.key).orderBy(*order))
    so_far = Window.partitionBy(*feed.key).orderBy("close_month")
    changes = (
        monthly.withColumn("_place", best)
        .withColumn("_best", F.min("_place").over(so_far))
        .filter("_place = _best")
        .withColumn("until", F.lead("close_month").over(so_far))
    )
    spans = (
        cleaning.cast_order_headers(changes).filter("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("order_month"), "close_month", "until")
        .agg(F.count("*").alias("orders"), F.sum("order_net_amount").alias("net_sales"))
        .withColumnRenamed("close_month", "since")
    )
    # One row for each month, so this join is bounded by the calendar on both sides.
    known = (F.col("close_month") >= F.col("since")) & (F.col("until").isNull() | (F.col("close_month") < F.col("until")))
    return (
        spans.join(F.broadcast(closes), known)
        .groupBy("order_month", "close_month")
        .agg(F.sum("orders").alias("orders"), F.sum("net_sales").alias("net_sales"))
    )
