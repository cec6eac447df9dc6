"""Silver star schema: the order-line fact, order grain and the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.sources.feeds import FEEDS, other_columns

HEADER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "canal",
    "flag_promo_pedido",
    "order_net_amount",
    "order_gross_amount",
    "feed_file",
    "source_file",
    "ingestion_timestamp",
]
LINE_COLUMNS = [
    "line_id",
    "product_id",
    "product_category",
    "qty_units",
    "unit_price",
    "discount_amount",
    "promo_flag",
    "line_net_amount",
    "order_net_amount_replicated",
    "line_feed_file",
]
FACT_COLUMNS = HEADER_COLUMNS + LINE_COLUMNS


def fact_names(header_columns: Sequence[str], line_columns: Sequence[str]) -> tuple[dict[str, str], dict[str, str]]:
    """Names in the fact of the columns that header and line exports have gained.

    They keep their own names. One that is taken gets ``header_`` or ``line_`` in front.
    """
    taken = {c.lower() for c in FACT_COLUMNS}

    def place(columns: Sequence[str], feed: str, prefix: str) -> dict[str, str]:
        names = {}
        for column in other_columns(columns, FEEDS[feed]):
            name = column
            while name.lower() in taken:
                name = prefix + name
            taken.add(name.lower())
            names[column] = name
        return names

    return place(header_columns, "orders_header", "header_"), place(line_columns, "orders_detail", "line_")


def fact_order_line(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Surviving headers left-joined to their surviving lines on ``order_id``.

    A header without lines keeps one row with NULL line columns; lines whose
    order has no surviving header drop out; a NULL order id matches nothing.
    Columns that the exports have gained follow the known ones (``fact_names``).
    Both inputs are large, so this is a shuffle (sort-merge) join on
    ``order_id``, whose partitioning the order-grain aggregate reuses.
    """
    of_headers, of_lines = fact_names(headers.columns, lines.columns)
    left = headers.withColumnsRenamed(of_headers)
    right = lines.withColumnsRenamed({"feed_file": "line_feed_file", **of_lines})
    return left.join(right, on="order_id", how="left").select(*FACT_COLUMNS, *of_headers.values(), *of_lines.values())


def order_grain(fact: DataFrame) -> DataFrame:
    """One row per order so that an order total counts once.

    Header fields are equal on all rows of an order, so they are grouping
    keys (functionally dependent on ``order_id``). ``order_total`` is the
    largest replicated total on the order's lines, NULL for an order without
    lines; ``line_count`` counts its lines. All NULL ids form one order.
    """
    return fact.groupBy("order_id", "customer_id", "order_date", "canal", "flag_promo_pedido").agg(
        F.max("order_net_amount_replicated").alias("order_total"),
        F.count("line_id").alias("line_count"),
    )


def order_date_bounds(fact: DataFrame) -> DataFrame:
    """One row: first and last non-NULL order date (NULL, NULL for no dated row)."""
    return fact.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def dim_date(fact: DataFrame) -> DataFrame:
    """One row per day between the first and last order date, both included.

    The bounds are one aggregated row; the day sequence is generated from it,
    so the calendar's size depends on the date span, not on the data volume.
    """
    return order_date_bounds(fact).select(
        F.explode(F.sequence("min_date", "max_date")).alias("date")
    )


def orders_without_lines(headers: DataFrame, valid_lines: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Surviving headers with no surviving line, and whether any line was sent.

    Every key of a valid line has a survivor, so the valid lines' order ids are
    enough and repeats among them need not be resolved.
    ``reason`` is ``all_lines_invalid`` when some landed line carries the
    order id, else ``no_lines``. Both checks are anti/semi joins on the key
    (NULL ids never match, so a NULL-id header is always listed).
    """
    missing = headers.join(valid_lines.select("order_id"), on="order_id", how="left_anti")
    sent = landed_lines.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return (
        missing.join(sent.withColumn("_sent", F.lit(True)), on="order_id", how="left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "canal",
            "order_net_amount",
            F.when(F.col("_sent"), "all_lines_invalid").otherwise("no_lines").alias("reason"),
        )
    )


def orphan_order_lines(valid_headers: DataFrame, lines: DataFrame, landed_headers: DataFrame) -> DataFrame:
    """Surviving lines whose order has no surviving header, and whether one was sent.

    As every valid header's id has a survivor, the valid headers' ids are enough.
    """
    orphans = lines.join(valid_headers.select("order_id"), on="order_id", how="left_anti")
    sent = landed_headers.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    return orphans.join(sent.withColumn("_sent", F.lit(True)), on="order_id", how="left").select(
        "order_id",
        "line_id",
        "product_id",
        "order_net_amount_replicated",
        "feed_file",
        F.when(F.col("_sent"), "invalid_header").otherwise("no_header").alias("reason"),
    )
