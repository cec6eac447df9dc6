"""Lazy access to the layers of one run over a folder of raw feeds.

``Layers`` reads the four raw feeds, lands them with one run instant, and
derives the silver tables from them on demand. Everything stays lazy: each
property returns a DataFrame plan, and Spark reads only the columns and
rows the final query needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import cleaning, modeling
from orderlake.sources.feeds import land, read_feed
from orderlake.sources.storage import run_instant


class Layers:
    """Bronze and silver views of a folder of raw feeds, for one run."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        fmt: str = "parquet",
        ingested_at: dt.datetime | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self.ingested_at = ingested_at or run_instant()

    def raw(self, feed: str) -> DataFrame:
        return read_feed(self.spark, self.source_dir, feed, self.fmt)

    def landed(self, feed: str) -> DataFrame:
        return land(self.raw(feed), self.ingested_at)

    @cached_property
    def landed_headers(self) -> DataFrame:
        return self.landed("orders_header")

    @cached_property
    def landed_lines(self) -> DataFrame:
        return self.landed("orders_detail")

    @cached_property
    def landed_customers(self) -> DataFrame:
        return self.landed("customers")

    @cached_property
    def landed_products(self) -> DataFrame:
        return self.landed("products")

    @cached_property
    def headers(self) -> DataFrame:
        """Surviving valid typed headers, one per order id."""
        return cleaning.dedup_order_headers(self.landed_headers)

    @cached_property
    def lines(self) -> DataFrame:
        """Surviving valid typed lines, one per (order id, line id)."""
        return cleaning.dedup_order_lines(self.landed_lines)

    @cached_property
    def fact(self) -> DataFrame:
        return modeling.fact_order_line(self.headers, self.lines)

    @cached_property
    def grain(self) -> DataFrame:
        return modeling.order_grain(self.fact)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.dim_customer(self.landed_customers)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.dim_product(self.landed_products)
