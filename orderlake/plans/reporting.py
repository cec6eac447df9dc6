"""The reporting tables, published together from one state of the stored silver tables.

There are two places for the whole set. A run writes into the one that readers do not
use and then records it as the current one, in a single small file. Until then, and
if the run fails, readers see the earlier set unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import analytics, features, modeling
from orderlake.plans import medallion
from orderlake.sources.journal import Journal
from orderlake.sources.storage import Warehouse, reliable_checkpoint

PUBLISHED = "published"
PLACES = ("reports_a", "reports_b")
REPORTS = (
    "dim_features", "customer_lifetime_summary", "monthly_customer_activity", "daily_channel_sales",
    "category_sales_trailing_window", "promo_share_by_category_month", "top_products_per_category",
    "customer_cohort_retention",
)


def build_reports(fact: DataFrame, grain: DataFrame, calendar: DataFrame) -> dict[str, DataFrame]:
    """The reporting tables by name, from the order-line fact, its order grain and the calendar (lazy)."""
    tables = (
        features.customer_features(fact),
        analytics.customer_lifetime_summary(grain),
        analytics.monthly_customer_activity(grain),
        analytics.daily_channel_sales(grain, calendar),
        analytics.category_sales_trailing_window(fact),
        analytics.promo_share_by_category_month(fact),
        analytics.top_products_per_category(fact),
        analytics.customer_cohort_retention(grain),
    )
    return dict(zip(REPORTS, tables, strict=True))


def _current(spark: SparkSession, warehouse: Warehouse) -> str | None:
    """The place of the published set, or None before the first one."""
    return Journal(spark, warehouse).latest(PUBLISHED)


def read_report(spark: SparkSession, warehouse: Warehouse, name: str) -> DataFrame:
    """A published reporting table."""
    place = _current(spark, warehouse)
    if place is None:
        raise ValueError("no reporting tables have been published")
    return warehouse.read(spark, f"{medallion.GOLD}/{place}", name)


def publish_reports(spark: SparkSession, warehouse: Warehouse | None = None) -> DataFrame:
    """Build all reporting tables from stored silver and publish them at once.

    Returns ``table_name`` and ``row_count`` of each. Raises if a run has left a silver
    table half replaced; the next merge or rebuild of silver makes it whole.
    """
    wh = warehouse or Warehouse.of(spark)
    journal = Journal(spark, wh)
    if not all(map(journal.is_whole, ("fact_order_line", "dim_date"))):
        raise ValueError("the silver tables are not complete; refresh them first")
    place = next(p for p in PLACES if p != _current(spark, wh))
    # One copy of the fact's rows that all tables are made from, whatever is stored meanwhile.
    fact = reliable_checkpoint(medallion.read_fact(spark, wh).select(*modeling.FACT_COLUMNS))
    grain = reliable_checkpoint(modeling.order_grain(fact))
    for name, table in build_reports(fact, grain, modeling.dim_date(fact)).items():
        wh.write(table, f"{medallion.GOLD}/{place}", name)
    journal.note(PUBLISHED, place)
    counts = [
        read_report(spark, wh, name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in REPORTS
    ]
    return reduce(DataFrame.unionByName, counts)
