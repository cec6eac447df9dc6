"""The medallion refresh: raw feeds to bronze, silver and gold, stored.

Each stage reads what the previous stage stored, so a stage can be rerun on
its own. Gold is only rebuilt after every silver table of the same run was
written: a failure part-way leaves the previous gold table in place rather
than one built from a mix of old and new silver tables. A journal beside the
tables records what was built from which export files, for the runs that merge
later files (``orderlake.plans.incremental``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, features, modeling
from orderlake.sources.feeds import FEEDS, land, read_feed
from orderlake.sources.journal import LANDED, MERGED, REBUILT, REPLACING, Journal
from orderlake.sources.storage import Warehouse, reliable_checkpoint, run_instant

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
SILVER_TABLES = ("fact_order_line", "dim_customer", "dim_product", "dim_date")
# The feeds whose export files each silver table is made from; the calendar follows the fact.
SOURCES = {
    "fact_order_line": ("orders_header", "orders_detail"),
    "dim_customer": ("customers",),
    "dim_product": ("products",),
    "dim_date": (),
}
FIRST_MONTH = "first_month"


def land_one(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    fmt: str = "parquet",
    warehouse: Warehouse | None = None,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Land one feed as its bronze table, replacing the previous load; return it."""
    wh = warehouse or Warehouse.of(spark)
    df = land(read_feed(spark, source_dir, feed, fmt), ingested_at or run_instant())
    wh.write(df, BRONZE, feed)
    return wh.read(spark, BRONZE, feed)


def bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    warehouse: Warehouse | None = None,
    ingested_at: dt.datetime | None = None,
) -> DataFrame:
    """Land the four feeds with one run instant; one row per table written.

    A missing or empty feed fails the run before anything is written.
    """
    wh = warehouse or Warehouse.of(spark)
    at = ingested_at or run_instant()
    raws = {name: read_feed(spark, source_dir, name, fmt) for name in FEEDS}
    for name, raw in raws.items():
        if raw.isEmpty():
            raise ValueError(f"feed {name} has no rows under {source_dir}")
    Journal(spark, wh).clear()
    for name, raw in raws.items():
        wh.write(land(raw, at), BRONZE, name)
    return _table_counts(
        spark,
        wh,
        BRONZE,
        list(FEEDS),
        extra=lambda df: F.count_distinct("feed_file").alias("file_count"),
    )


def _table_counts(spark, wh: Warehouse, layer: str, tables: list[str], extra=None) -> DataFrame:
    parts = []
    for t in tables:
        df = wh.read(spark, layer, t)
        aggs = [F.count(F.lit(1)).alias("row_count")]
        if extra is not None:
            aggs.append(extra(df))
        parts.append(df.agg(*aggs).select(F.lit(t).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_silver(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The silver tables that can be made from the landed feeds given (lazy)."""
    silver = {}
    if "orders_header" in bronze:
        headers = cleaning.dedup_order_headers(bronze["orders_header"])
        lines = cleaning.dedup_order_lines(bronze["orders_detail"])
        silver["fact_order_line"] = modeling.fact_order_line(headers, lines)
        silver["dim_date"] = modeling.dim_date(silver["fact_order_line"])
    if "customers" in bronze:
        silver["dim_customer"] = cleaning.dim_customer(bronze["customers"])
    if "products" in bronze:
        silver["dim_product"] = cleaning.dim_product(bronze["products"])
    return silver


def with_first_month(fact: DataFrame) -> DataFrame:
    """The fact with the month (yyyymm, 0 without a date) under which an order is first stored."""
    month = F.year("order_date") * 100 + F.month("order_date")
    return fact.withColumn(FIRST_MONTH, F.coalesce(month, F.lit(0)))


def write_fact(warehouse: Warehouse, fact: DataFrame) -> None:
    """Store the order-line fact by month, replacing it.

    Merges replace single months of this table. Rows are gathered by month
    first, so each month has few files.
    """
    rows = with_first_month(fact).hint("rebalance", FIRST_MONTH)
    warehouse.write(rows, SILVER, "fact_order_line", partition_by=[FIRST_MONTH])


def store_fact(spark: SparkSession, warehouse: Warehouse, fact: DataFrame) -> DataFrame:
    """Store an order-line fact that need not come from bronze, and return the stored copy.

    The next merge of new files builds it again from bronze.
    """
    Journal(spark, warehouse).note(REPLACING, "fact_order_line")
    write_fact(warehouse, fact)
    return read_fact(spark, warehouse)


def read_fact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The stored order-line fact, with the columns that exports have gained at the end."""
    stored = warehouse.read(spark, SILVER, "fact_order_line").drop(FIRST_MONTH)
    return stored.select(*modeling.FACT_COLUMNS, *sorted(set(stored.columns) - set(modeling.FACT_COLUMNS)))


def store_calendar(spark: SparkSession, warehouse: Warehouse) -> None:
    """Store the calendar of the stored fact's order dates; none while there is no order."""
    if warehouse.exists(spark, SILVER, "fact_order_line"):
        warehouse.write(modeling.dim_date(read_fact(spark, warehouse)), SILVER, "dim_date")


def landed_file_counts(spark: SparkSession, warehouse: Warehouse, feeds: Sequence[str] = tuple(FEEDS)) -> DataFrame:
    """Rows landed per (table, export file)."""
    parts = [
        warehouse.read(spark, BRONZE, f)
        .groupBy("feed_file")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(f).alias("table_name"), "feed_file", "rows")
        for f in feeds
    ]
    return reduce(DataFrame.unionByName, parts)


def rebuild_silver(spark: SparkSession, warehouse: Warehouse, tables: Sequence[str] = SILVER_TABLES) -> None:
    """Write silver tables anew from all of bronze, replacing them.

    The calendar is derived from the stored fact, so the fact's join is not
    recomputed for it.
    """
    journal = Journal(spark, warehouse)
    feeds = [feed for table in tables for feed in SOURCES[table]]
    # Counted before the tables are read, so a file that arrives meanwhile counts as unmerged.
    files = reliable_checkpoint(landed_file_counts(spark, warehouse, feeds))
    journal.note(REPLACING, *tables)
    silver = build_silver({name: warehouse.read(spark, BRONZE, name) for name in feeds})
    for table in tables:
        if table == "fact_order_line":
            write_fact(warehouse, silver[table])
        elif table == "dim_date":
            store_calendar(spark, warehouse)
        else:
            warehouse.write(silver[table], SILVER, table)
    journal.note_files(LANDED, files)
    journal.note_files(MERGED, files)
    journal.note(REBUILT, *tables)


def silver_from_bronze(spark: SparkSession, warehouse: Warehouse | None = None) -> DataFrame:
    """Read the stored bronze tables, write the four silver tables, return their counts."""
    wh = warehouse or Warehouse.of(spark)
    rebuild_silver(spark, wh)
    return _table_counts(spark, wh, SILVER, list(SILVER_TABLES))


def gold_from_silver(
    spark: SparkSession,
    warehouse: Warehouse | None = None,
    channel: str = features.TRADITIONAL,
    months: int = 3,
) -> DataFrame:
    """Read the stored fact, write gold ``dim_features`` (replacing it), return it."""
    wh = warehouse or Warehouse.of(spark)
    fact = read_fact(spark, wh)
    wh.write(features.customer_features(fact, channel, months), GOLD, "dim_features")
    return wh.read(spark, GOLD, "dim_features")


def silver_star_schema(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land the feeds, then build and store the silver star schema from bronze."""
    wh = Warehouse.of(spark)
    bronze_ingest(spark, source_dir, fmt, wh)
    return silver_from_bronze(spark, wh)


def full_refresh(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", warehouse: Warehouse | None = None
) -> DataFrame:
    """Raw feeds to gold, storing all nine tables; returns the feature table."""
    wh = warehouse or Warehouse.of(spark)
    bronze_ingest(spark, source_dir, fmt, wh)
    silver_from_bronze(spark, wh)
    return gold_from_silver(spark, wh)


def write_silver_table(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Store one silver table that need not come from bronze, and return the stored copy."""
    wh = Warehouse.of(spark)
    Journal(spark, wh).note(REPLACING, name)
    wh.write(df, SILVER, name)
    return wh.read(spark, SILVER, name)


def write_table(spark: SparkSession, layer: str, name: str, df: DataFrame, partition_by=None) -> DataFrame:
    """Store a table of any layer (replacing it) and return the stored copy."""
    wh = Warehouse.of(spark)
    wh.write(df, layer, name, partition_by=partition_by)
    return wh.read(spark, layer, name)
