"""The four raw feeds of the order system and how they are landed.

Each feed is a set of comma-separated export files whose columns are all
text. ``feed_file`` names the export file a row arrived in; landing keeps it
and stamps two lineage columns, ``source_file`` and ``ingestion_timestamp``
(exports cannot use these two names). Columns that exports gain are kept.
Nothing is typed, trimmed, filtered or deduplicated when landing.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Feed:
    """One raw feed: its table name, file pattern, key and text columns."""

    name: str
    pattern: str
    key: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def content_columns(self) -> tuple[str, ...]:
        """Columns other than the key and ``feed_file``, in table order."""
        return tuple(c for c in self.columns if c not in self.key and c != "feed_file")


ORDERS_HEADER = Feed(
    "orders_header",
    "orders_header*.csv",
    ("order_id",),
    (
        "order_id",
        "customer_id",
        "order_date",
        "canal",
        "flag_promo_pedido",
        "order_net_amount",
        "order_gross_amount",
        "feed_file",
    ),
)
ORDERS_DETAIL = Feed(
    "orders_detail",
    "orders_detail*.csv",
    ("order_id", "line_id"),
    (
        "order_id",
        "line_id",
        "product_id",
        "product_category",
        "qty_units",
        "unit_price",
        "discount_amount",
        "promo_flag",
        "line_net_amount",
        "order_net_amount_replicated",
        "feed_file",
    ),
)
CUSTOMERS = Feed(
    "customers", "customers*.csv", ("customer_id",), ("customer_id", "customer_name", "feed_file")
)
PRODUCTS = Feed(
    "products", "products*.csv", ("product_id",), ("product_id", "product_name", "feed_file")
)

FEEDS: dict[str, Feed] = {f.name: f for f in (ORDERS_HEADER, ORDERS_DETAIL, CUSTOMERS, PRODUCTS)}

LINEAGE_COLUMNS = ("source_file", "ingestion_timestamp")


def with_feed_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """The feed's columns in their order, then any others by name, all as text.

    A column that the rows lack is NULL. Columns that the feed does not know are
    kept, so exports may gain columns at any time.
    """
    have = {c.lower(): c for c in df.columns}
    known = [
        F.col(f"`{have[c]}`").cast("string").alias(c) if c in have else F.lit(None).cast("string").alias(c)
        for c in feed.columns
    ]
    others = [F.col(f"`{c}`").cast("string").alias(c) for c in other_columns(df.columns, feed)]
    return df.select(*known, *others)


def other_columns(columns: Iterable[str], feed: Feed) -> list[str]:
    """Columns beyond those of the feed and its lineage, by name."""
    known = {*feed.columns, *LINEAGE_COLUMNS}
    return sorted(c for c in columns if c.lower() not in known)


def read_feed_parquet(spark: SparkSession, source_dir: str, feed: Feed | str) -> DataFrame:
    """A feed already collected as ``<source_dir>/<name>.parquet``, columns matched by name.

    Its files may have different columns; see ``with_feed_columns``.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    df = spark.read.option("mergeSchema", True).parquet(f"{source_dir.rstrip('/')}/{feed.name}.parquet")
    return with_feed_columns(df, feed)


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Export files by the column names in their first line.

    One pass over the lines of the files. Only file names come to the driver, one
    list for each layout that exports have ever had.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    first = lines.filter("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect():
        names = tuple(next(csv.reader([row.header.lstrip("\ufeff")])))
        found.setdefault(names, []).extend(unquote(file) for file in row.files)
    return found


def read_feed_csv(
    spark: SparkSession, source_dir: str, feed: Feed | str, pattern: str | None = None
) -> DataFrame:
    """Every export file of a feed under ``source_dir`` as one all-text table.

    ``pattern`` overrides the feed's file name pattern (``orders_header*.csv``).

    Columns are matched by the names in each file's header row, never by
    position, so files may list them in any order, gain new ones (NULL in the
    files before) or lack some. A file without the feed's key columns fails the
    read. Empty fields become NULL; the text ``NULL`` stays text. When files carry
    no ``feed_file`` column, it is filled with the base name of the file each
    row came from. A pattern with no match fails.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    path = f"{source_dir.rstrip('/')}/{pattern or feed.pattern}"
    parts = []
    for names, files in sorted(_files_by_header(spark, path).items()):
        absent = set(feed.key) - {name.lower() for name in names}
        if absent:
            raise ValueError(f"export files without {sorted(absent)}: {sorted(files)[:3]}")
        schema = StructType([StructField(name, StringType(), True) for name in names])
        df = spark.read.option("header", True).schema(schema).csv(files)
        if "feed_file" not in names:
            df = df.withColumn("feed_file", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))
        parts.append(df)
    if not parts:
        return spark.createDataFrame([], feed.schema)
    return with_feed_columns(reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts), feed)


def read_feed(spark: SparkSession, source_dir: str, feed: Feed | str, fmt: str = "parquet") -> DataFrame:
    """Read a raw feed in ``parquet`` (one table per feed) or ``csv`` (export files)."""
    if fmt == "parquet":
        return read_feed_parquet(spark, source_dir, feed)
    if fmt == "csv":
        return read_feed_csv(spark, source_dir, feed)
    raise ValueError(f"unknown feed format {fmt!r}")


def land(raw: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Bronze copy of a raw feed: every row unchanged plus lineage.

    ``source_file`` is the export file the row arrived in (its ``feed_file``)
    and ``ingestion_timestamp`` the instant the landing run started, the same
    on every row of one run.
    """
    return raw.withColumns(
        {
            "source_file": F.col("feed_file"),
            "ingestion_timestamp": F.lit(ingested_at).cast("timestamp"),
        }
    )
