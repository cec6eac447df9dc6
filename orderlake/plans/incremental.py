"""Incremental landing and merges into the tables that a full refresh stores.

Landing appends new export files to the feed's bronze table. Merging takes the
files that silver does not hold yet. A journal records both, so a run after a stop
neither repeats nor loses rows, and a run also merges what an earlier one landed.

Orders: the stored fact has the surviving copy of every order and line, so new
copies compete with those alone. The fact is partitioned by the month under which
an order was first stored. A correction of the order's date does not move it, an
index tells the month of each order, and a merge reads and rewrites only the months
that hold its orders.

Dimensions: the survivor rule is a total order, so the survivors of the stored
rows and a batch are those of all rows seen, in any grouping of batches.

A silver table whose replacement was cut short is built again from bronze.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import cleaning, modeling
from orderlake.plans import medallion
from orderlake.sources.feeds import FEEDS, land, other_columns, with_feed_columns
from orderlake.sources.journal import INDEXED, LANDED, MERGED, REPLACED, REPLACING, Journal
from orderlake.sources.storage import Warehouse, reliable_checkpoint, run_instant, stored_table

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64
# Up to so many keys are sent to every task instead of shuffling the rows that they pick.
SHORT_LIST = 1_000_000
DIMENSIONS = {"customers": "dim_customer", "products": "dim_product"}


def _write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions that ``df`` has rows for, each written by few tasks.

    ``df`` may read these partitions: Spark puts the new files in their place only
    after all of them are written.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def _matching(rows: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is (or, with ``left_anti``, is not) among ``keys``; NULL equals NULL."""
    wanted = keys.select(F.col(column).alias("_wanted"))
    return rows.join(wanted, F.col(column).eqNullSafe(F.col("_wanted")), how)


def _short(keys: DataFrame) -> DataFrame:
    """Stored keys, sent to every task of a join if they are few; then the other side is not shuffled."""
    return F.broadcast(keys) if keys.count() <= SHORT_LIST else keys


def _in_files(rows: DataFrame, files: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of the export files listed (with ``left_anti``, of all others), without a shuffle of the rows.

    The list has one name for each export file, so every task can hold it.
    """
    return _matching(rows, F.broadcast(files), "feed_file", how)


def _of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the export files listed, read only from where such file names can be.

    A landing run adds its files together, so the range of their names lets the
    Parquet reader skip what other runs have landed.
    """
    first, last, unnamed = files.agg(
        F.min("feed_file"), F.max("feed_file"), F.bool_or(F.col("feed_file").isNull())
    ).first()
    if not unnamed:
        rows = rows.filter(F.col("feed_file").between(first or "", last or ""))
    return _in_files(rows, files)


# Landing by file ----------------------------------------------------------


def land_new_files(
    spark: SparkSession,
    warehouse: Warehouse,
    feed: str,
    arrived: DataFrame,
    ingested_at: dt.datetime | None = None,
) -> None:
    """Append the raw rows of export files that bronze does not hold yet.

    ``arrived`` has whole export files. The journal names the files that were
    landed. Any other is looked up in bronze, as a run that stopped may have begun
    it; then only its missing rows are added.
    """
    at = ingested_at or run_instant()
    journal = Journal(spark, warehouse)
    path = warehouse.path(medallion.BRONZE, feed)
    offered = arrived.groupBy("feed_file").agg(F.count("*").alias("rows"))
    landed = journal.files(LANDED, feed).select(F.col("feed_file").alias("_file"), F.col("rows").alias("_landed"))
    unfinished = reliable_checkpoint(
        offered.join(landed, F.col("feed_file").eqNullSafe(F.col("_file")), "left")
        .filter("_landed IS NULL OR _landed < rows")
        .select(F.lit(feed).alias("table_name"), "feed_file", "rows")
    )
    stored = stored_table(spark, path)
    if stored is None:
        land(arrived, at).write.mode("append").parquet(path)
    elif unfinished.isEmpty():
        return
    else:
        there = reliable_checkpoint(_of_files(stored.select("feed_file"), unfinished).distinct())
        missing = _in_files(_in_files(arrived, unfinished), there, "left_anti")
        if not there.isEmpty():
            begun = with_feed_columns(_of_files(stored, there), FEEDS[feed])
            new = _in_files(arrived, there)
            both = new.unionByName(begun.limit(0), allowMissingColumns=True)
            begun = both.limit(0).unionByName(begun, allowMissingColumns=True)
            missing = missing.unionByName(both.exceptAll(begun), allowMissingColumns=True)
        land(missing, at).write.mode("append").parquet(path)
    journal.note_files(LANDED, unfinished)


# Merging into silver ------------------------------------------------------

# Kept beside the fact for merges: the partition of every order, and valid lines
# whose order has no header yet, as landed.
ORDER_INDEX = "order_index"
WAITING_LINES = "waiting_lines"


def _without_header(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with an order id that is not among those of ``orders``.

    Such lines are few as a rule. Their order ids are found first, so that only the
    ids of the other lines are shuffled.
    """
    ids = lines.select("order_id").filter("order_id IS NOT NULL").distinct()
    missing = reliable_checkpoint(ids.join(orders.select("order_id"), "order_id", "left_anti"))
    return lines.join(_short(missing), "order_id", "left_semi")


def _index_fact(spark: SparkSession, warehouse: Warehouse, stored: DataFrame, unmerged: DataFrame) -> None:
    """List the month of every stored order and the merged lines that wait for a header.

    The lines of ``unmerged`` files are left to the merge of these files.
    """
    orders = stored.groupBy("order_id").agg(F.min(medallion.FIRST_MONTH).alias(medallion.FIRST_MONTH))
    warehouse.write(orders, medallion.SILVER, ORDER_INDEX)
    lines = _in_files(warehouse.read(spark, medallion.BRONZE, "orders_detail"), unmerged, "left_anti")
    indexed = warehouse.read(spark, medallion.SILVER, ORDER_INDEX)
    waiting = _without_header(lines.filter(cleaning.line_is_valid()), indexed)
    warehouse.write(waiting, medallion.SILVER, WAITING_LINES)
    Journal(spark, warehouse).note(INDEXED, "fact_order_line")


def _survivors(new: DataFrame, stored: DataFrame, feed_name: str, types: dict[str, str]) -> DataFrame:
    """The survivors, as text, among landed rows and the typed rows of the fact.

    Typed values are put back into text, which parses to the same values, so all
    rows are compared in one step. Of two copies from one export file the landed one
    is right, as the file is there in full.
    """
    feed = FEEDS[feed_name]
    as_text = stored.withColumns({column: F.col(column).cast("string") for column in types})
    rows = new.withColumn("_stored", F.lit(1)).unionByName(as_text.withColumn("_stored", F.lit(2)), allowMissingColumns=True)
    content = [*feed.content_columns, *other_columns(new.columns, feed)]
    latest, *text = cleaning.survivor_order(content)
    return cleaning.dedupe(rows, feed.key, [latest, F.col("_stored"), *text]).drop("_stored")


def merge_landed_orders(spark: SparkSession, warehouse: Warehouse) -> None:
    """Bring the stored fact and the calendar up to date with all landed header and line files.

    Only the rows of unmerged files are read from bronze, and only the months that
    hold their orders from the fact: the stored copy of an order is its survivor so
    far, and the order index tells its month. Invalid copies never displace a valid
    one, and lines whose header has not arrived wait until it does.

    The fact is built from all of bronze if there is none yet, if a run stopped
    while it was being replaced, or if the name of a stored column changes.
    """
    journal = Journal(spark, warehouse)
    bronze = {feed: warehouse.read(spark, medallion.BRONZE, feed) for feed in medallion.SOURCES["fact_order_line"]}
    of_headers, of_lines = modeling.fact_names(bronze["orders_header"].columns, bronze["orders_detail"].columns)
    path = warehouse.path(medallion.SILVER, "fact_order_line")
    stored = stored_table(spark, path)
    renamed = {name for column, name in {**of_headers, **of_lines}.items() if name != column}
    if stored is None or not journal.is_whole("fact_order_line") or renamed - set(stored.columns):
        medallion.rebuild_silver(spark, warehouse, ["fact_order_line", "dim_date"])
        return
    files = {feed: reliable_checkpoint(journal.unmerged(feed)) for feed in bronze}
    if all(f.isEmpty() for f in files.values()):
        return
    if not journal.is_indexed("fact_order_line"):
        _index_fact(spark, warehouse, stored, files["orders_detail"])
    month = medallion.FIRST_MONTH
    headers = _of_files(bronze["orders_header"], files["orders_header"]).filter(cleaning.header_is_valid())
    lines = _of_files(bronze["orders_detail"], files["orders_detail"]).filter(cleaning.line_is_valid())
    orders = reliable_checkpoint(headers.select("order_id").union(lines.select("order_id")).distinct())
    index = warehouse.read(spark, medallion.SILVER, ORDER_INDEX)
    known = reliable_checkpoint(_matching(index, orders, "order_id").groupBy("order_id").agg(F.min(month).alias(month)))
    # As literals, so that only these months are read; their number is bounded by the calendar.
    months = [row[0] for row in known.select(month).distinct().collect()]
    # The index has every stored order, so these are all that the new rows can meet in the fact.
    known = _short(known)
    old = _matching(stored.filter(F.col(month).isin(months)), known, "order_id")

    old_headers = old.select(*modeling.HEADER_COLUMNS, *(n for n in of_headers.values() if n in old.columns))
    old_headers = old_headers.dropDuplicates(["order_id"]).withColumnsRenamed({n: c for c, n in of_headers.items()})
    line_columns = ["order_id", *modeling.LINE_COLUMNS, *(n for n in of_lines.values() if n in old.columns)]
    old_lines = old.filter("qty_units IS NOT NULL").select(*line_columns).withColumnsRenamed(
        {"line_feed_file": "feed_file", **{n: c for c, n in of_lines.items()}}
    )
    waiting = _matching(warehouse.read(spark, medallion.SILVER, WAITING_LINES), orders, "order_id")
    waiting = _matching(waiting, known, "order_id", "left_anti")
    new_lines = lines.unionByName(waiting, allowMissingColumns=True)
    survivors = reliable_checkpoint(
        cleaning.cast_order_headers(_survivors(headers, old_headers, "orders_header", cleaning.HEADER_TYPES))
    )
    fact = modeling.fact_order_line(
        survivors, cleaning.cast_order_lines(_survivors(new_lines, old_lines, "orders_detail", cleaning.LINE_TYPES))
    )
    first = known.select(F.col("order_id").alias("_known"), F.col(month).alias("_month"))
    fact = reliable_checkpoint(
        medallion.with_first_month(fact)
        .join(first, F.col("order_id").eqNullSafe(F.col("_known")), "left")
        .withColumn(month, F.coalesce("_month", month))
        .drop("_known", "_month")
    )
    months = [row[0] for row in fact.select(month).distinct().collect()]
    others = _matching(stored.filter(F.col(month).isin(months)), known, "order_id", "left_anti")
    replaced = fact.unionByName(others, allowMissingColumns=True)

    # What is added twice by a run that stops and is repeated does no harm in these two.
    unmatched = _without_header(lines, survivors)
    unmatched.write.mode("append").parquet(warehouse.path(medallion.SILVER, WAITING_LINES))
    added = _matching(fact.select("order_id", month).distinct(), known, "order_id", "left_anti")
    added.write.mode("append").parquet(warehouse.path(medallion.SILVER, ORDER_INDEX))
    journal.note(REPLACING, "fact_order_line")
    _write_partitions(replaced, path, month)
    journal.note(REPLACED, "fact_order_line")
    medallion.store_calendar(spark, warehouse)
    for merged in files.values():
        journal.note_files(MERGED, merged)


def merge_order_batch(
    spark: SparkSession, warehouse: Warehouse, headers: DataFrame, lines: DataFrame
) -> None:
    """Land newly arrived header and line files and bring the stored fact up to date.

    Files that an earlier run landed without merging them are merged as well.
    Applying a batch again changes nothing.
    """
    at = run_instant()
    land_new_files(spark, warehouse, "orders_header", headers, at)
    land_new_files(spark, warehouse, "orders_detail", lines, at)
    merge_landed_orders(spark, warehouse)


def merge_landed_dimension(spark: SparkSession, warehouse: Warehouse, feed: str) -> None:
    """Bring ``dim_customer`` or ``dim_product`` up to date with all landed files of its feed.

    A copy replaces the stored row if the survivor rule prefers it. Between equal
    copies the one landed first stays.
    """
    table = DIMENSIONS[feed]
    journal = Journal(spark, warehouse)
    stored = stored_table(spark, warehouse.path(medallion.SILVER, table))
    if stored is None or not journal.is_whole(table):
        medallion.rebuild_silver(spark, warehouse, [table])
        return
    files = reliable_checkpoint(journal.unmerged(feed))
    if files.isEmpty():
        return
    landed = _of_files(warehouse.read(spark, medallion.BRONZE, feed), files)
    rows = stored.unionByName(landed, allowMissingColumns=True)
    content = [*FEEDS[feed].content_columns, *other_columns(rows.columns, FEEDS[feed])]
    order = [*cleaning.survivor_order(content), F.col("ingestion_timestamp")]
    merged = reliable_checkpoint(cleaning.dedupe(rows, FEEDS[feed].key, order))
    journal.note(REPLACING, table)
    warehouse.write(merged, medallion.SILVER, table)
    journal.note(REPLACED, table)
    journal.note_files(MERGED, files)


def merge_dimension_batch(spark: SparkSession, warehouse: Warehouse, feed: str, arrived: DataFrame) -> None:
    """Land newly arrived files of ``customers`` or ``products`` and merge them into the dimension."""
    land_new_files(spark, warehouse, feed, arrived)
    merge_landed_dimension(spark, warehouse, feed)


def refresh_with_new_files(spark: SparkSession, warehouse: Warehouse, arrived: dict[str, DataFrame]) -> None:
    """Take new export files through bronze, silver and gold; the regular run after a first full load.

    ``arrived`` has the rows of whole export files by feed; a feed without new files
    may be left out. All nine tables end as one full refresh over all files would
    leave them. A run that stopped after any step is made good by the next one,
    whether it is offered the same files or others.
    """
    at = run_instant()
    for feed, rows in arrived.items():
        land_new_files(spark, warehouse, feed, rows, at)
    merge_landed_orders(spark, warehouse)
    for feed in DIMENSIONS:
        merge_landed_dimension(spark, warehouse, feed)
    medallion.gold_from_silver(spark, warehouse)


# Survivors as the state of streams ----------------------------------------


@dataclass(frozen=True)
class SurvivorTable:
    """A stored table of survivors of one feed, bucketed by a key column."""

    warehouse: Warehouse
    feed: str
    name: str
    bucket_key: str
    buckets: int = DEFAULT_BUCKETS

    @property
    def path(self) -> str:
        return self.warehouse.path("silver", self.name)

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(self.bucket_key), F.lit(self.buckets)).cast("int"))

    def read(self, spark: SparkSession) -> DataFrame | None:
        return stored_table(spark, self.path)

    def merge(self, spark: SparkSession, batch: DataFrame, prepare=None) -> DataFrame:
        """Merge landed rows into the survivors; return the touched bucket ids.

        ``prepare`` filters the batch before merging (the validity rule).
        """
        if prepare is not None:
            batch = prepare(batch)
        batch = self.bucket_of(batch)
        touched = batch.select(BUCKET).distinct()
        stored = self.read(spark)
        rows = batch
        if stored is not None:
            rows = stored.join(F.broadcast(touched), on=BUCKET, how="left_semi").select(
                *batch.columns
            ).unionByName(batch)
        _write_partitions(cleaning.dedupe_feed(rows, self.feed), self.path, BUCKET)
        return touched
