"""Continuous landing and running aggregates of the order feeds.

Export files arrive in an incoming folder (one Parquet or CSV file per
export). A file-stream source picks them up in arrival order; progress is
kept in a checkpoint folder, so a stopped query restarts where it left off
and lands every file exactly once. Landed rows go to the bronze table that
the other jobs use.

The running aggregates keep the order-header survivors as state (see
``orderlake.plans.incremental``) in ``foreachBatch``. Each micro-batch reads the stored survivors of only the
orders it carries and folds retractions (replaced survivors) and insertions
(new survivors) into a small table: per (day, channel) for daily sales, per
(customer, day) for the running customer features. A replayed micro-batch
skips what it already folded and repeats only idempotent steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions import exact_sums
from orderlake.operators import cleaning
from orderlake.plans.incremental import SurvivorTable
from orderlake.sources.feeds import FEEDS
from orderlake.sources.storage import Warehouse, reliable_checkpoint, stored_table


def read_feed_stream(
    spark: SparkSession, feed: str, incoming_dir: str, fmt: str = "parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Stream of raw rows of one feed from files arriving in ``incoming_dir``."""
    reader = spark.readStream.schema(FEEDS[feed].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return reader.format(fmt).load(incoming_dir).select(*FEEDS[feed].columns)


def with_stream_lineage(raw: DataFrame) -> DataFrame:
    """Lineage for streamed rows: the export file, and the batch's processing time."""
    return raw.withColumns(
        {"source_file": F.col("feed_file"), "ingestion_timestamp": F.current_timestamp()}
    )


def _append_once(path: str):
    """A micro-batch writer that appends to a table and can be repeated.

    Only the first micro-batch after a start can have been written before. Its
    rows keep their processing time when it is repeated, which finds them again.
    """
    first = True

    def append(rows: DataFrame, _batch_id: int) -> None:
        nonlocal first
        if first:
            time = rows.select(F.unix_micros("ingestion_timestamp")).first()
            stored = stored_table(rows.sparkSession, path)
            if time is not None and stored is not None:
                written = stored.filter(F.col("ingestion_timestamp") == F.timestamp_micros(F.lit(time[0])))
                if not written.isEmpty():
                    rows = rows.exceptAll(written.select(rows.columns))
        rows.write.mode("append").parquet(path)
        first = False

    return append


def start_landing(
    spark: SparkSession,
    feed: str,
    incoming_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
    files_per_batch: int | None = None,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Land a feed continuously into its bronze table (append, exactly once).

    With ``available_now`` the query lands what has arrived and stops;
    otherwise it keeps polling the folder every ``interval``.
    """
    rows = with_stream_lineage(read_feed_stream(spark, feed, incoming_dir, fmt, files_per_batch))
    writer = rows.writeStream.foreachBatch(_append_once(warehouse.path("bronze", feed))).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def header_survivors(warehouse: Warehouse, name: str) -> SurvivorTable:
    return SurvivorTable(warehouse, "orders_header", name, "order_id")


_COUNTS = ("orders", "_ids", "_nan", "_pos_inf", "_neg_inf")


def _signed_parts(rows: DataFrame, keys: list[str], sign: int) -> DataFrame:
    """Counts and exact sums of typed survivors by ``keys``, times ``sign``.

    Every key has one row of counts and one for each digit place of its sum
    (``orderlake.functions.exact_sums``).
    """
    amount = F.col("order_net_amount")
    ones = {
        "orders": F.lit(True),
        "_ids": F.col("order_id").isNotNull(),
        "_nan": F.isnan(amount),
        "_pos_inf": amount == F.lit(float("inf")),
        "_neg_inf": amount == F.lit(float("-inf")),
    }
    finite = F.when(exact_sums.is_finite(amount), exact_sums.digits(amount))
    none = F.array(F.lit(None).cast(exact_sums.DIGIT))
    parts = rows.select(*keys, F.explode(F.concat(none, F.coalesce(finite, none))).alias("_part"), *(c.alias(n) for n, c in ones.items()))
    counted = F.col("_part").isNull()
    return parts.groupBy(*keys, F.col("_part.place").alias("_place")).agg(
        *(F.lit(sign) * F.count_if(counted & F.col(name)).alias(name) for name in _COUNTS),
        (F.lit(sign) * F.sum("_part.digit")).cast("decimal(38,0)").alias("_digit"),
    ).toDF(*keys, "_place", *_COUNTS, "_digit")


def _folded(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Signed parts added up."""
    return parts.groupBy(*keys, "_place").agg(
        *(F.sum(name).alias(name) for name in _COUNTS), F.sum("_digit").cast("decimal(38,0)").alias("_digit")
    )


def _net_sales() -> Column:
    """Aggregate: the sum of amounts from their folded parts."""
    nan, up, down = (F.sum(name) for name in ("_nan", "_pos_inf", "_neg_inf"))
    return (
        F.when((nan > 0) | ((up > 0) & (down > 0)), F.lit(float("nan")))
        .when(up > 0, F.lit(float("inf")))
        .when(down > 0, F.lit(float("-inf")))
        .otherwise(exact_sums.total(F.col("_place"), F.col("_digit")))
    )


def daily_sales_net(df: DataFrame) -> DataFrame:
    """The stored daily parts as (date, channel, orders, net_sales)."""
    return df.groupBy("order_date", "canal").agg(F.sum("orders").alias("orders"), _net_sales().alias("net_sales"))


def _dated(rows: DataFrame) -> DataFrame:
    return cleaning.cast_order_headers(rows).filter(F.col("order_date").isNotNull())


def read_daily_totals(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest complete daily totals under ``path``, or None before the first batch.

    Two versions take turns, so the one before stays until the new one is whole.
    """
    versions = stored_table(spark, path)
    if versions is None:
        return None
    latest = versions.agg(F.max("_batch_id")).first()[0]
    return versions.filter(F.col("_batch_id") == F.lit(latest)).drop("version")


def start_daily_channel_sales(
    spark: SparkSession,
    incoming_dir: str,
    warehouse: Warehouse,
    state_name: str,
    output_table: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain daily valid orders and net sales per channel incrementally.

    Each micro-batch reads only the stored survivors of the orders it
    carries, computes their new survivors, and folds the difference into
    the daily table: -1 for each replaced survivor, +1 for each new one, so
    late rows and corrections count once, with the surviving copy. The
    daily table (bounded by days and channels) stores the id of the last
    batch it absorbed; a replayed batch skips the fold and only repeats the
    idempotent survivor merge. Finite amounts are summed exactly and NaN and
    infinite ones counted apart, so retractions leave no trace.
    """
    state = header_survivors(warehouse, state_name)
    out_path = warehouse.path("gold", output_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumns(
            {"source_file": F.col("feed_file"), "ingestion_timestamp": F.current_timestamp()}
        )
        valid = landed.filter(cleaning.header_is_valid())
        daily = read_daily_totals(spark, out_path)
        last = daily.agg(F.max("_batch_id")).first()[0] if daily is not None else None
        # Totals without rows, as after batches without a valid header, have no last batch.
        done = last is not None and last >= batch_id
        if not done:
            keys = valid.select("order_id").distinct()
            stored = state.read(spark)
            old = (
                stored.join(keys, stored["order_id"].eqNullSafe(keys["order_id"]), "left_semi").drop("_bucket")
                if stored is not None
                else spark.createDataFrame([], valid.schema)
            )
            new = cleaning.dedupe_feed(old.unionByName(valid), "orders_header")
            keys = ["order_date", "canal"]
            parts = _signed_parts(_dated(new), keys, 1).unionByName(_signed_parts(_dated(old), keys, -1))
            if daily is not None:
                parts = parts.unionByName(daily.drop("_batch_id"))
            left = (F.col("orders") != 0) | (F.col("_digit") != 0)
            folded = _folded(parts, keys).filter(left).withColumn("_batch_id", F.lit(batch_id).cast("long"))
            # One small file, so that a version is there whole or not at all.
            folded = reliable_checkpoint(folded.coalesce(1))
            folded.write.mode("overwrite").parquet(f"{out_path}/version={batch_id % 2}")
        state.merge(spark, landed, lambda df: df.filter(cleaning.header_is_valid()))

    rows = read_feed_stream(spark, "orders_header", incoming_dir, fmt, files_per_batch)
    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


_CUSTOMER_DAY = ["_cbucket", "customer_id", "order_date"]


def _in_buckets(rows: DataFrame, channel: str, buckets: int) -> DataFrame:
    """Typed survivors of one channel with the hash bucket of their customer."""
    typed = cleaning.cast_order_headers(rows).filter(F.col("canal") == F.lit(channel))
    return typed.withColumn("_cbucket", F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int"))


def running_features_from_days(days: DataFrame) -> DataFrame:
    """Per-customer all-history order features from the per-(customer, day) table."""
    day = F.when(F.col("orders") > 0, F.col("order_date"))
    dated = F.coalesce(F.sum(F.when(day.isNotNull(), F.col("orders"))), F.lit(0))
    first, last = F.min(day), F.max(day)
    return (
        days.groupBy("customer_id")
        .agg(
            F.sum("_ids").alias("order_count"),
            _net_sales().alias("net_sales"),
            first.alias("first_order_date"),
            last.alias("last_order_date"),
            F.when(dated >= 2, F.datediff(last, first) / (dated - 1)).otherwise(F.lit(0.0)).alias("dias_promedio_entre_pedidos"),
            F.sum("orders").alias("_orders"),
        )
        .filter(F.col("_orders") > 0)
        .drop("_orders")
    )


def start_customer_running_features(
    spark: SparkSession,
    incoming_dir: str,
    warehouse: Warehouse,
    state_name: str,
    days_table: str,
    checkpoint_dir: str,
    channel: str = "tradicional",
    buckets: int = 64,
    fmt: str = "parquet",
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Maintain per-customer all-history order features of one channel incrementally.

    State: the header survivors, and a per-(customer, order day) table of
    counts and exact sum parts, partitioned into hash buckets of the
    customer. Each micro-batch folds -1 for replaced survivors and +1 for
    new ones into the buckets of the customers it touches and rewrites
    only those; each bucket stores the last batch it absorbed, so a replayed
    batch folds only into buckets it had not reached, and then repeats the
    idempotent survivor merge. Read the features with
    ``running_features_from_days``.
    """
    state = header_survivors(warehouse, state_name)
    days_path = warehouse.path("gold", days_table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumns(
            {"source_file": F.col("feed_file"), "ingestion_timestamp": F.current_timestamp()}
        )
        valid = landed.filter(cleaning.header_is_valid())
        keys = valid.select("order_id").distinct()
        stored = state.read(spark)
        old = (
            stored.join(keys, stored["order_id"].eqNullSafe(keys["order_id"]), "left_semi").drop("_bucket")
            if stored is not None
            else spark.createDataFrame([], valid.schema)
        )
        new = cleaning.dedupe_feed(old.unionByName(valid), "orders_header")
        deltas = _signed_parts(_in_buckets(new, channel, buckets), _CUSTOMER_DAY, 1).unionByName(
            _signed_parts(_in_buckets(old, channel, buckets), _CUSTOMER_DAY, -1)
        )
        days = stored_table(spark, days_path)
        if days is not None:
            reached = days.groupBy("_cbucket").agg(F.max("_batch_id").alias("_last"))
            deltas = deltas.join(F.broadcast(reached), on="_cbucket", how="left").filter(
                F.col("_last").isNull() | (F.col("_last") < batch_id)
            ).drop("_last")
            touched = deltas.select("_cbucket").distinct()
            deltas = deltas.unionByName(
                days.join(F.broadcast(touched), on="_cbucket", how="left_semi").drop("_batch_id")
            )
        # Parts that cancel out stay, so that a bucket without others is replaced too.
        folded = _folded(deltas, _CUSTOMER_DAY).withColumn("_batch_id", F.lit(batch_id).cast("long"))
        (
            folded.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_cbucket")
            .parquet(days_path)
        )
        state.merge(spark, landed, lambda df: df.filter(cleaning.header_is_valid()))

    rows = read_feed_stream(spark, "orders_header", incoming_dir, fmt, files_per_batch)
    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
