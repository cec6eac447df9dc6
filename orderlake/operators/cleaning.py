"""Silver cleaning: typing, validity, survivor deduplication, quarantine.

Typing never fails the job: a value whose text does not have the expected
shape becomes NULL (see ``orderlake.functions.parsing``).

Validity comes before deduplication, so a valid copy of a key beats a later
invalid one. Among valid copies the survivor is the copy from the latest
export file (greatest ``feed_file``); remaining ties go to the copy whose
original text, column by column in table order, is smallest with NULLs last.
The rule is a total order on distinct rows, so the survivor does not depend
on partitioning or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.parsing import parse_date, parse_double, parse_int
from orderlake.sources.feeds import FEEDS, LINEAGE_COLUMNS, other_columns

# Target types of the typed columns, per feed.
HEADER_TYPES = {
    "order_date": "date",
    "flag_promo_pedido": "int",
    "order_net_amount": "double",
    "order_gross_amount": "double",
}
LINE_TYPES = {
    "qty_units": "double",
    "unit_price": "double",
    "discount_amount": "double",
    "promo_flag": "int",
    "line_net_amount": "double",
    "order_net_amount_replicated": "double",
}

_PARSERS = {"date": parse_date, "int": parse_int, "double": parse_double}


def typed(column: str, type_name: str) -> Column:
    """The typed value of a text column under the strict parsing rules."""
    return _PARSERS[type_name](column)


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Replace text columns by their typed values, keeping column order."""
    return df.withColumns({c: typed(c, t).alias(c) for c, t in types.items()})


def cast_order_headers(landed: DataFrame) -> DataFrame:
    """Typed order headers: date, integer promo flag, double amounts; lineage kept."""
    return cast_columns(landed, HEADER_TYPES)


def cast_order_lines(landed: DataFrame) -> DataFrame:
    """Typed order lines: double quantities and amounts, int promo flag.

    The line's own lineage columns are dropped so that they cannot collide
    with the header's in the order-line fact; ``feed_file`` stays.
    """
    return cast_columns(landed.drop(*LINEAGE_COLUMNS), LINE_TYPES)


def header_is_valid() -> Column:
    """A header is valid when its net amount parses to a positive value (NaN, Infinity stay)."""
    return F.coalesce(typed("order_net_amount", "double") > 0, F.lit(False))


def line_is_valid() -> Column:
    """A line is valid when its quantity parses to a positive value (NaN, Infinity stay)."""
    return F.coalesce(typed("qty_units", "double") > 0, F.lit(False))


def valid_order_headers(typed_headers: DataFrame) -> DataFrame:
    """Typed headers with a positive net amount; repeats kept."""
    return typed_headers.filter(F.col("order_net_amount") > 0)


def valid_order_lines(typed_lines: DataFrame) -> DataFrame:
    """Typed lines with a positive quantity; repeats kept."""
    return typed_lines.filter(F.col("qty_units") > 0)


def survivor_order(content: Sequence[str], latest: str = "feed_file") -> list[Column]:
    """Sort order that puts the surviving copy of a key first."""
    return [F.col(latest).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in content]


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key (NULL keys form one group): the first row by ``order_by``.

    Planned as ``row_number() == 1``, which Spark runs with a partial
    per-partition group limit before the shuffle: a key re-sent many times
    (even a third of a feed) leaves at most one row per map partition, so no
    task receives the whole group.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_survivor_rank", F.row_number().over(w)).filter(
        F.col("_survivor_rank") == 1
    ).drop("_survivor_rank")


def dedupe_feed(landed: DataFrame, feed_name: str) -> DataFrame:
    """Survivor per key of a landed feed, comparing the original text.

    Lineage columns are left out of the tie-break: within the copies of a
    key from one export file, ``source_file`` equals that file and
    ``ingestion_timestamp`` is one run's instant, so they never decide.
    Columns that exports have gained come last: they only choose between copies
    that agree in all others.
    """
    feed = FEEDS[feed_name]
    content = [*feed.content_columns, *other_columns(landed.columns, feed)]
    return dedupe(landed, feed.key, survivor_order(content))


def dedup_order_headers(landed_headers: DataFrame) -> DataFrame:
    """One valid typed header per order id, the latest re-send winning.

    The survivor is chosen on the landed text of valid rows and typed
    afterwards; typing is a function of the text, so this equals typing first.
    """
    return cast_order_headers(dedupe_feed(landed_headers.filter(header_is_valid()), "orders_header"))


def dedup_order_lines(landed_lines: DataFrame) -> DataFrame:
    """One valid typed line per (order id, line id), the latest re-send winning."""
    return cast_order_lines(dedupe_feed(landed_lines.filter(line_is_valid()), "orders_detail"))


def dim_customer(landed_customers: DataFrame) -> DataFrame:
    """Customer dimension: survivor per customer id, no casts or filters."""
    return dedupe_feed(landed_customers, "customers")


def dim_product(landed_products: DataFrame) -> DataFrame:
    """Product dimension: survivor per product id, no casts or filters."""
    return dedupe_feed(landed_products, "products")


def quarantine_invalid_headers(landed_headers: DataFrame) -> DataFrame:
    """Landed headers failing the amount rule, with the typed amount and the reason."""
    feed = FEEDS["orders_header"]
    amount = typed("order_net_amount", "double")
    return (
        landed_headers.filter(~header_is_valid())
        .select(*feed.columns, amount.alias("typed_amount"))
        .withColumn(
            "reason",
            F.when(F.col("order_net_amount").isNull(), "missing_amount")
            .when(F.col("typed_amount").isNull(), "unparsable_amount")
            .otherwise("non_positive_amount"),
        )
    )


def quarantine_invalid_lines(landed_lines: DataFrame) -> DataFrame:
    """Landed lines failing the quantity rule, with the typed quantity and the reason."""
    feed = FEEDS["orders_detail"]
    qty = typed("qty_units", "double")
    return (
        landed_lines.filter(~line_is_valid())
        .select(*feed.columns, qty.alias("typed_qty"))
        .withColumn(
            "reason",
            F.when(F.col("qty_units").isNull(), "missing_quantity")
            .when(F.col("typed_qty").isNull(), "unparsable_quantity")
            .otherwise("non_positive_quantity"),
        )
    )


def strict_type_check(landed_headers: DataFrame, landed_lines: DataFrame) -> DataFrame:
    """Distinct raw values that do not parse as their column's type, with row counts.

    Each feed is unpivoted to (column, value) pairs of typed columns only and
    aggregated with a partial (map-side) count, so repeated bad values cost
    one row per partition before the shuffle.
    """

    def bad_values(df: DataFrame, table: str, types: dict[str, str]) -> DataFrame:
        checks = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("raw_value"),
                    (F.col(c).isNotNull() & typed(c, t).isNull()).alias("bad"),
                )
                for c, t in types.items()
            ]
        )
        # Only failing values are exploded, so the generator emits rows for
        # the few bad values, not one per checked column and row.
        pairs = F.explode(F.filter(checks, lambda x: x["bad"])).alias("p")
        return (
            df.select(pairs)
            .select("p.*")
            .groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "raw_value", "rows")
        )

    return bad_values(landed_headers, "orders_header", HEADER_TYPES).unionByName(
        bad_values(landed_lines, "orders_detail", LINE_TYPES)
    )
