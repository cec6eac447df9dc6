"""Gold: per-customer behaviour features for a sales channel.

The feature table has one row per customer who ever ordered in the channel
(NULL customer id is one customer):

- ``ventas_total_<m>m``: sum of the order totals in the trailing window;
- ``frecuencia_pedidos_<m>m``: distinct non-NULL order ids in the window;
- ``ticket_promedio_<m>m``: sales / orders, 0.0 without orders;
- ``porcentaje_pedidos_promo_<m>m``: window orders with promo flag > 0
  (NULL is not promo) / orders, as a fraction, 0.0 without orders;
- ``last_order_date`` and ``recencia_dias`` (days to the reference date),
  over all history, NULL without a dated order;
- ``dias_promedio_entre_pedidos``: mean days between consecutive orders over
  all history, 0.0 below two dated orders;
- ``variedad_categorias_<m>m``: distinct non-NULL categories on the
  customer's window lines.

The reference date R ("today") is the latest order date of the fact over
all channels; the window is ``(R - m calendar months, R]``.

Plan: the fact is read once. It is collapsed to orders, each carrying its
set of categories (bounded by the category domain); one aggregate per
customer then computes every measure at once: window measures as
conditional aggregates, all-history measures unconditionally, the mean gap
by the telescoping closed form ``(last - first) / (dated orders - 1)``, and
the variety as the one distinct aggregate. No window function, no
per-customer sort and no join are needed, and a hot customer is combined
map-side by the partial aggregates. R is a scalar subquery, never collected
to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import in_trailing_window, window_start
from orderlake.operators.modeling import order_grain

TRADITIONAL = "tradicional"


def feature_columns(months: int = 3) -> list[str]:
    """Output columns of the feature table, in order."""
    s = f"_{months}m"
    return [
        "customer_id",
        f"ventas_total{s}",
        f"frecuencia_pedidos{s}",
        f"ticket_promedio{s}",
        f"porcentaje_pedidos_promo{s}",
        "last_order_date",
        "recencia_dias",
        "dias_promedio_entre_pedidos",
        f"variedad_categorias{s}",
    ]


def reference_date(fact: DataFrame) -> Column:
    """Latest non-NULL order date of the fact, any channel, as a scalar subquery."""
    return fact.agg(F.max("order_date")).scalar()


def reference_date_row(fact: DataFrame, months: int = 3) -> DataFrame:
    """One row: the reference date and the exclusive start of its trailing window."""
    return fact.agg(F.max("order_date").alias("ref_date")).select(
        "ref_date", window_start(F.col("ref_date"), months).alias("window_start")
    )


def in_channel(df: DataFrame, channel: str = TRADITIONAL) -> DataFrame:
    """Rows of one sales channel, matched exactly (case and spaces count)."""
    return df.filter(F.col("canal") == F.lit(channel))


def trailing_window_orders(fact: DataFrame, channel: str = TRADITIONAL, months: int = 3) -> DataFrame:
    """Order-grain rows of the channel inside the trailing window of the reference date."""
    ref = reference_date(fact)
    return in_channel(order_grain(fact), channel).filter(
        in_trailing_window(F.col("order_date"), ref, months)
    )


def cut_at(fact: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The fact without orders dated after ``as_of`` (NULL dates stay)."""
    cut = F.lit(as_of).cast("date")
    return fact.filter(F.col("order_date").isNull() | (F.col("order_date") <= cut))


def _features(
    fact: DataFrame,
    ref: Column,
    months: int,
    channel: str | None,
    keys: Sequence[str],
) -> DataFrame:
    s = f"_{months}m"
    rows = in_channel(fact, channel) if channel is not None else fact.filter(F.col("canal").isNotNull())
    # Order grain with the order's category set (bounded by the category domain),
    # then one exploded row per category; measures read only the first row of
    # each order, variety reads all of them. One pass over the fact.
    per_order = rows.groupBy("order_id", "customer_id", "order_date", "canal", "flag_promo_pedido").agg(
        F.max("order_net_amount_replicated").alias("order_total"),
        F.collect_set("product_category").alias("_cats"),
    )
    exploded = per_order.select("*", F.posexplode_outer("_cats").alias("_pos", "_cat"))
    first = F.coalesce(F.col("_pos") == 0, F.lit(True))
    in_w = in_trailing_window(F.col("order_date"), ref, months)
    agg = exploded.groupBy(*keys).agg(
        F.sum(F.when(first & in_w, F.col("order_total"))).alias("_sales"),
        F.count(F.when(first & in_w & F.col("order_id").isNotNull(), F.lit(1))).alias("_orders"),
        F.count(F.when(first & in_w & (F.col("flag_promo_pedido") > 0), F.lit(1))).alias("_promo"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("_first"),
        F.count(F.when(first, F.col("order_date"))).alias("_dated"),
        F.count_distinct(F.when(in_w, F.col("_cat"))).alias("_variety"),
    )
    orders = F.col("_orders")
    sales = F.coalesce(F.col("_sales"), F.lit(0.0))
    return agg.select(
        *keys,
        sales.alias(f"ventas_total{s}"),
        orders.alias(f"frecuencia_pedidos{s}"),
        F.when(orders > 0, sales / orders).otherwise(F.lit(0.0)).alias(f"ticket_promedio{s}"),
        F.when(orders > 0, F.col("_promo") / orders)
        .otherwise(F.lit(0.0))
        .alias(f"porcentaje_pedidos_promo{s}"),
        F.col("last_order_date"),
        F.datediff(ref, F.col("last_order_date")).alias("recencia_dias"),
        F.when(
            F.col("_dated") >= 2,
            F.datediff(F.col("last_order_date"), F.col("_first")) / (F.col("_dated") - 1),
        )
        .otherwise(F.lit(0.0))
        .alias("dias_promedio_entre_pedidos"),
        F.col("_variety").alias(f"variedad_categorias{s}"),
    )


def customer_features(
    fact: DataFrame,
    channel: str = TRADITIONAL,
    months: int = 3,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """The feature table of one channel.

    Without ``as_of`` the reference date is the latest order date of the
    fact. With ``as_of``, orders dated after it are removed first and the
    reference date is ``as_of`` itself, so later orders affect nothing.
    """
    if as_of is not None:
        fact = cut_at(fact, as_of)
        ref = F.lit(as_of).cast("date")
    else:
        ref = reference_date(fact)
    out = _features(fact, ref, months, channel, ["customer_id"])
    return out.select(*feature_columns(months))


def customer_features_all_channels(fact: DataFrame, months: int = 3) -> DataFrame:
    """The feature table for every non-NULL channel text at once, one common R."""
    ref = reference_date(fact)
    out = _features(fact, ref, months, None, ["canal", "customer_id"])
    return out.select("canal", *feature_columns(months))


def active_customers(features: DataFrame, months: int = 3) -> DataFrame:
    """Feature rows of customers with at least one order in the window."""
    return features.filter(F.col(f"frecuencia_pedidos_{months}m") > 0)


def lapsed_customers(features: DataFrame, months: int = 3) -> DataFrame:
    """Customers who ordered in the channel, but not inside the window."""
    return features.filter(F.col(f"frecuencia_pedidos_{months}m") == 0).select(
        "customer_id", "last_order_date", "recencia_dias"
    )


def customer_category_variety(fact: DataFrame, channel: str = TRADITIONAL, months: int = 3) -> DataFrame:
    """Distinct non-NULL categories per customer on the channel's window rows.

    Customers with only NULL categories in the window get 0.
    """
    ref = reference_date(fact)
    rows = in_channel(fact, channel).filter(in_trailing_window(F.col("order_date"), ref, months))
    return rows.groupBy("customer_id").agg(F.count_distinct("product_category").alias("categories"))


def customer_mean_gap(fact: DataFrame, channel: str = TRADITIONAL) -> DataFrame:
    """Mean days between consecutive channel orders per customer, all history.

    Consecutive gaps telescope, so the mean is ``(last - first) / (dated - 1)``
    with ``dated`` counting dated orders (same-day orders included); NULL
    below two dated orders. One partial aggregate, no sort.
    """
    grain = in_channel(order_grain(fact), channel)
    return grain.groupBy("customer_id").agg(
        F.when(
            F.count("order_date") >= 2,
            F.datediff(F.max("order_date"), F.min("order_date")) / (F.count("order_date") - 1),
        ).alias("mean_gap")
    )
