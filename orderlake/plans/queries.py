"""Named queries over a folder of raw feeds.

Each function takes a ``SparkSession`` and the folder holding the raw feed
tables (``orders_header``, ``orders_detail``, ``customers``, ``products``
as Parquet) and returns the result as a lazy DataFrame. Queries that must
persist a table write it under the session's warehouse root (see
``orderlake.sources.storage``) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import in_trailing_window
from orderlake.operators import (
    analytics,
    assortment,
    baskets,
    cleaning,
    features,
    forecast,
    history,
    modeling,
    quality,
    restatement,
    sequencing,
    sketches,
)
from orderlake.plans import medallion, reporting
from orderlake.plans.layers import Layers
from orderlake.sources.storage import Warehouse, reliable_checkpoint

# Cut-off used by the explicit as-of feature query.
AS_OF_DATE = "2025-03-31"
# Last day of sales that the demand forecast knows.
FORECAST_DATE = "2025-06-01"


# Bronze -------------------------------------------------------------------


def land_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze order headers with lineage (stored, replacing the previous load)."""
    return medallion.land_one(spark, source_dir, "orders_header")


def land_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze order lines with lineage (stored, replacing the previous load)."""
    return medallion.land_one(spark, source_dir, "orders_detail")


def land_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze customer master with lineage (stored)."""
    return medallion.land_one(spark, source_dir, "customers")


def land_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze product catalog with lineage (stored)."""
    return medallion.land_one(spark, source_dir, "products")


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all four feeds; rows and files per bronze table."""
    return medallion.bronze_ingest(spark, source_dir)


def silver_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land, then build and store the silver star schema; rows per silver table."""
    return medallion.silver_star_schema(spark, source_dir)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feeds to the stored feature table, every layer stored."""
    return medallion.full_refresh(spark, source_dir)


def quarantine_invalid_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected header rows with their reason (stored as a quarantine table)."""
    df = cleaning.quarantine_invalid_headers(Layers(spark, source_dir).landed_headers)
    return medallion.write_table(spark, "quarantine", "orders_header", df)


def quarantine_invalid_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected line rows with their reason (stored as a quarantine table)."""
    df = cleaning.quarantine_invalid_lines(Layers(spark, source_dir).landed_lines)
    return medallion.write_table(spark, "quarantine", "orders_detail", df)


# Silver -------------------------------------------------------------------


def cast_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order headers with typed date, promo flag and amounts; unparsable values are NULL."""
    return cleaning.cast_order_headers(Layers(spark, source_dir).landed_headers)


def cast_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed order lines with typed quantities, prices and amounts; line lineage dropped."""
    return cleaning.cast_order_lines(Layers(spark, source_dir).landed_lines)


def valid_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed headers with a positive net amount, repeats kept."""
    return cleaning.valid_order_headers(cast_order_headers(spark, source_dir))


def valid_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed lines with a positive quantity, repeats kept."""
    return cleaning.valid_order_lines(cast_order_lines(spark, source_dir))


def dedup_order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One valid header per order id, the latest re-send winning."""
    return Layers(spark, source_dir).headers


def dedup_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One valid line per (order id, line id), the latest re-send winning."""
    return Layers(spark, source_dir).lines


def fact_order_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-line fact, stored as silver ``fact_order_line``."""
    return medallion.store_fact(spark, Warehouse.of(spark), Layers(spark, source_dir).fact)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension, stored as silver ``dim_customer``."""
    return medallion.write_silver_table(spark, "dim_customer", Layers(spark, source_dir).customers)


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension, stored as silver ``dim_product``."""
    return medallion.write_silver_table(spark, "dim_product", Layers(spark, source_dir).products)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar between the first and last order date, stored as silver ``dim_date``."""
    return medallion.write_silver_table(spark, "dim_date", modeling.dim_date(Layers(spark, source_dir).fact))


def order_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact collapsed to one row per order, with its total counted once."""
    return Layers(spark, source_dir).grain


def order_date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date of the fact."""
    return modeling.order_date_bounds(Layers(spark, source_dir).fact)


def reference_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feature job's 'today' and the exclusive start of its trailing window."""
    return features.reference_date_row(Layers(spark, source_dir).fact)


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surviving orders with no surviving line, and whether any line was sent."""
    layers = Layers(spark, source_dir)
    return modeling.orders_without_lines(
        layers.headers, layers.landed_lines.filter(cleaning.line_is_valid()), layers.landed_lines
    )


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surviving lines whose order has no surviving header, and whether one was sent."""
    layers = Layers(spark, source_dir)
    return modeling.orphan_order_lines(
        layers.landed_headers.filter(cleaning.header_is_valid()), layers.lines, layers.landed_headers
    )


def strict_type_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that do not parse as their column's type, with row counts."""
    layers = Layers(spark, source_dir)
    return cleaning.strict_type_check(layers.landed_headers, layers.landed_lines)


# Gold ---------------------------------------------------------------------


def dim_features_all_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer feature table for every channel text at once."""
    return features.customer_features_all_channels(Layers(spark, source_dir).fact)


def dim_features_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer features at a fixed cut-off date, ignoring later orders."""
    return features.customer_features(Layers(spark, source_dir).fact, as_of=AS_OF_DATE)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows of traditional-channel customers who ordered in the window."""
    return features.active_customers(features.customer_features(Layers(spark, source_dir).fact))


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traditional-channel customers without an order in the window, with recency."""
    return features.lapsed_customers(features.customer_features(Layers(spark, source_dir).fact))


def trailing_window_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traditional-channel orders inside the trailing window."""
    return features.trailing_window_orders(Layers(spark, source_dir).fact)


def customer_category_variety(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct categories per traditional-channel customer in the window."""
    return features.customer_category_variety(Layers(spark, source_dir).fact)


def customer_mean_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days between consecutive traditional-channel orders per customer."""
    return features.customer_mean_gap(Layers(spark, source_dir).fact)


def customer_features_unsaved(spark: SparkSession, source_dir: str) -> DataFrame:
    """The traditional-channel feature table, computed without storing it."""
    return features.customer_features(Layers(spark, source_dir).fact)


def dim_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The traditional-channel feature table, stored as gold ``dim_features``."""
    return medallion.write_table(spark, medallion.GOLD, "dim_features", customer_features_unsaved(spark, source_dir))


# Analytics ----------------------------------------------------------------


def reporting_tables_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the silver tables of the feeds, publish all reporting tables from them, count their rows."""
    medallion.silver_star_schema(spark, source_dir)
    return reporting.publish_reports(spark)


def sales_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's orders and sales as known at the end of every month in which headers arrived."""
    return restatement.sales_restatement_by_month(Layers(spark, source_dir).landed_headers)


def daily_channel_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and sales per day and channel, zero rows for idle days."""
    layers = Layers(spark, source_dir)
    return analytics.daily_channel_sales(layers.grain, modeling.dim_date(layers.fact))


def monthly_customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales and promotional orders per customer and month."""
    return analytics.monthly_customer_activity(Layers(spark, source_dir).grain)


def category_sales_trailing_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line sales, units and orders per channel and category in the window."""
    return analytics.category_sales_trailing_window(Layers(spark, source_dir).fact)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products of each category by line sales."""
    return analytics.top_products_per_category(Layers(spark, source_dir).fact)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of each first-order month ordering again N months later."""
    return analytics.customer_cohort_retention(Layers(spark, source_dir).grain)


def promo_share_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of lines sold on promotion per category and month."""
    return analytics.promo_share_by_category_month(Layers(spark, source_dir).fact)


def sales_rollup_channel_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line sales by channel, month and category with rollup subtotals."""
    return analytics.sales_rollup_channel_month_category(Layers(spark, source_dir).fact)


def customer_channel_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders per customer in each channel, one column per channel."""
    return analytics.customer_channel_mix(Layers(spark, source_dir).grain)


def new_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-time customers per month with the running total."""
    return analytics.new_customers_by_month(Layers(spark, source_dir).grain)


def basket_size_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average lines, units and categories per order, per channel."""
    return analytics.basket_size_by_channel(Layers(spark, source_dir).fact)


def discount_rate_by_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line discounts as a share of list value per channel and month."""
    return analytics.discount_rate_by_channel_month(Layers(spark, source_dir).fact)


def customer_product_repeat_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each customer re-buys each product, and the mean days between."""
    return analytics.customer_product_repeat_gap(Layers(spark, source_dir).fact)


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-history orders, sales, first and last dates and channels per customer."""
    return analytics.customer_lifetime_summary(Layers(spark, source_dir).grain)


def order_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header amount against replicated total and line sum, per order."""
    return analytics.order_amount_reconciliation(Layers(spark, source_dir).fact)


def replicated_total_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose kept lines disagree on the replicated total."""
    return analytics.replicated_total_conflicts(Layers(spark, source_dir).fact)


# Quality ------------------------------------------------------------------


def _landed_all(layers: Layers) -> dict[str, DataFrame]:
    return {
        "orders_header": layers.landed_headers,
        "orders_detail": layers.landed_lines,
        "customers": layers.landed_customers,
        "products": layers.landed_products,
    }


def duplicate_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys re-sent with differing content, per feed."""
    return quality.duplicate_key_conflicts(_landed_all(Layers(spark, source_dir)))


def feed_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per feed through landing, validity and deduplication."""
    layers = Layers(spark, source_dir)
    landed = _landed_all(layers)
    valid = {
        "orders_header": layers.landed_headers.filter(cleaning.header_is_valid()),
        "orders_detail": layers.landed_lines.filter(cleaning.line_is_valid()),
        "customers": layers.landed_customers,
        "products": layers.landed_products,
    }
    return quality.feed_quality_summary(landed, valid)


def unknown_customers_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on valid orders missing from the customer dimension."""
    layers = Layers(spark, source_dir)
    return quality.unknown_customers_in_orders(layers.grain, layers.customers)


def unknown_products_in_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids on kept lines missing from the product dimension."""
    layers = Layers(spark, source_dir)
    return quality.unknown_products_in_lines(layers.fact, layers.products)


def channel_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw spelling of the channel with its volume and feature use."""
    layers = Layers(spark, source_dir)
    return quality.channel_value_audit(layers.landed_headers, layers.headers)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header rows that arrived more than a week after their order date."""
    return quality.late_arrival_report(cast_order_headers(spark, source_dir))


# Approximate aggregates ---------------------------------------------------


def approx_active_customers_by_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per channel and month."""
    return sketches.approx_active_customers_by_channel_month(Layers(spark, source_dir).grain)


def approx_distinct_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct products sold per month."""
    return sketches.approx_distinct_products_by_month(Layers(spark, source_dir).fact)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order total per channel."""
    return sketches.approx_order_value_quantiles(Layers(spark, source_dir).grain)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of kept lines, with their line counts."""
    return sketches.approx_top_products(Layers(spark, source_dir).fact)


# Sequences and segments ---------------------------------------------------


def order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each traditional-channel order's previous order date and the days between."""
    return sequencing.order_gaps(features.in_channel(Layers(spark, source_dir).grain))


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's orders numbered in time order with running sales."""
    return sequencing.customer_order_history(Layers(spark, source_dir).grain)


# History and baskets ------------------------------------------------------


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer name versions, stored as silver ``dim_customer_history``."""
    df = history.dim_customer_history(Layers(spark, source_dir).landed_customers)
    return medallion.write_silver_table(spark, "dim_customer_history", df)


def orders_with_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the customer name valid on its order date."""
    layers = Layers(spark, source_dir)
    return history.orders_with_customer_as_of(
        layers.grain, history.dim_customer_history(layers.landed_customers)
    )


def category_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support, confidence and lift of category pairs bought together."""
    return baskets.category_pair_affinity(Layers(spark, source_dir).fact)


def frequent_category_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category sets found together in at least one percent of orders."""
    return baskets.frequent_category_sets(Layers(spark, source_dir).fact)


def channel_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traditional-channel orders at order grain, all history."""
    return features.in_channel(Layers(spark, source_dir).grain)


def trailing_window_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traditional-channel fact rows with a line inside the trailing window."""
    fact = Layers(spark, source_dir).fact
    ref = features.reference_date(fact)
    return features.in_channel(fact).filter(
        F.col("line_id").isNotNull() & in_trailing_window(F.col("order_date"), ref, 3)
    )


def top_customer_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten largest customers of each month by sales, with their share of the month."""
    return analytics.top_customer_share_by_month(Layers(spark, source_dir).grain)


def product_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category line sales of the trailing window against the same window a year earlier."""
    return analytics.product_category_trend(Layers(spark, source_dir).fact)


def channel_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose main channel changes between consecutive active quarters."""
    return analytics.channel_migration(Layers(spark, source_dir).grain)


def customer_reactivation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lapsed traditional-channel customers who order again, with the gap and the quarter's sales."""
    return analytics.customer_reactivation(features.in_channel(Layers(spark, source_dir).grain))


def promo_uplift_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per promotional order against other orders, per category and month."""
    return analytics.promo_uplift_by_category(Layers(spark, source_dir).fact)


def product_distribution_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each channel's active customers who buy each product, by number and by sales."""
    return assortment.product_distribution_by_channel(Layers(spark, source_dir).fact)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products that each active traditional-channel customer has never bought."""
    return assortment.product_recommendations(Layers(spark, source_dir).fact, AS_OF_DATE)


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each product expected in each of the next four weeks."""
    return forecast.product_demand_forecast(Layers(spark, source_dir).fact, FORECAST_DATE)
