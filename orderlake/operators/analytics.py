"""Sales and customer analytics over the order-line fact and the order grain.

All of these are grouped aggregates with partial (map-side) aggregation,
so hot keys such as the wholesale customer or the most sold item are
combined before the shuffle. Windows, where used, run over tables already
aggregated to a calendar-bounded grain (months, or products of a category).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import in_trailing_window, month_start
from orderlake.operators.features import reference_date

CHANNELS = ("tradicional", "moderno")


def _lines(fact: DataFrame) -> DataFrame:
    """Fact rows that carry a line."""
    return fact.filter(F.col("line_id").isNotNull())


def daily_channel_sales(grain: DataFrame, calendar: DataFrame, channels=CHANNELS) -> DataFrame:
    """Orders and sales per calendar day and channel, zero rows for idle days.

    The calendar-by-channel grid is generated from the calendar (one
    exploded row per channel), not by a cross join.
    """
    grid = calendar.select("date", F.explode(F.array(*[F.lit(c) for c in channels])).alias("canal"))
    daily = (
        grain.filter(F.col("canal").isin(*channels) & F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("date"), "canal")
        .agg(F.count("order_id").alias("orders"), F.sum("order_total").alias("sales"))
    )
    return grid.join(daily, on=["date", "canal"], how="left").select(
        "date",
        "canal",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("sales", F.lit(0.0)).alias("sales"),
    )


def monthly_customer_activity(grain: DataFrame) -> DataFrame:
    """Orders, sales and promotional orders per customer and month, all channels."""
    return (
        grain.filter(F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(
            F.count("order_id").alias("orders"),
            F.coalesce(F.sum("order_total"), F.lit(0.0)).alias("sales"),
            F.count(F.when(F.col("flag_promo_pedido") > 0, F.lit(1))).alias("promo_orders"),
        )
    )


def category_sales_trailing_window(fact: DataFrame, months: int = 3) -> DataFrame:
    """Line sales, units and orders per channel and category in the trailing window."""
    ref = reference_date(fact)
    return (
        _lines(fact)
        .filter(in_trailing_window(F.col("order_date"), ref, months))
        .groupBy("canal", "product_category")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("qty_units").alias("units"),
            F.sum("line_net_amount").alias("net_sales"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def top_products_per_category(fact: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` products by line sales in each category, all history.

    Sales are first aggregated per (category, product); the ranking window
    then runs over at most the catalog's products per category, with a
    partial group limit before its shuffle.
    """
    per_product = (
        _lines(fact)
        .filter(F.col("product_category").isNotNull())
        .groupBy("product_category", "product_id")
        .agg(F.sum("line_net_amount").alias("net_sales"), F.sum("qty_units").alias("units"))
    )
    w = Window.partitionBy("product_category").orderBy(
        F.col("net_sales").desc_nulls_last(), F.col("product_id").asc()
    )
    return (
        per_product.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("product_category", "rank", "product_id", "net_sales", "units")
    )


def customer_cohort_retention(grain: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again N months later.

    Orders are first reduced to distinct (customer, month) pairs, so each
    customer holds at most one row per calendar month; the cohort month is
    the minimum over those rows.
    """
    active = (
        grain.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    ).withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    counts = with_cohort.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, on="cohort_month").select(
        "cohort_month",
        "month_offset",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def promo_share_by_category_month(fact: DataFrame) -> DataFrame:
    """Share of lines sold on promotion per category and month."""
    promo = F.col("promo_flag") > 0
    return (
        _lines(fact)
        .filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "product_category")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count(F.when(promo, F.lit(1))).alias("promo_lines"),
            F.coalesce(F.sum(F.when(promo, F.col("line_net_amount"))), F.lit(0.0)).alias(
                "promo_net_sales"
            ),
        )
        .select(
            "month",
            "product_category",
            "line_count",
            "promo_lines",
            (F.col("promo_lines") / F.col("line_count")).alias("promo_share"),
            "promo_net_sales",
        )
    )


def sales_rollup_channel_month_category(fact: DataFrame) -> DataFrame:
    """Line sales by channel, month and category with rollup subtotals.

    ``grouping_level`` is 0 for (channel, month, category), 1 for (channel,
    month), 2 for channel and 3 for the grand total.
    """
    return (
        _lines(fact)
        .filter(F.col("order_date").isNotNull())
        .withColumn("month", month_start("order_date"))
        .rollup("canal", "month", "product_category")
        .agg(
            (F.grouping("canal") + F.grouping("month") + F.grouping("product_category"))
            .cast("int")
            .alias("grouping_level"),
            F.sum("line_net_amount").alias("net_sales"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def customer_channel_mix(grain: DataFrame, channels=CHANNELS) -> DataFrame:
    """Valid orders per customer in each channel, one column per channel."""
    canal = F.col("canal")
    counts = {f"orders_{c}": F.count(F.when(canal == F.lit(c), F.lit(1))) for c in channels}
    return (
        grain.filter(F.col("order_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            *[v.alias(k) for k, v in counts.items()],
            F.count(F.when(canal.isNotNull() & ~canal.isin(*channels), F.lit(1))).alias("orders_other"),
            F.count(F.when(canal.isNull(), F.lit(1))).alias("orders_unknown"),
            F.count(F.lit(1)).alias("_all"),
        )
        .withColumn("share_tradicional", F.col(f"orders_{channels[0]}") / F.col("_all"))
        .drop("_all")
    )


def new_customers_by_month(grain: DataFrame) -> DataFrame:
    """Customers placing their first order in each month, with the running total.

    First months are aggregated per customer; the month grid and the running
    total then run over one row per calendar month.
    """
    firsts = (
        grain.filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(month_start(F.min("order_date")).alias("month"))
    )
    per_month = firsts.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    months = firsts.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = months.join(per_month, on="month", how="left").select(
        "month", F.coalesce("new_customers", F.lit(0).cast("long")).alias("new_customers")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative_customers", F.sum("new_customers").over(running))


def basket_size_by_channel(fact: DataFrame) -> DataFrame:
    """Average lines, units and distinct categories per order with lines, per channel."""
    per_order = (
        _lines(fact)
        .groupBy("order_id", "canal")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("qty_units").alias("units"),
            F.count_distinct("product_category").alias("categories"),
        )
    )
    return per_order.groupBy("canal").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lines").alias("avg_lines"),
        F.avg("units").alias("avg_units"),
        F.avg("categories").alias("avg_categories"),
    )


def discount_rate_by_channel_month(fact: DataFrame) -> DataFrame:
    """Line discounts as a share of list value (quantity times unit price)."""
    rows = _lines(fact).filter(
        F.col("order_date").isNotNull()
        & F.col("qty_units").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("discount_amount").isNotNull()
    )
    return (
        rows.groupBy("canal", month_start("order_date").alias("month"))
        .agg(
            F.sum(F.col("qty_units") * F.col("unit_price")).alias("list_value"),
            F.sum("discount_amount").alias("discount"),
        )
        .withColumn(
            "discount_rate",
            F.when(F.col("list_value") != 0, F.col("discount") / F.col("list_value")),
        )
    )


def customer_product_repeat_gap(fact: DataFrame) -> DataFrame:
    """Re-buying per customer and product: purchase days and mean days between."""
    rows = _lines(fact).filter(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return (
        rows.groupBy("customer_id", "product_id")
        .agg(
            F.count_distinct("order_date").alias("purchase_days"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .filter(F.col("purchase_days") >= 2)
        .withColumn(
            "mean_days_between",
            F.datediff("last_date", "first_date") / (F.col("purchase_days") - 1),
        )
    )


def customer_lifetime_summary(grain: DataFrame) -> DataFrame:
    """All-history orders, sales, first and last dates and channels per customer."""
    return grain.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.coalesce(F.sum("order_total"), F.lit(0.0)).alias("total_sales"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("canal").alias("channel_count"),
    )


def order_amount_reconciliation(fact: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Header amount against the replicated total and the sum of the kept lines."""
    per_order = (
        _lines(fact)
        .groupBy("order_id", F.col("order_net_amount").alias("header_amount"))
        .agg(
            F.max("order_net_amount_replicated").alias("replicated_amount"),
            F.sum("line_net_amount").alias("lines_amount"),
        )
    )
    ok = (F.abs(F.col("header_amount") - F.col("replicated_amount")) < tolerance) & (
        F.abs(F.col("header_amount") - F.col("lines_amount")) < tolerance
    )
    return per_order.withColumn("consistent", F.coalesce(ok, F.lit(False)))


def replicated_total_conflicts(fact: DataFrame) -> DataFrame:
    """Orders whose kept lines disagree on the replicated order total."""
    return (
        _lines(fact)
        .groupBy("order_id")
        .agg(
            F.count_distinct("order_net_amount_replicated").alias("distinct_totals"),
            F.min("order_net_amount_replicated").alias("min_total"),
            F.max("order_net_amount_replicated").alias("max_total"),
        )
        .filter(F.col("distinct_totals") >= 2)
    )


def top_customer_share_by_month(grain: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` customers by sales in each month and their share of the month.

    Sales are aggregated per (month, customer) first; the ranking keeps at
    most ``top`` rows per month with a map-side partial limit, and month
    totals join on the month key (one row per month).
    """
    per_customer = (
        grain.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "customer_id")
        .agg(
            F.count("order_id").alias("orders"),
            F.coalesce(F.sum("order_total"), F.lit(0.0)).alias("sales"),
        )
    )
    totals = per_customer.groupBy("month").agg(
        F.sum("sales").alias("_month_sales"), F.count(F.lit(1)).alias("active_customers")
    )
    w = Window.partitionBy("month").orderBy(F.col("sales").desc(), F.col("customer_id").asc_nulls_last())
    ranked = per_customer.withColumn("rank", F.row_number().over(w).cast("int")).filter(
        F.col("rank") <= top
    )
    return ranked.join(totals, on="month").select(
        "month",
        "rank",
        "customer_id",
        "orders",
        "sales",
        F.when(F.col("_month_sales") != 0, F.col("sales") / F.col("_month_sales")).alias("sales_share"),
        "active_customers",
    )


def product_category_trend(fact: DataFrame, months: int = 3) -> DataFrame:
    """Line sales per category in the trailing window against the same window a year earlier.

    Both windows come from one conditional aggregate over the fact's lines;
    ``growth`` is the relative change, NULL when the earlier window sold
    nothing.
    """
    ref = reference_date(fact)
    year_ago = F.add_months(ref, -12)
    now = in_trailing_window(F.col("order_date"), ref, months)
    before = in_trailing_window(F.col("order_date"), year_ago, months)
    rows = _lines(fact).filter(F.col("product_category").isNotNull() & (now | before))
    return (
        rows.groupBy("product_category")
        .agg(
            F.coalesce(F.sum(F.when(now, F.col("line_net_amount"))), F.lit(0.0)).alias("net_sales"),
            F.coalesce(F.sum(F.when(before, F.col("line_net_amount"))), F.lit(0.0)).alias(
                "net_sales_year_ago"
            ),
            F.count(F.when(now, F.lit(1))).alias("line_count"),
            F.count(F.when(before, F.lit(1))).alias("line_count_year_ago"),
        )
        .withColumn(
            "growth",
            F.when(
                F.col("net_sales_year_ago") != 0,
                F.col("net_sales") / F.col("net_sales_year_ago") - F.lit(1.0),
            ),
        )
    )


def channel_migration(grain: DataFrame, channels=CHANNELS) -> DataFrame:
    """Customers whose main channel changes from one active quarter to the next.

    Per (customer, quarter) the main channel is the one of ``channels`` with
    more orders (none on a tie). The window compares a customer's active
    quarters, one row per quarter, so its partitions are bounded by the date
    span.
    """
    a, b = channels
    quarterly = (
        grain.filter(
            F.col("order_date").isNotNull() & F.col("customer_id").isNotNull() & F.col("canal").isin(*channels)
        )
        .groupBy("customer_id", F.trunc("order_date", "quarter").alias("quarter"))
        .agg(
            F.count(F.when(F.col("canal") == a, F.lit(1))).alias(f"orders_{a}"),
            F.count(F.when(F.col("canal") == b, F.lit(1))).alias(f"orders_{b}"),
            F.coalesce(F.sum("order_total"), F.lit(0.0)).alias("sales"),
        )
        .withColumn(
            "main_channel",
            F.when(F.col(f"orders_{a}") > F.col(f"orders_{b}"), F.lit(a)).when(
                F.col(f"orders_{b}") > F.col(f"orders_{a}"), F.lit(b)
            ),
        )
    )
    w = Window.partitionBy("customer_id").orderBy("quarter")
    return (
        quarterly.select(
            "customer_id",
            "quarter",
            F.lag("quarter").over(w).alias("previous_quarter"),
            F.lag("main_channel").over(w).alias("from_channel"),
            F.col("main_channel").alias("to_channel"),
            f"orders_{a}",
            f"orders_{b}",
            "sales",
        )
        .filter(
            F.col("from_channel").isNotNull()
            & F.col("to_channel").isNotNull()
            & (F.col("from_channel") != F.col("to_channel"))
        )
    )


def customer_reactivation(grain: DataFrame, months: int = 3) -> DataFrame:
    """Customers who order again after ``months`` calendar months without an order.

    One row per customer and return, with the gap and the customer's orders and
    sales in the quarter of the return. Orders are first summed per customer and
    day, so the windows see at most one row per day, also for the largest customer.
    """
    days = (
        grain.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count("order_id").alias("orders"), F.sum("order_total").alias("sales"))
        .withColumn("quarter_start", F.trunc("order_date", "quarter"))
    )
    by_customer = Window.partitionBy("customer_id").orderBy("order_date")
    in_quarter = Window.partitionBy("customer_id", "quarter_start")
    return (
        days.withColumns(
            {
                "last_order_before": F.lag("order_date").over(by_customer),
                "quarter_orders": F.sum("orders").over(in_quarter),
                "quarter_sales": F.coalesce(F.sum("sales").over(in_quarter), F.lit(0.0)),
            }
        )
        .filter(F.col("last_order_before") <= F.add_months("order_date", -months))
        .select(
            "customer_id",
            F.col("order_date").alias("return_date"),
            "last_order_before",
            F.datediff("order_date", "last_order_before").alias("gap_days"),
            "quarter_start",
            "quarter_orders",
            "quarter_sales",
        )
    )


def promo_uplift_by_category(fact: DataFrame) -> DataFrame:
    """Line sales per promotional order against other orders, per category and month.

    An order counts in each category it has a line in. Lines are first summed per
    order and category, which makes the order counts plain counts.
    """
    per_order = (
        _lines(fact)
        .filter(F.col("order_date").isNotNull())
        .groupBy(
            month_start("order_date").alias("month"),
            "product_category",
            "order_id",
            F.coalesce(F.col("flag_promo_pedido") > 0, F.lit(False)).alias("promo"),
        )
        .agg(F.coalesce(F.sum("line_net_amount"), F.lit(0.0)).alias("sales"))
    )
    promo = F.col("promo")
    return (
        per_order.groupBy("month", "product_category")
        .agg(
            F.count(F.when(promo, F.lit(1))).alias("promo_orders"),
            F.count(F.when(~promo, F.lit(1))).alias("other_orders"),
            F.avg(F.when(promo, F.col("sales"))).alias("promo_sales_per_order"),
            F.avg(F.when(~promo, F.col("sales"))).alias("other_sales_per_order"),
        )
        .withColumn("uplift", F.try_divide("promo_sales_per_order", "other_sales_per_order"))
    )
