"""Typing, validity, survivor and feature rules on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderlake.functions.parsing import parse_date, parse_double, parse_int
from orderlake.operators import cleaning, features, modeling
from orderlake.sources.feeds import FEEDS, land

AT = dt.datetime(2024, 6, 1, 12, 0, tzinfo=dt.timezone.utc)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_parse_date_accepts_iso_dates_and_date_times_only(spark):
    values = ["2024-01-05", " 2024-03-01 ", "2024-03-01 10:22:33", "2024-03-01T10:22", "2024-02-29",
              "2024-02-30", "2024/01/05", "05/01/2024", "2024-1-5", "2024-01", "", None, "1900-01-01"]
    got = [r[0] for r in _one_col(spark, values).select(parse_date("s")).collect()]
    d = dt.date
    assert got == [d(2024, 1, 5), d(2024, 3, 1), d(2024, 3, 1), d(2024, 3, 1), d(2024, 2, 29),
                   None, None, None, None, None, None, None, d(1900, 1, 1)]


def test_parse_int_accepts_sign_and_digits_only(spark):
    values = ["0", "1", "+7", "-3", " 2 ", "1.0", "1e3", "abc", "", None, "99999999999"]
    got = [r[0] for r in _one_col(spark, values).select(parse_int("s")).collect()]
    assert got == [0, 1, 7, -3, 2, None, None, None, None, None, None]


def test_parse_double_accepts_decimal_literals_nan_and_infinity(spark):
    values = ["1234.50", "-72.99", "1e3", ".5", "7.", " 3 ", "NaN", "Infinity", "-Infinity",
              "1.234,50", "2,5", "1d", "0x10", "abc", "", None]
    got = [r[0] for r in _one_col(spark, values).select(parse_double("s")).collect()]
    assert got[:6] == [1234.5, -72.99, 1000.0, 0.5, 7.0, 3.0]
    assert math.isnan(got[6]) and got[7] == math.inf and got[8] == -math.inf
    assert got[9:] == [None] * 7


def _headers(spark, rows):
    # Order rows made up for the test.
    df = spark.createDataFrame(rows, FEEDS["orders_header"].schema)
    return land(df, AT)


def _lines(spark, rows):
    df = spark.createDataFrame(rows, FEEDS["orders_detail"].schema)
    return land(df, AT)


H = "orders_header_20240311_001.csv"
H2 = "orders_header_20240318_001.csv"
D = "orders_detail_20240311_001.csv"


def test_validity_drops_zero_negative_null_and_unparsable_but_keeps_nan(spark):
    rows = [(f"O{i}", "C1", "2024-03-01", "tradicional", "0", amt, None, H)
            for i, amt in enumerate(["0", "-5", None, "1.234,50", "NaN", "Infinity", "10"])]
    typed = cleaning.cast_order_headers(_headers(spark, rows))
    kept = sorted(r.order_id for r in cleaning.valid_order_headers(typed).collect())
    assert kept == ["O4", "O5", "O6"]
    q = {r.order_id: r.reason for r in cleaning.quarantine_invalid_headers(_headers(spark, rows)).collect()}
    assert q == {"O0": "non_positive_amount", "O1": "non_positive_amount", "O2": "missing_amount",
                 "O3": "unparsable_amount"}


def test_survivor_is_latest_valid_copy_whatever_the_partitioning(spark):
    rows = [
        ("O1", "C1", "2024-03-01", "tradicional", "0", "100", None, H),
        ("O1", "C1", "2024-03-01", "tradicional", "0", "0", None, H2),      # later but voided
        ("O2", "C1", "2024-03-01", "tradicional", "0", "50", None, H),
        ("O2", "C1", "2024-03-02", "tradicional", "0", "60", None, H2),     # later correction
        ("O3", "C2", "2024-03-01", "tradicional", "0", "70", None, H2),
        ("O3", "C1", "2024-03-01", "tradicional", "0", "70", None, H2),     # tie: smaller text wins
        (None, "C9", "2024-03-01", "moderno", "0", "5", None, H),
        (None, "C8", "2024-03-01", "moderno", "0", "6", None, H),
    ]
    landed = _headers(spark, rows)
    expected = None
    for parts in (1, 3, 7):
        got = sorted(
            (r.order_id or "", r.customer_id, str(r.order_date), r.order_net_amount)
            for r in cleaning.dedup_order_headers(landed.repartition(parts)).collect()
        )
        expected = expected or got
        assert got == expected
    assert expected == [("", "C8", "2024-03-01", 6.0), ("O1", "C1", "2024-03-01", 100.0),
                        ("O2", "C1", "2024-03-02", 60.0), ("O3", "C1", "2024-03-01", 70.0)]


def _features(spark, header_rows, line_rows, **kw):
    h = cleaning.dedup_order_headers(_headers(spark, header_rows))
    d = cleaning.dedup_order_lines(_lines(spark, line_rows))
    return {r.customer_id: r for r in features.customer_features(modeling.fact_order_line(h, d), **kw).collect()}


def test_order_total_counts_once_and_is_the_largest_replicated_total(spark):
    h = [("O1", "C1", "2024-05-31", "tradicional", "1", "100", None, H)]
    d = [("O1", "1", "P1", "pasta", "1", "10", "0", "0", "10", "100", D),
         ("O1", "2", "P2", "salsas", "1", "10", "0", "0", "10", "120", D),
         ("O1", "3", "P3", None, "1", "10", "0", "0", "10", "100", D)]
    f = _features(spark, h, d)["C1"]
    assert f.ventas_total_3m == 120.0 and f.frecuencia_pedidos_3m == 1
    assert f.variedad_categorias_3m == 2 and f.porcentaje_pedidos_promo_3m == 1.0


def test_null_customer_is_one_row_and_null_order_id_is_not_frequency(spark):
    h = [("O1", None, "2024-05-31", "tradicional", "0", "10", None, H),
         ("O2", None, "2024-05-30", "tradicional", "0", "10", None, H),
         (None, "C5", "2024-05-30", "tradicional", "1", "10", None, H)]
    f = _features(spark, h, [])
    assert set(f) == {None, "C5"}
    assert f[None].frecuencia_pedidos_3m == 2 and f[None].dias_promedio_entre_pedidos == 1.0
    assert f["C5"].frecuencia_pedidos_3m == 0
    assert f["C5"].ticket_promedio_3m == 0.0 and f["C5"].porcentaje_pedidos_promo_3m == 0.0


def test_window_of_a_month_end_reference_date_clamps_without_sticking(spark):
    h = [("O1", "C1", "2024-04-30", "tradicional", "0", "10", None, H),
         ("O2", "C2", "2024-01-30", "tradicional", "0", "10", None, H),
         ("O3", "C3", "2024-01-31", "tradicional", "0", "10", None, H)]
    f = _features(spark, h, [])
    assert f["C2"].frecuencia_pedidos_3m == 0 and f["C3"].frecuencia_pedidos_3m == 1


def test_as_of_ignores_later_orders(spark):
    h = [("O1", "C1", "2024-03-01", "tradicional", "0", "10", None, H),
         ("O2", "C1", "2024-05-01", "tradicional", "0", "10", None, H),
         ("O3", "C2", "2024-05-01", "tradicional", "0", "10", None, H)]
    f = _features(spark, h, [], as_of="2024-03-31")
    assert set(f) == {"C1"}
    assert f["C1"].last_order_date == dt.date(2024, 3, 1) and f["C1"].recencia_dias == 30


def test_no_valid_orders_gives_empty_tables_with_full_schemas(spark):
    h = [("O1", "C1", "2024-03-01", "tradicional", "0", "0", None, H)]
    headers = cleaning.dedup_order_headers(_headers(spark, h))
    fact = modeling.fact_order_line(headers, cleaning.dedup_order_lines(_lines(spark, [])))
    assert fact.count() == 0 and modeling.dim_date(fact).count() == 0
    feats = features.customer_features(fact)
    assert feats.count() == 0 and feats.columns == features.feature_columns(3)


@pytest.mark.parametrize("months", [1, 6])
def test_window_length_renames_the_columns(spark, months):
    h = [("O1", "C1", "2024-03-01", "tradicional", "0", "10", None, H)]
    f = features.customer_features(
        modeling.fact_order_line(cleaning.dedup_order_headers(_headers(spark, h)),
                                 cleaning.dedup_order_lines(_lines(spark, []))), months=months)
    assert f.columns == features.feature_columns(months)
    assert f.first()[f"frecuencia_pedidos_{months}m"] == 1


def test_mean_gap_closed_form_equals_average_of_consecutive_gaps(spark, sf001):
    from orderlake.operators import sequencing
    from orderlake.plans.layers import Layers

    layers = Layers(spark, sf001)
    gaps = sequencing.order_gaps(features.in_channel(layers.grain))
    avg = {r[0]: r[1] for r in gaps.groupBy("customer_id").agg(F.avg("diff_dias")).collect()}
    closed = {r.customer_id: r.mean_gap for r in features.customer_mean_gap(layers.fact).collect()}
    assert set(avg) == set(closed)
    for k, v in closed.items():
        assert (v is None and avg[k] is None) or math.isclose(v, avg[k], rel_tol=1e-9)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_positions_number_rows_in_order_whatever_the_partitioning(spark, parts):
    from orderlake.operators.sequencing import global_positions

    # Made-up keys with ties on the first sort column.
    rows = [(f"K{i:03d}", (i * 7) % 5) for i in range(97)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    got = [(r.k, r.position) for r in global_positions(df, [F.col("v").desc(), F.col("k").asc()]).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got, key=lambda r: r[1]) == [(k, i + 1) for i, (k, _) in enumerate(expected)]


def test_global_positions_equal_row_numbers_on_many_rows(spark):
    from orderlake.operators.sequencing import global_positions

    df = spark.range(0, 200_000, 1, 6).select(
        F.col("id").alias("k"), (F.xxhash64("id") % 1000).alias("v"), F.repeat(F.lit("x"), 40).alias("more")
    )
    placed = global_positions(df, [F.col("v").asc(), F.col("k").asc()])
    exact = df.selectExpr("k", "row_number() over (order by v, k) as n")
    assert placed.count() == 200_000
    assert placed.join(exact, "k").filter("position = n").count() == 200_000


def test_all_channel_features_restricted_to_one_channel_equal_that_channel(spark, sf0001):
    from orderlake.plans.layers import Layers

    fact = Layers(spark, sf0001).fact
    one = {r.customer_id: r for r in features.customer_features(fact).collect()}
    every = {
        r.customer_id: r
        for r in features.customer_features_all_channels(fact)
        .filter(F.col("canal") == "tradicional")
        .drop("canal")
        .collect()
    }
    assert set(one) == set(every)
    for k, row in one.items():
        for a, b in zip(row, every[k]):
            assert math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) else a == b


FACT_SCHEMA = (
    "order_id string, customer_id string, order_date date, canal string, flag_promo_pedido int, "
    "order_net_amount_replicated double, product_category string"
)


def _fact_of_a_far_date(spark):
    """A customer who orders twice, and one order of another whose date is 70 years too late."""
    rows = [
        ("1", "A", dt.date(2024, 1, 10), "tradicional", 1, 10.0, "x"),
        ("2", "A", dt.date(2024, 2, 5), "tradicional", 0, 30.0, "y"),
        ("3", "B", dt.date(2094, 5, 20), "tradicional", 0, 5.0, "x"),
        ("4", "C", None, "tradicional", 0, 5.0, "x"),
    ]
    return spark.createDataFrame(rows, FACT_SCHEMA)
