"""Queries without one exact answer, checked against exact or brute-force results."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from orderlake.operators import reference_sql
from orderlake.plans import queries
from tests.compare import duck_rows


def _exact(source_dir: str, body: str) -> list[tuple]:
    return duck_rows(source_dir, reference_sql.silver_ctes() + "\n" + body)[1]


def test_approx_active_customers_within_five_percent(spark, sf001):
    got = {
        (r.canal, r.month): (r.approx_customers, r.orders)
        for r in queries.approx_active_customers_by_channel_month(spark, sf001).collect()
    }
    exact = _exact(
        sf001,
        "SELECT canal, CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_id), count(*) "
        "FROM grain WHERE order_date IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for canal, month, n, orders in exact:
        approx, got_orders = got[(canal, month)]
        assert got_orders == orders
        assert abs(approx - n) <= 0.05 * n


def test_approx_distinct_products_within_five_percent(spark, sf001):
    got = {r.month: r.approx_products for r in queries.approx_distinct_products_by_month(spark, sf001).collect()}
    exact = _exact(
        sf001,
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT product_id) FROM fact "
        "WHERE line_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for month, n in exact:
        assert abs(got[month] - n) <= 0.05 * n


def test_approx_quantiles_are_order_totals_of_the_right_rank(spark, sf001):
    totals = {}
    for canal, total in _exact(sf001, "SELECT canal, order_total FROM grain WHERE order_total IS NOT NULL"):
        totals.setdefault(canal, []).append(total)
    rows = queries.approx_order_value_quantiles(spark, sf001).collect()
    assert len(rows) == len(totals)
    for r in rows:
        values = sorted(totals[r.canal])
        n = len(values)
        assert r.n_orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_products_meets_heavy_hitter_bounds(spark, sf001):
    counts = dict(_exact(sf001, "SELECT product_id, count(*) FROM fact WHERE line_id IS NOT NULL GROUP BY ALL"))
    n = sum(counts.values())
    got = {r.product_id: r.est_lines for r in queries.approx_top_products(spark, sf001).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_frequent_category_sets_equal_brute_force(spark, sf001):
    baskets = [
        frozenset(x)
        for (x,) in _exact(
            sf001,
            "SELECT list(DISTINCT product_category) FROM fact WHERE product_category IS NOT NULL GROUP BY order_id",
        )
    ]
    n = len(baskets)
    support = Counter()
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                support[combo] += 1
    expected = {s: c for s, c in support.items() if c >= 0.01 * n}
    got = {tuple(r["items"]): (r["set_size"], r["orders"], r["support"]) for r in
           queries.frequent_category_sets(spark, sf001).collect()}
    assert set(got) == set(expected)
    for s, (size, orders, sup) in got.items():
        assert size == len(s) and orders == expected[s]
        assert math.isclose(sup, orders / n)
