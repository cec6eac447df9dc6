"""Product suggestions and demand forecasts against what customers bought afterwards."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from orderlake.operators import assortment, forecast
from orderlake.plans import queries
from orderlake.plans.layers import Layers

LINES = "canal string, customer_id string, order_date date, line_id string, product_id string, qty_units double"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def fact(spark, sf001):
    columns = [field.split()[0] for field in LINES.split(", ")]
    return Layers(spark, sf001).fact.select(*columns).toPandas()


def test_suggestions_are_new_products_that_customers_go_on_to_buy(spark, sf001, fact):
    as_of = day(queries.AS_OF_DATE)
    rows = fact[(fact.canal == "tradicional") & fact.customer_id.notna() & fact.order_date.notna()]
    past, later = rows[rows.order_date <= as_of], rows[rows.order_date > as_of]
    bought = past.groupby("customer_id").product_id.agg(lambda p: set(p.dropna()))
    active = set(past[past.order_date > day("2024-12-31")].customer_id)
    popular = past.dropna(subset="product_id").groupby("product_id").customer_id.nunique()
    popular = popular.sort_values(ascending=False, kind="stable").index.tolist()
    next_bought = set(zip(later.customer_id, later.product_id, strict=True))

    found = queries.product_recommendations(spark, sf001).toPandas().sort_values(["customer_id", "rank"])
    own = found.groupby("customer_id").product_id.agg(list)
    assert found.score.notna().all()
    hits = plain = 0
    for customer in active:
        usual = [p for p in popular if p not in bought[customer]][:10]
        mine = own.get(customer, [])
        assert len(set(mine)) == len(mine) == len(usual) and not bought[customer] & set(mine)
        hits += sum((customer, p) in next_bought for p in mine)
        plain += sum((customer, p) in next_bought for p in usual)
    assert set(own.index) <= active and hits >= 0.9 * plain > 0
    assert (found["rank"] == found.groupby("customer_id").cumcount() + 1).all()


def test_suggestions_are_the_best_of_a_large_catalog_without_scoring_all_of_it():
    rng, number = np.random.default_rng(1), 20_000
    scale = 1 / np.arange(1, number + 1)
    model, share = rng.normal(size=(number, 3)) * scale[:, None], rng.permutation(scale) * 0.01
    catalog = pd.Index([f"P{i:05}" for i in range(number)])
    # The last customer has bought nearly everything.
    products = pd.Series([catalog[[0, 5]].to_numpy(), catalog[:0].to_numpy(), catalog[:-4].to_numpy()])
    bought, tastes = assortment._Purchases(products, catalog), rng.normal(size=(3, 3))
    scores = share + tastes @ model.T
    scores[bought.owner, bought.items] = -np.inf
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :10]

    class Read:
        rows = 0

        def __getitem__(self, places):
            self.rows += len(places)
            return model[places]

    found = assortment._Suggestions(model, share, 10)
    items, best = found.best(bought, tastes)
    assert (items[:2] == expected[:2]).all() and set(items[2, :4]) == set(range(number - 4, number))
    assert np.allclose(best, np.take_along_axis(scores, expected, 1)) and (best[2, 4:] == -np.inf).all()
    found.model = Read()
    found.best(assortment._Purchases(products[:2], catalog), tastes[:2])
    assert found.model.rows < number / 4


def test_suggestions_follow_customers_of_similar_purchases(spark):
    kinds = {"tea": ["T1", "T2", "T3", "T4"], "ink": ["I1", "I2", "I3", "I4"]}
    rows = [
        ("tradicional", f"{kind}{i}", day("2025-03-01"), "1", p, 1.0)
        for kind, products in kinds.items() for i in range(40) for p in products if p != products[i % 4]
    ]
    rows += [("tradicional", "no lines", day("2025-03-01"), None, None, None), ("tradicional", "gone", day("2024-01-01"), "1", "T1", 1.0)]
    fact = spark.createDataFrame(rows, LINES)
    found = assortment.product_recommendations(fact, "2025-03-31", top=1).collect()
    best = {r.customer_id: r.product_id for r in found}
    assert all(best[f"{kind}{i}"] == products[i % 4] for kind, products in kinds.items() for i in range(40))
    assert "no lines" in best and "gone" not in best
    assert assortment.product_recommendations(fact.limit(0), "2025-03-31").count() == 0


def test_forecast_is_no_worse_than_the_average_week(spark, sf001, fact):
    as_of = day(queries.FORECAST_DATE)
    lines = fact[fact.line_id.notna() & fact.order_date.notna()]
    age = lines.order_date.map(lambda d: (as_of - d).days)
    average = lines[(age >= 0) & (age < 91)].groupby("product_id").qty_units.sum() / 13
    found = queries.product_demand_forecast(spark, sf001).toPandas()
    actual = lines.assign(week=(-age - 1) // 7)[age < 0].groupby(["product_id", "week"]).qty_units.sum()
    assert set(found.product_id) == set(average.index) and len(found) == 4 * len(average)
    off = plain = 0.0
    for row in found.itertuples():
        week = (row.week_start - as_of).days // 7
        units = actual.get((row.product_id, week), 0.0)
        assert row.forecast_units >= 0
        off, plain = off + abs(row.forecast_units - units), plain + abs(average[row.product_id] - units)
    assert off <= plain


def test_forecast_of_odd_quantities_and_without_history(spark):
    rows = [
        (None, None, day("2025-06-01"), "1", "new", 26.0), (None, None, day("2025-06-02"), "1", "later", 5.0),
        (None, None, day("2025-03-02"), "1", "old", 5.0), (None, None, day("2025-05-30"), None, None, None),
        (None, None, day("2025-06-01"), "1", "endless", float("inf")), (None, None, None, "1", "undated", 1.0),
        (None, None, day("2025-06-01"), "1", "huge", 1.7e308), (None, None, day("2025-06-01"), "2", "huge", 1.7e308),
    ]
    found = forecast.product_demand_forecast(spark.createDataFrame(rows, LINES), "2025-06-01").collect()
    assert {r.product_id for r in found} == {"new", "huge"}
    assert sorted(r.week_start for r in found if r.product_id == "new") == [day(f"2025-06-{d:02}") for d in (2, 9, 16, 23)]
    assert all(0 <= r.forecast_units < float("inf") for r in found)
