"""Which customers buy which products: distribution in a channel, and products to suggest.

Both work on the set of products of each customer. It can't be larger than the
catalog, so a customer with very many orders is one bounded row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import in_trailing_window, window_start
from orderlake.operators.features import TRADITIONAL, in_channel, reference_date
from orderlake.sources.storage import reliable_checkpoint

_CHUNK = 256  # customers scored side by side
_BLOCK = 1024  # products that they are scored against at a time


def product_distribution_by_channel(fact: DataFrame, months: int = 3) -> DataFrame:
    """Share of each channel's active customers who buy a product, by number and by their sales.

    Active customers have an order in the trailing window, with or without lines. A
    buyer weighs as much as all its sales in the channel and window, whatever the product.
    """
    recent = fact.filter(
        F.col("customer_id").isNotNull() & in_trailing_window(F.col("order_date"), reference_date(fact), months)
    )
    customers = recent.groupBy("canal", "customer_id").agg(
        F.collect_set("product_id").alias("products"),
        F.coalesce(F.sum("line_net_amount"), F.lit(0.0)).alias("sales"),
    )
    channels = customers.groupBy(F.col("canal").alias("_canal")).agg(
        F.count("*").alias("active_customers"), F.sum("sales").alias("_sales")
    )
    return (
        customers.select("canal", "sales", F.explode("products").alias("product_id"))
        .groupBy("canal", "product_id")
        .agg(F.count("*").alias("buyers"), F.sum("sales").alias("sales"))
        .join(channels, F.col("canal").eqNullSafe(F.col("_canal")))
        .select(
            "canal", "product_id", "buyers", "active_customers",
            (F.col("buyers") / F.col("active_customers")).alias("numeric_distribution"),
            F.when(F.col("_sales") != 0, F.col("sales") / F.col("_sales")).alias("weighted_distribution"),
        )
    )


class _Purchases:
    """Customers' products as places in the catalog, one customer behind the other."""

    def __init__(self, products: pd.Series, catalog: pd.Index):
        self.many = products.map(len).to_numpy(np.int64)
        self.items = catalog.get_indexer(np.concatenate([*products, np.empty(0, object)]))
        self.owner = np.repeat(np.arange(len(products)), self.many)

    def tastes(self, model: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Coordinates of each customer: how its products differ from the average customer's."""
        columns = [np.bincount(self.owner, column[self.items], len(self.many)) for column in model.T]
        return np.stack(columns, axis=1) - share @ model


def _learn_tastes(
    customers: DataFrame, catalog: pd.Index, share: np.ndarray, number: int, size: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Main directions in which customers' products differ, and how far to trust each.

    Subspace iteration over all ``number`` customers. A round reads them once; each task
    returns one sum for each direction and product that its customers bought, and these
    are added up before they reach the driver. Purchases made at random differ too: a
    direction counts only by what it exceeds the largest spread that chance gives so
    many customers.
    """
    size = min(size, len(catalog))
    names = [f"d{i}" for i in range(size)]
    model = np.linalg.qr(np.random.default_rng(0).normal(size=(len(catalog), size)))[0]
    for last in [False] * (rounds - 1) + [True]:

        def pull(batches: Iterator[pd.DataFrame], model: np.ndarray = model) -> Iterator[pd.DataFrame]:
            # The last row sums up all customers, whatever they bought.
            total, seen = np.zeros((len(catalog) + 1, size)), np.zeros(len(catalog) + 1, bool)
            seen[-1] = True
            for batch in batches:
                bought = _Purchases(batch["products"], catalog)
                tastes = bought.tastes(model, share)
                items, place = np.unique(bought.items, return_inverse=True)
                seen[items] = True
                total[-1] += tastes.sum(axis=0)
                for i, taste in enumerate(tastes.T):
                    total[items, i] += np.bincount(place, taste[bought.owner], len(items))
            yield pd.DataFrame(total[seen], columns=names).assign(item=np.flatnonzero(seen))

        schema = ", ".join(f"{name} double" for name in names) + ", item long"
        sums = customers.select("products").mapInPandas(pull, schema).groupBy("item").agg(*(F.sum(n).alias(n) for n in names))
        sums = sums.toPandas().sort_values("item")[names].to_numpy()
        pulled = (sums[:-1] - np.outer(share, sums[-1])) / number
        if not last:
            model = np.linalg.qr(pulled)[0]
    spread, turn = np.linalg.eigh(model.T @ pulled)
    chance = np.max(share * (1 - share)) * (1 + np.sqrt(len(catalog) / number)) ** 2
    return model @ turn, np.clip(1 - chance / np.maximum(spread, 1e-12), 0, 1)


class _Suggestions:
    """The best products that customers have not bought, found without scoring the whole catalog.

    Products are scored in blocks, those that can reach the highest scores first. A
    customer is done when no product of the later blocks can exceed its last suggestion.
    """

    def __init__(self, model: np.ndarray, share: np.ndarray, top: int):
        self.model, self.share, self.top = model, share, top
        reach = np.linalg.norm(model, axis=1)
        self.order = np.argsort(-(share + reach), kind="stable")
        self.place = np.argsort(self.order)
        self.most_share = np.maximum.accumulate(share[self.order][::-1])[::-1]
        self.most_reach = np.maximum.accumulate(reach[self.order][::-1])[::-1]

    def best(self, bought: _Purchases, tastes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products and scores of each customer, best first; a score of -inf stands for none."""
        many, end = len(tastes), len(self.order)
        items, scores = np.zeros((many, self.top), np.int64), np.full((many, self.top), -np.inf)
        length, place = np.linalg.norm(tastes, axis=1), self.place[bought.items]
        left = np.arange(many)
        for start in range(0, end, _BLOCK):
            block = self.order[start : start + _BLOCK]
            new = self.share[block] + tastes[left] @ self.model[block].T
            row = np.full(many, -1)
            row[left] = np.arange(len(left))
            known = (row[bought.owner] >= 0) & (place >= start) & (place < start + _BLOCK)
            new[row[bought.owner[known]], place[known] - start] = -np.inf
            both = np.hstack([scores[left], new])
            which = np.hstack([items[left], np.broadcast_to(block, new.shape)])
            first = np.lexsort((which, -both), axis=1)[:, : self.top]
            scores[left], items[left] = np.take_along_axis(both, first, 1), np.take_along_axis(which, first, 1)
            if start + _BLOCK >= end:
                break
            # The margin covers rounding.
            most = self.most_share[start + _BLOCK] + length[left] * self.most_reach[start + _BLOCK] + 1e-9
            left = left[scores[left, -1] <= most]
            if not len(left):
                break
        return items, scores


def product_recommendations(
    fact: DataFrame,
    as_of: str | dt.date,
    top: int = 10,
    channel: str = TRADITIONAL,
    months: int = 3,
    directions: int = 8,
    rounds: int = 5,
) -> DataFrame:
    """The ``top`` products that each active customer has never bought and is likeliest to buy.

    A product's score is the share of customers who buy it, corrected by what
    customers of similar purchases buy. All customers up to ``as_of`` are learned from;
    those with an order in its last ``months`` months get suggestions. Ties go to the
    smaller product id. The product catalog and its model are sent to every task:
    some 70 bytes a product, and the catalog does not grow with the orders.
    """
    day = F.lit(as_of).cast("date")
    past = in_channel(fact, channel).filter(F.col("customer_id").isNotNull() & (F.col("order_date") <= day))
    customers = reliable_checkpoint(
        past.groupBy("customer_id").agg(
            F.collect_set("product_id").alias("products"), F.max("order_date").alias("last_order_date")
        )
    )
    buyers = customers.select(F.explode("products").alias("product_id")).groupBy("product_id").count().toPandas()
    buyers = buyers.sort_values("product_id")
    schema = "customer_id string, rank int, product_id string, score double"
    if buyers.empty:
        return fact.sparkSession.createDataFrame([], schema)
    catalog = pd.Index(buyers["product_id"])
    number = customers.count()
    share = buyers["count"].to_numpy() / number
    model, trust = _learn_tastes(customers, catalog, share, number, directions, rounds)

    def suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        suggestions = _Suggestions(model, share, top)
        for batch in batches:
            for start in range(0, len(batch), _CHUNK):
                part = batch.iloc[start : start + _CHUNK]
                bought = _Purchases(part["products"], catalog)
                items, scores = suggestions.best(bought, bought.tastes(model, share) * trust)
                owner, rank = np.nonzero(scores > -np.inf)
                yield pd.DataFrame({
                    "customer_id": part["customer_id"].to_numpy()[owner],
                    "rank": rank + 1,
                    "product_id": catalog.to_numpy()[items[owner, rank]],
                    "score": scores[owner, rank],
                })

    active = customers.filter(F.col("last_order_date") > window_start(day, months))
    return active.select("customer_id", "products").mapInPandas(suggest, schema)
