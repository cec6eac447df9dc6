"""Weekly demand of each product for stock planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.sources.storage import reliable_checkpoint

_WEEKS = 13  # weeks that a forecast looks back on
_TRIALS = (4, 8, 12)  # weeks before the cut-off at which the methods are tried out
_LARGEST = 1.7976931348623157e308


def _mean(weeks: Column) -> Column:
    return F.aggregate(weeks, F.lit(0.0), lambda total, week: total + week) / F.size(weeks)


def _methods(weeks: Column) -> list[Column]:
    """Ways to tell a usual week from the last ones, latest first; few products sell evenly."""
    ordered = F.array_sort(weeks)
    return [_mean(weeks), _mean(F.slice(weeks, 1, 4)), ordered[_WEEKS // 2], _mean(F.slice(ordered, 4, 7))]


def product_demand_forecast(fact: DataFrame, as_of: str | dt.date, weeks: int = 4) -> DataFrame:
    """Units expected of each product in each of the ``weeks`` weeks after ``as_of``.

    Products sold in the 13 weeks up to ``as_of`` get the same number for every week.
    It is the mean, the recent mean, the median or the mean of the middle weeks: the
    one whose forecasts from 4, 8 and 12 weeks earlier were off by the fewest units
    over all products. Orders after ``as_of`` and lines without a finite quantity are
    ignored. One aggregate reads the fact; what follows has one row for each product.
    """
    day = F.lit(as_of).cast("date")
    finite = F.col("line_id").isNotNull() & (F.abs("qty_units") < float("inf"))
    back = F.floor(F.date_diff(day, "order_date") / 7)
    span = _WEEKS + max(_TRIALS)
    sold = fact.filter(finite & (F.col("order_date") <= day) & (back < span))
    by_week = [F.coalesce(F.sum(F.when(back == i, F.col("qty_units"))), F.lit(0.0)) for i in range(span)]
    units = reliable_checkpoint(sold.groupBy("product_id").agg(F.array(*by_week).alias("units")))

    def window(start: int) -> Column:
        return F.slice("units", start + 1, _WEEKS)

    def missed(start: int, method: int) -> Column:
        later = F.slice("units", start - 3, 4)
        forecast = _methods(window(start))[method]
        off = F.aggregate(later, F.lit(0.0), lambda total, week: total + F.abs(week - forecast))
        return F.when(F.exists(window(start), lambda week: week > 0), off).otherwise(0.0)

    count = len(_methods(window(0)))
    errors = [F.sum(sum(missed(start, m) for start in _TRIALS)) for m in range(count)]
    best = units.agg(F.array_min(F.array(*(F.struct(e.alias("off"), F.lit(m).alias("method")) for m, e in enumerate(errors)))).alias("best"))
    chosen = F.coalesce(best.select("best.method").scalar(), F.lit(0))
    current = units.filter(F.exists(window(0), lambda week: week > 0))
    return current.select(
        "product_id",
        F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"),
        F.least(F.get(F.array(*_methods(window(0))), chosen), F.lit(_LARGEST)).alias("forecast_units"),
    ).select("product_id", F.date_add(day, F.col("week") * 7 + 1).alias("week_start"), "forecast_units")
