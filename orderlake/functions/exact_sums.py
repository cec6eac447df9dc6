"""Sums of doubles that stay exact when amounts are taken out again.

A double is cut into whole multiples of powers of 2**32, its digits. The digits of
many amounts add up without rounding, so what is added and later subtracted leaves
no trace, however large it was. Only the total read at the end is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT = "struct<place:int,digit:decimal(20,0)>"
_LOWEST = -31  # places below hold less than 2**-992


def is_finite(amount: Column) -> Column:
    return ~F.isnan(amount) & (F.abs(amount) != F.lit(float("inf")))


def digits(amount: Column) -> Column:
    """The digits of a finite double, an array of place and digit; none for zero or NULL.

    Amounts nearer to zero than 1e-270 keep fewer bits.
    """
    top = F.greatest(F.floor(F.log2(F.abs(amount)) / 32), F.lit(_LOWEST + 2))

    def cut(done: Column, step: Column) -> Column:
        unit = F.pow(F.lit(2.0), (top - step) * 32)
        # Toward zero, so that the rest keeps its sign; both steps are exact.
        digit = F.signum(done["rest"]) * F.floor(F.abs(done["rest"]) / unit)
        part = F.struct((top - step).cast("int").alias("place"), digit.cast("decimal(20,0)").alias("digit"))
        return F.struct((done["rest"] - digit * unit).alias("rest"), F.concat(done["parts"], F.array(part)).alias("parts"))

    start = F.struct(amount.alias("rest"), F.array().cast(f"array<{DIGIT}>").alias("parts"))
    # A double has 53 bits, which three places of 32 always hold.
    cuts = F.aggregate(F.array(F.lit(0), F.lit(1), F.lit(2)), start, cut, lambda done: done["parts"])
    return F.when(amount != 0, F.filter(cuts, lambda p: p["digit"] != 0)).otherwise(F.array().cast(f"array<{DIGIT}>"))


def total(place: Column, digit: Column) -> Column:
    """Aggregate: the double that summed digits stand for."""
    return F.coalesce(F.sum(digit.cast("double") * F.pow(F.lit(2.0), place * 32)), F.lit(0.0))
