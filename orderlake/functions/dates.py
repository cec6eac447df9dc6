"""Calendar helpers for trailing windows and monthly grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_start(ref_date: Column, months: int = 3) -> Column:
    """Exclusive start of a trailing window of ``months`` calendar months.

    Month ends clamp without sticking: 2024-05-31 gives 2024-02-29 and
    2024-04-30 gives 2024-01-30, which is Spark's ``add_months``.
    """
    return F.add_months(ref_date, -months)


def in_trailing_window(d: Column, ref_date: Column, months: int = 3) -> Column:
    """True for dates in ``(ref_date - months, ref_date]``; NULL dates are outside."""
    return (d > window_start(ref_date, months)) & (d <= ref_date)


def month_start(d: str | Column) -> Column:
    """First day of the date's month."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")
