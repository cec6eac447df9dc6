"""Column expressions shared by the operators: strict text parsing and dates."""

from orderlake.functions.parsing import (
    drop_date_of_feed_file,
    parse_date,
    parse_double,
    parse_int,
)
from orderlake.functions.dates import in_trailing_window, month_start, window_start

__all__ = [
    "drop_date_of_feed_file",
    "in_trailing_window",
    "month_start",
    "parse_date",
    "parse_double",
    "parse_int",
    "window_start",
]
