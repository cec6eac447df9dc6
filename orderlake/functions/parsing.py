"""Strict parsing of raw feed text into typed values.

The feeds deliver every value as text. A value is typed only when its whole
text (white space around it removed) has the expected shape; anything else,
such as locale-formatted numbers (``1.234,50``, ``2,5``), ``1.0`` for an
integer or ``dd/mm/yyyy`` dates, becomes NULL instead of failing the job.
``strict_type_check`` lists the values that were turned into NULL this way.

All parsers are built from Spark built-ins (one regular expression per
value for the shape, then ``try_cast``, which itself ignores surrounding
white space), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted by the parsers, white space around the value allowed.
# The date shape captures the yyyy-mm-dd part as group 1.
DATE_SHAPE = r"^\s*(\d{4}-\d{2}-\d{2})([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\s*$"
INT_SHAPE = r"^\s*[+-]?\d+\s*$"
DOUBLE_SHAPE = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?Infinity|NaN)\s*$"

# Drop date of an export file, the yyyymmdd after the feed name, e.g.
# orders_header_20240311_002.csv or customers_20240311.csv.
FEED_FILE_DATE = r"_(\d{8})(_\d{3})?\.csv$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """The leading yyyy-mm-dd of an ISO date or date-time, if it is a real day."""
    day = F.regexp_extract(_col(c), DATE_SHAPE, 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def parse_int(c: str | Column) -> Column:
    """An optional sign and digits, as a 32-bit int; out of range is NULL."""
    return F.when(_col(c).rlike(INT_SHAPE), _col(c).try_cast("int"))


def parse_double(c: str | Column) -> Column:
    """A decimal literal with optional sign, fraction and exponent, or NaN/Infinity."""
    return F.when(_col(c).rlike(DOUBLE_SHAPE), _col(c).try_cast("double"))


def drop_date_of_feed_file(c: str | Column = "feed_file") -> Column:
    """The drop date encoded in an export file name, or NULL when it has none."""
    digits = F.regexp_extract(_col(c), FEED_FILE_DATE, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
