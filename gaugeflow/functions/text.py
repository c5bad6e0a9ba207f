"""Strict parsers for the numbers and dates that the feeds send as strings."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept values such as "1d", "0x1p3" and "2024-7-4", so validate the format too.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(number) < inf, number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Sign, exponent and padding are allowed."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading YYYY-MM-DD date, or return null if it is missing or invalid.

    Gauges report local time. Parsing the date as written keeps a reading taken at 23:45 on its
    local date, regardless of its UTC offset and the session time zone.
    """
    date_str = F.substring(text, 1, 10)
    return F.when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("date"))
