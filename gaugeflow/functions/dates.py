"""Calendar expressions."""

from math import tau

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
MONTHS_PER_YEAR = 12
_SECONDS_PER_DAY = 86_400


def season(date: Column) -> Column:
    """Return the meteorological season, from 0 (December-February) to 3 (September-November)."""
    return (F.month(date) % MONTHS_PER_YEAR / 3).cast("int")


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return calendar fields keyed by name. Weeks are ISO weeks, and Monday is day 0."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day_of_year": F.dayofyear(date),
        "day_of_week": F.weekday(date),
        "week_of_year": F.weekofyear(date),
        "season": season(date),
    }


def cyclical_encoding(name: str, radians: Column) -> dict[str, Column]:
    """Encode an angle as ``<name>_sine`` and ``<name>_cosine`` to avoid a jump at wraparound."""
    return {f"{name}_sine": F.sin(radians), f"{name}_cosine": F.cos(radians)}


def yearly_cyclical_features(date: Column) -> dict[str, Column]:
    """Return cyclical encodings of the day of year and the month."""
    return {
        **cyclical_encoding("day_of_year", tau * F.dayofyear(date) / DAYS_PER_YEAR),
        **cyclical_encoding("month", tau * F.month(date) / MONTHS_PER_YEAR),
    }


def year_start(year: Column) -> Column:
    """Return 1 January of the given year."""
    return F.make_date(year, F.lit(1), F.lit(1))


def year_end(year: Column) -> Column:
    """Return 31 December of the given year."""
    return F.make_date(year, F.lit(12), F.lit(31))


def date_from_parts(year: Column, day_of_year: Column) -> Column:
    """Reconstruct the date of a feature row from its year and day of year."""
    return F.date_add(year_start(year), day_of_year - 1)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
