"""Percentages and quantiles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return a count as a percentage of ``total``, rounded half up to two decimal places.

    The result is null if ``total`` is 0. Rounding uses integer arithmetic, so floating-point error
    cannot round a value such as 1.005% the wrong way.
    """
    basis_points = F.call_function("div", 20_000 * part.cast("long") + total, 2 * total)
    return F.when(total > 0, basis_points / 100.0)


def interpolated_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the exact, linearly interpolated quantile of a sorted array, or null if empty."""
    position = (F.array_size(sorted_values) - 1) * quantile
    lower_idx = F.floor(position).cast("int")
    upper_idx = F.ceil(position).cast("int")
    lower = F.get(sorted_values, lower_idx)
    upper = F.get(sorted_values, upper_idx)
    return lower + (upper - lower) * (position - lower_idx)
