"""Lookup queries over the daily records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.measures import DAY_KEY, MEASURE_NAMES
from gaugeflow.operators.frames import with_running_offset


def between(daily_df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to rows with an ``obs_date`` between ``start`` and ``end``, inclusive."""
    return daily_df.filter(F.col("obs_date").between(start, end))


def get_site_history(
    daily_df: DataFrame, site_code: str, start: date, end: date
) -> DataFrame:
    """Return one site's stored rows in a date range, numbered from 1 by date and id.

    A date can have any number of duplicates, so rows are numbered within each date and then offset.
    The single-partition window only processes one count per date.
    """
    site_df = between(daily_df, start, end).filter(F.col("site_code") == site_code)
    offset = F.sum("count").over(Window.orderBy("obs_date")) - F.col("count")
    offsets_df = (
        site_df.groupBy("obs_date")
        .count()
        .select("obs_date", offset.alias("earlier_rows"))
    )
    day_row_no = F.row_number().over(Window.partitionBy("obs_date").orderBy("id"))
    row_no = (F.col("earlier_rows") + day_row_no).alias("row_no")
    return (
        site_df.join(F.broadcast(offsets_df), "obs_date")
        .select(row_no, *daily_df.columns)
        .orderBy("row_no")
    )


def with_site_name(daily_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add ``site_name`` with an inner join, dropping rows whose site is not in ``sites_df``."""
    return daily_df.join(sites_df.select("site_code", "site_name"), "site_code")


def sort_by_site_and_day(cleaned_df: DataFrame) -> DataFrame:
    """Sort cleaned rows by site and date, adding global and per-site row numbers."""
    counts_df = cleaned_df.groupBy("site_code").count()
    offsets_df = with_running_offset(
        counts_df, "earlier_rows", ["site_code"], F.col("count")
    )
    site_row_no = F.row_number().over(
        Window.partitionBy("site_code").orderBy("obs_date")
    )
    return (
        cleaned_df.join(offsets_df, "site_code")
        # Row numbering and output file ordering share one range shuffle and one sort.
        .repartitionByRange("site_code")
        .withColumn("site_row_no", site_row_no.cast("long"))
        .withColumn("row_no", F.col("earlier_rows") + F.col("site_row_no"))
        .sortWithinPartitions(*DAY_KEY)
        .select("row_no", "site_row_no", *DAY_KEY, *MEASURE_NAMES)
    )
