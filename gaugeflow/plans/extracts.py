"""Record lookup and export jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.measures import MEASURE_NAMES
from gaugeflow.operators import cleaning, lookups
from gaugeflow.operators.quality import FLOOD_SITE
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.schemas import DAILY_RECORD_SCHEMA
from gaugeflow.sources.tables import read_daily, read_sites

PANEL_SCHEMA = f"row_no bigint, site_row_no bigint, {DAILY_RECORD_SCHEMA}"


def site_range_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    site_code: str = FLOOD_SITE,
    start: date = date(2023, 10, 1),
    end: date = date(2024, 9, 30),
) -> DataFrame:
    """Return one site's raw records within a date range, sorted by date."""
    daily_df = read_daily(spark, data_dir, range(start.year, end.year + 1))
    return lookups.get_site_history(daily_df, site_code, start, end)


def named_site_records(
    spark: SparkSession,
    data_dir: str,
    *,
    site_codes: Sequence[str] | None = None,
    state_code: str = "WI",
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Return raw records with site names for ``site_codes`` if given, else for ``state_code``."""
    state_filter = F.col("state_code") == state_code
    site_filter = (
        state_filter
        if site_codes is None
        else F.col("site_code").isin(list(site_codes))
    )
    sites_df = read_sites(spark, data_dir).filter(site_filter)
    daily_df = lookups.between(
        read_daily(spark, data_dir, range(start.year, end.year + 1)), start, end
    )
    columns = ("id", "site_code", "site_name", "obs_date", *MEASURE_NAMES)
    return lookups.with_site_name(daily_df, sites_df).select(*columns)


def ordered_series(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned panel data sorted by site and date, with row numbers.

    Reading the output files in filename order preserves the sort order.
    """
    panel_df = lookups.sort_by_site_and_day(
        cleaning.clean_daily_records(read_daily(spark, data_dir))
    )
    return (
        OutputFolder(spark, output_dir)
        .table("ordered_series", PANEL_SCHEMA)
        .replace(panel_df)
    )
