"""Clean the daily records and select the rows usable for modelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.measures import DAY_KEY, MEASURE_NAMES, MEASURES, MISSING
from gaugeflow.operators.keys import keep_first
from gaugeflow.sources.sizing import size_shuffle_partitions

_MEASURES_BY_NAME = {measure.name: measure for measure in MEASURES}


def is_sentinel(measure_name: str) -> Column:
    """Check whether the measure equals the missing-value sentinel."""
    return F.expr(f"{measure_name} = {MISSING}D")


def is_in_valid_range(measure_name: str) -> Column:
    """Check whether the measure is within its physically possible range, inclusive."""
    measure = _MEASURES_BY_NAME[measure_name]
    return F.expr(
        f"{measure_name} BETWEEN double('{measure.lowest}') AND double('{measure.highest}')"
    )


def is_model_row() -> Column:
    """Check whether a cleaned record has both the target and the model's main feature."""
    return F.expr("discharge IS NOT NULL AND gage_height IS NOT NULL")


def sentinel_to_null(daily: DataFrame) -> DataFrame:
    """Replace the missing-value sentinel with null in every measure column."""
    return daily.replace(MISSING, None, list(MEASURE_NAMES))


def null_out_of_range(daily: DataFrame) -> DataFrame:
    """Replace out-of-range values with null, keeping all rows and any in-range outliers."""
    return daily.withColumns(
        {
            name: F.when(is_in_valid_range(name), daily[name])
            for name in _MEASURES_BY_NAME
        }
    )


def dedupe_keep_first(daily: DataFrame) -> DataFrame:
    """Deduplicate by site and day, keeping the first stored row without merging in later ones."""
    return keep_first(size_shuffle_partitions(daily), DAY_KEY, "id")


def clean_daily_records(daily: DataFrame) -> DataFrame:
    """Deduplicate by site and day, and replace missing or out-of-range values with null.

    Deduplication caps each site at one row per calendar day, so downstream steps can partition
    by site without hot keys.
    """
    return null_out_of_range(sentinel_to_null(dedupe_keep_first(daily)))


def get_model_rows(daily: DataFrame) -> DataFrame:
    """Return the cleaned daily records that have both a discharge and a gage height."""
    return (
        clean_daily_records(daily)
        .filter(is_model_row())
        .select(*DAY_KEY, *MEASURE_NAMES)
    )


def with_location(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Add the site's latitude, longitude and state, which are null for unknown sites."""
    locations_df = sites_df.select("site_code", "latitude", "longitude", "state_code")
    return df.join(locations_df, "site_code", "left")
