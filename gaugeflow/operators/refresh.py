"""Incrementally refresh series features after a load, without recomputing entire series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.measures import SITE_KEY
from gaugeflow.operators.cleaning import is_model_row
from gaugeflow.operators.series import (
    LOOKBACK_ROWS,
    series_window,
    with_series_features,
)


def get_latest_rows_per_site(df: DataFrame, num_rows: int = LOOKBACK_ROWS) -> DataFrame:
    """Return each site's latest rows, by default the full lookback needed for later features."""
    latest_first_window = Window.partitionBy(*SITE_KEY).orderBy(F.desc("obs_date"))
    ranked_df = df.withColumn("_age", F.row_number().over(latest_first_window))
    return ranked_df.filter(F.col("_age") <= num_rows).drop("_age")


def compute_affected_features(daily_df: DataFrame) -> DataFrame:
    """Compute series features for only the rows affected by a load.

    ``daily_df`` holds the cleaned records of the affected sites, with ``changed`` true for rows the
    load inserted or updated. A changed row affects itself and every model row whose lookback
    window includes it. A changed row that is not a model row is returned with ``modelled`` false,
    so that its stored features can be deleted.
    """
    cumulative_window = series_window(SITE_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_change_date = F.max(F.when(F.col("changed"), F.col("obs_date"))).over(
        cumulative_window
    )
    flagged_df = daily_df.withColumns(
        {"_last_change": last_change_date, "modelled": is_model_row()}
    )

    # ``_reach`` is the earliest date a row's features depend on. Cheap lag/lead windows prune to
    # rows within the lookback of a change, in either direction, before the expensive windows run.
    partition_cols = (*SITE_KEY, "modelled")
    boundary_cols = {
        "_reach": F.lag("obs_date", LOOKBACK_ROWS).over(series_window(partition_cols)),
        "_change_ahead": F.lead("_last_change", LOOKBACK_ROWS, date.max).over(
            series_window(partition_cols)
        ),
    }
    candidates_df = flagged_df.withColumns(boundary_cols).filter(
        "_change_ahead >= coalesce(_reach, _change_ahead)"
    )
    return (
        with_series_features(candidates_df, partition_cols)
        .filter(
            "changed OR (modelled AND _last_change >= coalesce(_reach, _last_change))"
        )
        .drop("_last_change", *boundary_cols)
    )
