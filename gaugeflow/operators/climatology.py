"""Gage height climatology per site and day of year, and daily anomalies relative to it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import interpolated_quantile
from gaugeflow.operators.frames import alias_columns

# Added to the standard deviation to keep the z-score finite when the variance is zero.
STDDEV_EPSILON = 0.000001

CLIMATE_COLUMNS = tuple(
    f"gage_h_climate_{name}"
    for name in ("mean", "std", "min", "max", "quant_25", "quant_75")
)
ANOMALY_COLUMNS = ("gage_height_anomaly", "gage_height_z_score")

_CLIMATOLOGY_KEY = ["site_code", "day_of_year"]


def _with_day_of_year(df: DataFrame) -> DataFrame:
    return df.withColumn("day_of_year", F.dayofyear("obs_date"))


def _climatology_aggregates(height: Column) -> dict[str, Column]:
    return {
        "gage_h_climate_mean": F.avg(height),
        "gage_h_climate_std": F.stddev_samp(height),
        "gage_h_climate_min": F.min(height),
        "gage_h_climate_max": F.max(height),
        # Each group has at most one height per year, so the collected list stays small.
        "_heights": F.collect_list(height),
    }


def _with_quartiles(aggregated_df: DataFrame) -> DataFrame:
    quartiles = {
        f"gage_h_climate_quant_{pct}": interpolated_quantile(
            F.col("_heights"), pct / 100
        )
        for pct in (25, 75)
    }
    return aggregated_df.withColumns(quartiles).drop("_heights")


def _with_anomaly(df: DataFrame) -> DataFrame:
    anomaly = F.col("gage_height") - F.col("gage_h_climate_mean")
    z_score = anomaly / (F.col("gage_h_climate_std") + STDDEV_EPSILON)
    return df.withColumns(dict(zip(ANOMALY_COLUMNS, (anomaly, z_score), strict=True)))


def fit_climatology(train_df: DataFrame) -> DataFrame:
    """Compute gage height statistics per site and day of year from deduplicated training rows."""
    row_count = F.count("*").alias("observations")
    # A group's few rows are a year apart and rarely share a task, so partial aggregation would
    # only make the shuffled rows wider.
    grouped = (
        _with_day_of_year(train_df)
        .repartition(*_CLIMATOLOGY_KEY)
        .groupBy(_CLIMATOLOGY_KEY)
    )
    stats_df = grouped.agg(
        row_count, *alias_columns(_climatology_aggregates(F.col("gage_height")))
    )
    return _with_quartiles(stats_df.withColumn("_heights", F.sort_array("_heights")))


def attach_climatology(
    df: DataFrame, climatology_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a fitted climatology on site and day of year, and add the gage height anomaly."""
    stats_df = climatology_df.select(*_CLIMATOLOGY_KEY, *CLIMATE_COLUMNS)
    return _with_anomaly(_with_day_of_year(df).join(stats_df, _CLIMATOLOGY_KEY, how))


def with_climatology(df: DataFrame, is_training: Column) -> DataFrame:
    """Fit the climatology on the training rows of ``df`` and add it to all rows in one pass.

    Equivalent to ``fit_climatology`` followed by ``attach_climatology``, but needs no join, and
    no shuffle if ``df`` is already partitioned by site.
    """
    # Ordering the window by height also sorts each collected list.
    ordered_window = Window.partitionBy(_CLIMATOLOGY_KEY).orderBy("gage_height")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = _climatology_aggregates(F.when(is_training, F.col("gage_height")))
    window_columns = {
        name: aggregate.over(full_window) for name, aggregate in aggregates.items()
    }
    return _with_anomaly(
        _with_quartiles(_with_day_of_year(df).withColumns(window_columns))
    )
