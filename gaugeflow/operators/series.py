"""Lag and rolling window features over each site's daily time series.

Offsets count rows, not days, so missing dates widen a window's time span. All windows here use the
same partitioning and ordering, and therefore share one shuffle and one sort. A series has at most
one row per day, which bounds the partition size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeflow.measures import SITE_KEY

LAGS = (1, 7, 14, 30)
ROLLING_WINDOW_SIZES = (7, 14, 30)
TREND_WINDOW_SIZE = 7
TEMPERATURE_WINDOW_SIZE = 7

# No feature looks further back than this many rows.
LOOKBACK_ROWS = max(*LAGS, *ROLLING_WINDOW_SIZES)

_ROLLING_AGGREGATES = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}

LAG_COLUMNS = tuple(f"gage_height_lag_{lag}" for lag in LAGS)
ROLLING_COLUMNS = tuple(
    f"gage_height_rolling_{statistic}_{size}"
    for size in ROLLING_WINDOW_SIZES
    for statistic in _ROLLING_AGGREGATES
)
DELTA_COLUMNS = tuple(f"gage_height_delta_{lag}d" for lag in LAGS)
SLOPE_COLUMN = f"gage_height_trend_{TREND_WINDOW_SIZE}d"
GAGE_COLUMNS = (*LAG_COLUMNS, *ROLLING_COLUMNS, *DELTA_COLUMNS, SLOPE_COLUMN)
TEMPERATURE_COLUMNS = (
    "temperature_lag_1",
    f"temperature_rolling_{TEMPERATURE_WINDOW_SIZE}",
    "temp_above_freezing",
)


def series_window(partition_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the given columns and ordered by date."""
    return Window.partitionBy(*partition_cols).orderBy("obs_date")


def _trailing_window(partition_cols: Sequence[str], size: int) -> WindowSpec:
    return series_window(partition_cols).rowsBetween(1 - size, Window.currentRow)


def with_lags(
    df: DataFrame, partition_cols: Sequence[str] = SITE_KEY, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add a lagged gage height column for each row offset in ``lags``."""
    window = series_window(partition_cols)
    return df.withColumns(
        {
            f"gage_height_lag_{lag}": F.lag("gage_height", lag).over(window)
            for lag in lags
        }
    )


def with_deltas(lagged_df: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add the change in gage height since each lag. Requires the columns from ``with_lags``."""
    delta_exprs = [
        f"gage_height - gage_height_lag_{lag} AS gage_height_delta_{lag}d"
        for lag in lags
    ]
    return lagged_df.selectExpr("*", *delta_exprs)


def with_rolling_stats(
    df: DataFrame,
    partition_cols: Sequence[str] = SITE_KEY,
    sizes: Sequence[int] = ROLLING_WINDOW_SIZES,
) -> DataFrame:
    """Add gage height mean, sample stddev, min and max over windows ending at the current row."""
    rolling_cols = {}
    for size in sizes:
        window = _trailing_window(partition_cols, size)
        for name, agg_func in _ROLLING_AGGREGATES.items():
            rolling_cols[f"gage_height_rolling_{name}_{size}"] = agg_func(
                "gage_height"
            ).over(window)
    return df.withColumns(rolling_cols)


def with_slope(
    df: DataFrame,
    partition_cols: Sequence[str] = SITE_KEY,
    size: int = TREND_WINDOW_SIZE,
) -> DataFrame:
    """Add the least-squares slope of the gage height per row over a trailing window.

    The slope is null with fewer than two non-null heights, and otherwise 0 if any height is null.
    """
    window = _trailing_window(partition_cols, size)
    n = F.col("_rows")
    lag_cols = {
        f"_back_{k}": F.lag("gage_height", k).over(series_window(partition_cols))
        for k in range(1, size)
    }
    count_cols = {
        "_rows": F.count("*").over(window),
        "_heights": F.count("gage_height").over(window),
    }
    # Rows are evenly spaced, so the slope is a weighted sum of lags and needs no extra pass.
    diffs = [F.zeroifnull(F.col(name) - F.col("gage_height")) for name in lag_cols]
    weighted_sum = sum(((n - 1) / 2 - lag) * diff for lag, diff in enumerate(diffs, 1))
    ols_slope = F.try_divide(12 * weighted_sum, n * (n * n - 1))
    non_null_count = F.col("_heights")
    slope = F.when(
        non_null_count >= 2, F.when(non_null_count == n, ols_slope).otherwise(0.0)
    )
    slope_df = df.withColumns(lag_cols | count_cols).withColumn(
        f"gage_height_trend_{size}d", slope
    )
    return slope_df.drop(*lag_cols, *count_cols)


def with_temperature(
    df: DataFrame, partition_cols: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add lagged and rolling mean temperature, and an above-freezing flag (0.0 when unknown)."""
    feature_exprs = (
        F.lag("temperature").over(series_window(partition_cols)),
        F.avg("temperature").over(
            _trailing_window(partition_cols, TEMPERATURE_WINDOW_SIZE)
        ),
        F.when(F.col("temperature") > 0, 1.0).otherwise(0.0),
    )
    return df.withColumns(dict(zip(TEMPERATURE_COLUMNS, feature_exprs, strict=True)))


def with_gage_features(
    df: DataFrame, partition_cols: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add all lag, rolling, delta and slope features of the gage height."""
    # Apply all arithmetic after the last window function, so the windows share one pass.
    return with_deltas(
        with_slope(
            with_rolling_stats(with_lags(df, partition_cols), partition_cols),
            partition_cols,
        )
    )


def with_series_features(
    df: DataFrame, partition_cols: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add all gage height and temperature features."""
    return with_gage_features(with_temperature(df, partition_cols), partition_cols)
