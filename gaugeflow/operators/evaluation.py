"""Evaluation reports over results: one row per site and day with actual and predicted discharge."""

import calendar
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.accuracy import (
    ACTUAL,
    MAGNITUDE_BINS,
    PREDICTED,
    accuracy_metrics,
    error_columns,
    magnitude_bin,
)
from gaugeflow.functions.dates import season
from gaugeflow.measures import DAY_KEY, TARGET
from gaugeflow.operators.cleaning import with_location
from gaugeflow.operators.frames import (
    alias_columns,
    stack_records,
    get_top_n,
    with_running_offset,
    with_totals,
)
from gaugeflow.operators.lookups import between
from gaugeflow.operators.splits import SPLITS, TEST, VALIDATION, in_split
from gaugeflow.sources.workspace import create_literal_df

RESULT_COLUMNS = (*DAY_KEY, ACTUAL, PREDICTED)

# The rank error of the quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def as_results(df: DataFrame, prediction: Column, *extra_columns: str) -> DataFrame:
    """Build results from feature rows and a model's prediction, keeping any ``extra_columns``."""
    return df.select(
        *DAY_KEY,
        *extra_columns,
        F.col(TARGET).alias(ACTUAL),
        prediction.alias(PREDICTED),
    )


def filter_scored(results_df: DataFrame) -> DataFrame:
    """Keep the results with a non-null prediction, as the reports expect."""
    return results_df.filter(F.isnotnull(PREDICTED))


def with_errors(results_df: DataFrame) -> DataFrame:
    """Add the error columns and the flow magnitude bin."""
    return results_df.withColumns(
        error_columns() | {"magnitude_bin": magnitude_bin(F.col(ACTUAL))}
    )


def summarize_results(results_df: DataFrame) -> DataFrame:
    """Return one row of overall accuracy and statistics for residuals, actuals and predictions."""
    aggregates = {
        "mean_residual": F.avg("residual"),
        "std_residual": F.stddev_pop("residual"),
    }
    agg_funcs = {"mean": F.avg, "std": F.stddev_pop, "min": F.min, "max": F.max}
    for prefix, column in (("actual", ACTUAL), ("predicted", PREDICTED)):
        aggregates |= {
            f"{prefix}_{name}": agg_func(column) for name, agg_func in agg_funcs.items()
        }
    return with_errors(results_df).agg(
        *accuracy_metrics("samples", "r2", "mae", "rmse"), *alias_columns(aggregates)
    )


def evaluate_by_period(results_df: DataFrame) -> DataFrame:
    """Compute accuracy metrics overall and per calendar month."""
    metrics = accuracy_metrics("samples", "mse", "mae", "rmse", "r2")
    monthly_df = results_df.groupBy(F.trunc("obs_date", "month").alias("period")).agg(
        *metrics
    )
    monthly_df = monthly_df.withColumn("period", F.date_format("period", "yyyy-MM"))
    return results_df.agg(F.lit("all").alias("period"), *metrics).unionByName(
        monthly_df
    )


def evaluate_by_site(results_df: DataFrame) -> DataFrame:
    """Compute accuracy metrics and the latest date per site. Supports streaming DataFrames."""
    last_date = F.max("obs_date").alias("last_date")
    sample_count, *metrics = accuracy_metrics("samples", "mae", "rmse", "r2")
    return results_df.groupBy("site_code").agg(sample_count, last_date, *metrics)


def evaluate_by_magnitude(results_df: DataFrame) -> DataFrame:
    """Compute error metrics per flow magnitude bin, including empty bins."""
    bin_records = [
        {"bin_no": bin_no, "magnitude_bin": label}
        for bin_no, label in enumerate(MAGNITUDE_BINS, 1)
    ]
    errors_df = (
        with_errors(results_df)
        .groupBy("magnitude_bin")
        .agg(
            *accuracy_metrics("samples", "mae"),
            F.stddev_samp("abs_error").alias("abs_error_std"),
            F.avg("pct_error").alias("mean_pct_error"),
        )
    )
    return (
        create_literal_df(
            results_df.sparkSession, bin_records, "bin_no int, magnitude_bin string"
        )
        .join(F.broadcast(errors_df), "magnitude_bin", "left")
        .select("bin_no", *errors_df.columns)
        .fillna(0, "samples")
    )


def compute_error_quantiles(results_df: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 absolute error per flow magnitude bin."""
    probabilities = {"abs_error_p50": 0.5, "abs_error_p90": 0.9, "abs_error_p99": 0.99}
    quantiles = F.percentile_approx(
        "abs_error", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        with_errors(results_df)
        .dropna(subset="magnitude_bin")
        .groupBy("magnitude_bin")
        .agg(
            F.count("*").alias("samples"),
            F.max("abs_error").alias("max_abs_error"),
            *alias_columns(
                {name: F.get(quantiles, i) for i, name in enumerate(probabilities)}
            ),
        )
    )


def evaluate_by_state_and_season(
    results_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Compute bias and accuracy metrics per state and season."""
    sample_count, *metrics = accuracy_metrics(
        "samples", "mean_error", "mae", "rmse", "r2"
    )
    return (
        with_location(results_df, sites_df)
        .groupBy("state_code", season(F.col("obs_date")).alias("season"))
        .agg(sample_count, F.count_distinct("site_code").alias("sites"), *metrics)
    )


def compute_daily_means(results_df: DataFrame) -> DataFrame:
    """Compute daily mean discharges across sites, adding that series' accuracy to every row."""
    daily_means_df = results_df.groupBy("obs_date").agg(
        F.count("*").alias("sites"),
        F.avg(ACTUAL).alias("mean_actual"),
        F.avg(PREDICTED).alias("mean_predicted"),
    )
    # An unpartitioned window is safe here: there is one row per day, regardless of site count.
    series_metrics = accuracy_metrics(
        "mae",
        "r2",
        actual="mean_actual",
        predicted="mean_predicted",
        prefix="series_",
        window=Window.partitionBy(),
    )
    return daily_means_df.select("*", *series_metrics)


def _bin_index_sql(bin_starts: Sequence[float], low: int, high: int) -> str:
    """Build SQL that binary-searches bins ``low`` through ``high`` for the residual's bin index."""
    if low == high:
        return str(low)
    mid = (low + high + 1) // 2
    left_sql = _bin_index_sql(bin_starts, low, mid - 1)
    right_sql = _bin_index_sql(bin_starts, mid, high)
    return f"if(residual < {bin_starts[mid]!r}D, {left_sql}, {right_sql})"


def compute_residual_histogram(results_df: DataFrame, num_bins: int) -> DataFrame:
    """Count residuals in equal-width bins from min to max. The last bin includes the max.

    Residuals are compared directly with the reported bin edges. Dividing by the bin width would
    assign some values that fall exactly on an edge to the wrong bin.
    """
    residuals_df = with_errors(results_df).select("residual")
    low, high = residuals_df.agg(F.min("residual"), F.max("residual")).first()
    schema = "bin_no int, bin_start double, bin_end double"
    if low is None:
        return create_literal_df(
            results_df.sparkSession, [], f"{schema}, samples bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_starts = [low + i * (high - low) / num_bins for i in range(num_bins)]
    bin_records = [
        {"bin_no": i, "bin_start": start, "bin_end": end}
        for i, (start, end) in enumerate(
            zip(bin_starts, [*bin_starts[1:], high], strict=True)
        )
    ]
    bin_no = F.expr(_bin_index_sql(bin_starts, 0, num_bins - 1)).alias("bin_no")
    counts_df = residuals_df.groupBy(bin_no).agg(F.count("*").alias("samples"))
    bins_df = create_literal_df(results_df.sparkSession, bin_records, schema)
    return bins_df.join(F.broadcast(counts_df), "bin_no", "left").fillna(0, "samples")


def build_plot_points(results_df: DataFrame) -> DataFrame:
    """Return each result with its residual and a zero-based site index ordered by site code."""
    sites_df = results_df.select("site_code").distinct()
    site_index_df = with_running_offset(sites_df, "site_index", ["site_code"], F.lit(1))
    points_df = with_errors(results_df).join(site_index_df, "site_code")
    return points_df.select(*DAY_KEY, "site_index", ACTUAL, PREDICTED, "residual")


def get_top_site_results(results_df: DataFrame, num_sites: int) -> DataFrame:
    """Return results for the sites with the most samples, with each site's rank and accuracy."""
    site_metrics_df = evaluate_by_site(results_df).withColumnsRenamed(
        {"mae": "site_mae", "r2": "site_r2"}
    )
    top_sites_df = get_top_n(
        site_metrics_df, num_sites, "site_rank", F.desc("samples"), "site_code"
    )
    joined_df = results_df.join(top_sites_df, "site_code")
    return joined_df.select("site_rank", *RESULT_COLUMNS, "site_mae", "site_r2")


def filter_by_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Filter to one calendar month, using a date range to allow predicate pushdown."""
    _, days_in_month = calendar.monthrange(year, month)
    return between(df, date(year, month, 1), date(year, month, days_in_month))


def filter_earliest_dates(df: DataFrame, num_dates: int) -> DataFrame:
    """Keep rows on the earliest ``num_dates`` distinct dates, adding their rank as ``date_no``."""
    dates_df = get_top_n(
        df.select("obs_date").distinct(), num_dates, "date_no", "obs_date"
    )
    return df.join(F.broadcast(dates_df), "obs_date").select(*df.columns, "date_no")


def with_row_and_site_counts(df: DataFrame) -> DataFrame:
    """Add the total row count and distinct site count to every row."""
    counts_df = df.selectExpr(
        "count(*) AS slice_rows", "count(DISTINCT site_code) AS slice_sites"
    )
    return with_totals(df, counts_df)


def find_best_fitting_site(results_df: DataFrame, num_days: int) -> DataFrame:
    """Return the site with the highest R-squared, or no rows if none qualifies.

    Only sites with exactly ``num_days`` samples and non-constant actual discharge qualify.
    """
    has_variance = (F.min(ACTUAL) < F.max(ACTUAL)).alias("varies")
    site_metrics_df = results_df.groupBy("site_code").agg(
        has_variance, *accuracy_metrics("samples", "r2", "mae", prefix="site_")
    )
    # Round so that equal fits tie despite floating-point differences from summation order.
    rounded_r2 = F.round("site_r2", 12)
    return (
        site_metrics_df.filter(F.col("varies") & (F.col("site_samples") == num_days))
        .orderBy(rounded_r2.desc(), "site_code")
        .limit(1)
        .select("site_code", "site_r2", "site_mae")
    )


def compute_best_site_errors(results_df: DataFrame, num_days: int) -> DataFrame:
    """Return the daily errors and accuracy metrics of the best-fitting site."""
    errors_df = with_errors(results_df).join(
        F.broadcast(find_best_fitting_site(results_df, num_days)), "site_code"
    )
    return errors_df.select(*RESULT_COLUMNS, "error", "site_r2", "site_mae")


def build_spot_check(results_df: DataFrame, num_days: int) -> DataFrame:
    """Add overall accuracy to every row of a slice of results and flag the best-fitting site."""
    site_count = F.count_distinct("site_code").alias("slice_sites")
    totals_df = results_df.agg(
        site_count, *accuracy_metrics("mae", "r2", prefix="slice_")
    )
    best_site_code = (
        find_best_fitting_site(results_df, num_days).select("site_code").scalar()
    )
    report_df = with_totals(
        with_errors(results_df).select(*RESULT_COLUMNS, "error"), totals_df
    )
    return report_df.withColumn(
        "is_best_site", F.col("site_code").eqNullSafe(best_site_code)
    )


def compare_models(
    features_df: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return split row counts and validation and test accuracy for each ``model_name``.

    All models are scored in one pass over the held-out rows.
    """
    holdout_df = features_df.filter(in_split(VALIDATION, TEST))
    stacked_predictions = stack_records(
        "model_name", {name: {PREDICTED: expr} for name, expr in predictions.items()}
    )
    actuals = {
        split: F.when(in_split(split), F.col(TARGET)) for split in (VALIDATION, TEST)
    }
    metrics = [
        metric
        for split in actuals
        for metric in accuracy_metrics(
            "mse", "rmse", "mae", "r2", actual=split, prefix=f"{split}_"
        )
    ]
    metrics_df = (
        holdout_df.select(stacked_predictions, *alias_columns(actuals))
        .groupBy("model_name")
        .agg(*metrics)
    )
    split_counts = {f"{split}_rows": F.count_if(in_split(split)) for split in SPLITS}
    counts_df = features_df.select(
        stack_records("model_name", dict.fromkeys(predictions, split_counts))
    )
    return counts_df.join(F.broadcast(metrics_df), "model_name", "left")
