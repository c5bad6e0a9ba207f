"""Model evaluation jobs over the test predictions in the ``flow_estimates`` table."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.accuracy import ACTUAL, PREDICTED
from gaugeflow.measures import DAY_KEY
from gaugeflow.operators import evaluation
from gaugeflow.operators.splits import TEST_YEAR
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.schemas import TABLE_SCHEMAS
from gaugeflow.sources.tables import read_sites, read_table

HISTOGRAM_BINS = 100
TOP_SITE_COUNT = 6

ERRORS_SCHEMA = (
    f"{TABLE_SCHEMAS['flow_estimates']}, error double, abs_error double, pct_error double,"
    " residual double, magnitude_bin string"
)


def _read_scored_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_scored(read_table(spark, data_dir, "flow_estimates"))


def prediction_errors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write predictions with their errors and magnitude bin to CSV, and return the saved rows."""
    errors_df = evaluation.with_errors(read_table(spark, data_dir, "flow_estimates"))
    return OutputFolder(spark, output_dir).save_csv(
        "prediction_errors", errors_df, ERRORS_SCHEMA
    )


def prediction_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the data for each error chart to CSV, and return the summary statistics."""
    output = OutputFolder(spark, output_dir)
    scored_df = _read_scored_estimates(spark, data_dir)
    prediction_errors(spark, data_dir, output_dir=str(output.path))
    output.save_csv(
        "residual_histogram",
        evaluation.compute_residual_histogram(scored_df, HISTOGRAM_BINS),
    )
    output.save_csv(
        "top_sites_series", evaluation.get_top_site_results(scored_df, TOP_SITE_COUNT)
    )
    output.save_csv("error_by_magnitude", evaluation.evaluate_by_magnitude(scored_df))
    output.save_csv("daily_mean_metrics", evaluation.compute_daily_means(scored_df))
    return evaluation.summarize_results(scored_df)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, MAE, RMSE and R-squared, overall and per month."""
    return evaluation.evaluate_by_period(_read_scored_estimates(spark, data_dir))


def site_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site metrics. Large rivers dominate overall R-squared and can mask poor fits."""
    return evaluation.evaluate_by_site(_read_scored_estimates(spark, data_dir)).select(
        "site_code", "samples", "mae", "r2"
    )


def error_by_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per discharge magnitude bin."""
    return evaluation.evaluate_by_magnitude(_read_scored_estimates(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate error quantiles per discharge magnitude bin."""
    return evaluation.compute_error_quantiles(_read_scored_estimates(spark, data_dir))


def error_by_state_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model error and bias by state and season."""
    return evaluation.evaluate_by_state_and_season(
        _read_scored_estimates(spark, data_dir), read_sites(spark, data_dir)
    )


def daily_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean actual and predicted discharge across sites, and evaluate that series."""
    return evaluation.compute_daily_means(_read_scored_estimates(spark, data_dir))


def residual_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a histogram of the residuals with equal-width bins."""
    return evaluation.compute_residual_histogram(
        _read_scored_estimates(spark, data_dir), bins
    )


def diagnostic_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all points for the scatter, residual and time plots, with a colour index per site."""
    return evaluation.build_plot_points(_read_scored_estimates(spark, data_dir))


def top_sites_series(
    spark: SparkSession, data_dir: str, *, sites: int = TOP_SITE_COUNT
) -> DataFrame:
    """Return actual and predicted series, with metrics, for the sites with the most predictions."""
    return evaluation.get_top_site_results(
        _read_scored_estimates(spark, data_dir), sites
    )


def _read_month_slice(
    spark: SparkSession, data_dir: str, year: int, month: int, dates: int
) -> DataFrame:
    month_df = evaluation.filter_by_month(
        _read_scored_estimates(spark, data_dir), year, month
    )
    return evaluation.filter_earliest_dates(month_df, dates)


def first_dates_of_month(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = TEST_YEAR,
    month: int = 7,
    dates: int = 3,
) -> DataFrame:
    """Return the predictions for the first ``dates`` days of a month that have data."""
    slice_df = _read_month_slice(spark, data_dir, year, month, dates)
    return evaluation.with_row_and_site_counts(
        slice_df.select(*DAY_KEY, "date_no", ACTUAL, PREDICTED)
    )


def best_site(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = TEST_YEAR,
    month: int = 7,
    dates: int = 3,
) -> DataFrame:
    """Return the daily errors of the best-fitting site over the first few dates of a month."""
    return evaluation.compute_best_site_errors(
        _read_month_slice(spark, data_dir, year, month, dates), dates
    )
