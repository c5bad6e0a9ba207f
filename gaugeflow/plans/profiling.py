"""Jobs that profile the coverage and data quality of the stored daily records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.measures import MEASURE_NAMES
from gaugeflow.operators import coverage, quality
from gaugeflow.operators.cleaning import clean_daily_records, get_model_rows
from gaugeflow.sources.tables import read_daily, read_sites


def dataset_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw data: size, date range, records per state and completeness per measure."""
    return coverage.build_overview(
        read_daily(spark, data_dir), read_sites(spark, data_dir)
    )


def approx_state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sites and site-days per state and year, without shuffling daily records."""
    return coverage.sketch_distinct_counts_by_state(
        read_daily(spark, data_dir), read_sites(spark, data_dir)
    )


def data_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values and duplicate records before cleaning, and report extreme values."""
    return quality.check_raw(read_daily(spark, data_dir))


def missing_by_site(
    spark: SparkSession, data_dir: str, *, min_records: int = 100, limit: int = 20
) -> DataFrame:
    """Rank the sites with more than ``min_records`` rows by their rate of missing discharge."""
    return quality.most_missing_sites(read_daily(spark, data_dir), min_records, limit)


def zscore_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = MEASURE_NAMES,
    threshold: float = 3.0,
    limit: int = 25,
) -> DataFrame:
    """List the top raw z-score outliers per measure. None are removed, as many are real floods."""
    return quality.outliers(read_daily(spark, data_dir), measures, threshold, limit)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate site-day keys and the row that deduplication will keep for each."""
    return quality.repeated_days(read_daily(spark, data_dir))


def clean_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by cleaned record count, and count the records usable for modelling."""
    return coverage.rank_states(
        clean_daily_records(read_daily(spark, data_dir)), read_sites(spark, data_dir)
    )


def availability_by_state_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each measure's availability by state and year after cleaning."""
    return coverage.compute_availability(
        clean_daily_records(read_daily(spark, data_dir)), read_sites(spark, data_dir)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure date gaps in each site's model rows, which lengthen row-based lags and windows."""
    return coverage.find_calendar_gaps(get_model_rows(read_daily(spark, data_dir)))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the proportion of model rows whose site has a known location."""
    df = get_model_rows(read_daily(spark, data_dir))
    return coverage.compute_location_coverage(df, read_sites(spark, data_dir))
