"""Jobs that parse archived service responses and the live feed into typed rows."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import payloads, readings
from gaugeflow.operators.payloads import DAILY_FEED, INSTANT_FEED
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.tables import read_documents, read_table
from gaugeflow.sources.workspace import materialize


def site_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct monitoring sites from the archived state listings.

    Sites are duplicated within and across listings. The first occurrence determines a site's name,
    location and state, even if a later one is more complete.
    """
    return payloads.discover_sites(read_table(spark, data_dir, "state_listings"))


def _scan_feed(
    responses_df: DataFrame,
    feed: str,
    output: OutputFolder,
    name: str,
    *drop_columns: str,
) -> DataFrame:
    rejection_metrics = Observation()
    readings_df = payloads.scan_readings(
        payloads.filter_by_feed(responses_df, feed), rejection_metrics
    )
    saved_df = output.save(name, readings_df.drop("feed", *drop_columns))
    output.report(f"{name}_losses", rejection_metrics.get)
    return saved_df


def instant_values_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per valid instantaneous reading, keeping its full timestamp string.

    Invalid responses and unparsable entries never fail the job. They are counted in the same pass
    and reported alongside the table.
    """
    responses_df = read_documents(spark, data_dir, "feed_responses")
    return _scan_feed(
        responses_df, INSTANT_FEED, OutputFolder(spark, output_dir), "instant_values"
    )


def daily_values_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per valid daily reading, and report rejection counts."""
    responses_df = read_documents(spark, data_dir, "feed_responses")
    output = OutputFolder(spark, output_dir)
    return _scan_feed(responses_df, DAILY_FEED, output, "daily_values", "date_time")


def parameter_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parameters that each site reports when all parameters are requested."""
    return payloads.catalog_parameters(
        read_documents(spark, data_dir, "feed_responses")
    )


def combined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine instantaneous flow, stage and elevation readings with daily sediment readings.

    Both feeds are read in a single scan. ``date_time`` is null for daily readings.
    """
    readings_df = payloads.extract_flow_and_sediment_readings(
        read_documents(spark, data_dir, "feed_responses")
    )
    return readings_df.withColumn(
        "date_time", F.when(F.col("feed") == INSTANT_FEED, F.col("date_time"))
    )


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as failed, malformed, empty or valid, and count its entries."""
    return payloads.classify_responses(
        read_documents(spark, data_dir, "feed_responses")
    )


def drop_no_data(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse the live feed and return its valid, deduplicated readings.

    No-data sentinels are dropped. Readings with an unparsable value or date are quarantined in the
    ``unparsable_readings`` table, along with the reason.
    """
    parsed_df = materialize(
        readings.triage_readings(read_table(spark, data_dir, "gauge_readings"))
    )
    OutputFolder(spark, output_dir).save(
        "unparsable_readings", readings.unparsable_readings(parsed_df)
    )
    return parsed_df.filter(readings.has_status(readings.VALID)).select(
        *readings.LIVE_COLUMNS
    )


def daily_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live feed into one record of five measures per site and local date.

    Each measure takes the day's last valid reading in feed order, so revisions override earlier
    values. A measure with no reading is set to -999.
    """
    return readings.aggregate_daily_records(
        read_table(spark, data_dir, "gauge_readings")
    )


def approx_reading_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the live readings per site and parameter."""
    return readings.compute_reading_quartiles(
        read_table(spark, data_dir, "gauge_readings")
    )
