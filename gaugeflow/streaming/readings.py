"""Streaming jobs over the live feed of sub-daily readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.measures import DAY_KEY, GAGE_HEIGHT_CODE
from gaugeflow.operators import climatology, deliveries, readings
from gaugeflow.operators.keys import filter_new_rows, in_range_of
from gaugeflow.plans.features import climatology_fit
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.schemas import build_daily_schema
from gaugeflow.sources.stores import UpsertTable
from gaugeflow.sources.workspace import staged
from gaugeflow.streaming.runner import MicroBatchConfig, StreamingJob


def stream_daily_standardize(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain one up-to-date record per site and local day, including late and revised readings.

    Each measure is stored with its source reading ID; merges keep the value with the highest ID.
    """
    job = StreamingJob("live_days", OutputFolder(spark, output_dir), pacing)
    pivoted_df = readings.pivot_live_readings(job.read(data_dir, "gauge_readings"))
    daily_table = job.output.table(
        job.name, pivoted_df.schema, merge=readings.last_of_each_measure
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_table.append(readings.last_of_each_measure(batch_df), batch_id)

    job.run(pivoted_df, process_batch)
    return readings.as_daily_records(daily_table.read())


def stream_reading_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Count valid, no-data, unparseable and late readings per arrival date and parameter.

    A ledger table tracks received readings. Only the date range of each batch is recounted.
    """
    job = StreamingJob("reading_quality", OutputFolder(spark, output_dir), pacing)
    entries_df = deliveries.to_ledger_entries(job.read(data_dir, "gauge_readings"))
    ledger_table = job.output.table(
        "reading_ledger", entries_df.schema, merge=deliveries.merge_entries
    )
    counts_table = UpsertTable(
        job.output, job.name, deliveries.COUNTS_SCHEMA, deliveries.GROUP_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended_df = ledger_table.append(deliveries.merge_entries(batch_df), batch_id)
        affected_df = ledger_table.read().filter(
            in_range_of(appended_df, "received_date")
        )
        counts_table.upsert(deliveries.count_readings(affected_df))

    job.run(entries_df, process_batch)
    return counts_table.read()


def stream_climate_anomaly(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: MicroBatchConfig = MicroBatchConfig(),
    threshold: float = 3.0,
) -> DataFrame:
    """Emit one alert per live gage height reading that is anomalous for its site and day.

    The climatology is fitted on the first run and reused across restarts.
    """
    job = StreamingJob("stage_alerts", OutputFolder(spark, output_dir), pacing)
    climatology_df = job.output.save_once(
        "alert_climatology", lambda: climatology_fit(spark, data_dir)
    )
    readings_df = job.read(data_dir, "gauge_readings")
    heights_df = (
        readings.filter_valid_readings(
            readings_df.filter(F.col("parameter_code") == GAGE_HEIGHT_CODE)
        )
        .select("reading_id", *DAY_KEY, F.col("reading").alias("gage_height"))
        .filter("gage_height >= 0")
    )
    schema = f"reading_id bigint, {build_daily_schema('gage_height', *climatology.ANOMALY_COLUMNS)}"
    alerts_table = job.output.table(job.name, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = climatology.attach_climatology(batch_df, climatology_df, "inner")
        anomalies_df = scored_df.filter(F.abs("gage_height_z_score") > threshold)
        with staged(
            anomalies_df.select(
                *batch_df.columns, *climatology.ANOMALY_COLUMNS
            ).distinct()
        ) as alerts_df:
            alerts_table.append(
                filter_new_rows(alerts_df, alerts_table.read(), ["reading_id"]),
                batch_id,
            )

    job.run(heights_df, process_batch)
    return alerts_table.read()
