"""Streaming jobs that insert daily records into the daily store in their output directory.

Cleaning, feature and other streaming jobs read from that store. It supports one writer at a time,
so ingest streams that share an output directory must run sequentially.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.measures import DAY_KEY, MEASURE_NAMES
from gaugeflow.operators import offers, payloads
from gaugeflow.operators.cleaning import dedupe_keep_first
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.stores import DailyStore
from gaugeflow.sources.tables import repartition_for_parsing
from gaugeflow.sources.workspace import staged
from gaugeflow.streaming.runner import MicroBatchConfig, StreamingJob

_Transform = Callable[[DataFrame], DataFrame]


def _insert_new_days(
    job: StreamingJob,
    documents: DataFrame,
    data_dir: str,
    *,
    id_column: str,
    parse: _Transform,
    first_days: _Transform,
    rejects: _Transform,
) -> DataFrame:
    """Parse documents, insert new daily records, and write invalid documents to a rejects table.

    For each site and date, the lowest document id takes precedence, regardless of arrival order.
    """
    daily_store = DailyStore(job.output, data_dir)
    rejects_table = job.output.table(f"{job.name}_rejects")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(parse(repartition_for_parsing(batch_df))) as parsed_df, staged(
            first_days(parsed_df)
        ) as daily_df:
            rejects_table.append(rejects(parsed_df), batch_id)
            daily_store.insert_streamed(
                daily_df.withColumnRenamed(id_column, "source_id"), job.name
            )

    job.run(documents, process_batch)
    inserted_df = dedupe_keep_first(
        daily_store.read().filter(F.col("stream") == job.name)
    )
    return inserted_df.select(
        *DAY_KEY, *MEASURE_NAMES, F.col("source_id").alias(id_column)
    )


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Ingest instantaneous feed responses as they are saved, inserting new daily records.

    Invalid responses are written to ``response_rejects`` with the rejection reason.
    """
    job = StreamingJob("response", OutputFolder(spark, output_dir), pacing)
    return _insert_new_days(
        job,
        payloads.filter_by_feed(
            job.read(data_dir, "feed_responses"), payloads.INSTANT_FEED
        ),
        data_dir,
        id_column="response_id",
        parse=payloads.offered_days,
        first_days=payloads.first_offered_days,
        rejects=payloads.unusable_responses,
    )


def stream_insert_new_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Ingest ``daily_offers`` records as they arrive, inserting each new site-day exactly once.

    Invalid records are written to ``offer_rejects`` with the rejection reason.
    """
    job = StreamingJob("offer", OutputFolder(spark, output_dir), pacing)
    return _insert_new_days(
        job,
        job.read(data_dir, "daily_offers"),
        data_dir,
        id_column="offer_id",
        parse=offers.triage_offers,
        first_days=offers.first_sound_offers,
        rejects=offers.rejected_offers,
    )
