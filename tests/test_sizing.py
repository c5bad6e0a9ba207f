"""Tests that task size stays bounded as data grows, with minimal shuffles and copies of wide rows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeflow.catalog import JOBS
from gaugeflow.operators import cleaning, features, keys, splits
from gaugeflow.plans import features as feature_jobs
from gaugeflow.plans import preparation
from gaugeflow.sources import sizing
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.schemas import TABLE_SCHEMAS
from gaugeflow.sources.tables import read_daily
from gaugeflow.sources.workspace import ScratchFolder, materialize, create_literal_df
from gaugeflow.streaming.runner import MicroBatchConfig, StreamingJob
from tests.comparing import assert_same_rows

ROWS = 60_000


@pytest.fixture(scope="module")
def days_dir(spark, tmp_path_factory):
    """Write synthetic daily records to 30 files: 200 days for each of 300 sites."""
    data_dir = tmp_path_factory.mktemp("days")
    spark.range(0, ROWS, 1, 30).selectExpr(
        "id",
        "string(id DIV 200) AS site_code",
        "date_add(DATE '2020-01-01', int(id % 200)) AS obs_date",
        "rand(1) AS discharge",
        "rand(2) AS gage_height",
    ).write.parquet(f"{data_dir}/water_daily.parquet")
    return str(data_dir)


@pytest.fixture
def one_core(spark):
    """Return a session with parallelism set to 1, so only size limits can add partitions."""
    session = spark.newSession()
    for conf_key in (
        "spark.sql.leafNodeDefaultParallelism",
        "spark.sql.shuffle.partitions",
    ):
        session.conf.set(conf_key, 1)
    return session


@pytest.fixture
def as_if_large(one_core, monkeypatch):
    """Return the single-core session with size limits low enough to force many partitions."""
    monkeypatch.setattr(sizing, "PARTITION_BYTES", 64 << 10)
    monkeypatch.setattr(sizing, "MERGED_BYTES", 16 << 10)
    one_core.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    one_core.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return one_core


@pytest.fixture
def scratch_columns(monkeypatch):
    """Record the columns of each scratch table written during a test."""
    original_write = ScratchFolder.write
    written_columns = []

    def spy_write(folder, df, *partition_by, **options):
        written_columns.append(df.columns)
        return original_write(folder, df, *partition_by, **options)

    monkeypatch.setattr(ScratchFolder, "write", spy_write)
    return written_columns


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_scan_partition_size_is_bounded(one_core, days_dir, monkeypatch):
    monkeypatch.setattr(sizing, "SCAN_BYTES", 128 << 10)
    one_core.conf.set("spark.sql.files.openCostInBytes", 0)
    original_conf = one_core.conf.getAll
    daily_df = read_daily(one_core, days_dir)
    for df in (daily_df, materialize(daily_df.coalesce(1))):
        assert df.count() == ROWS and max_partition_rows(df) < ROWS / 5
    assert daily_df.sparkSession is one_core and one_core.conf.getAll == original_conf


def test_feature_partition_size_is_bounded(one_core, days_dir, monkeypatch):
    monkeypatch.setattr(sizing, "SERIES_BYTES", 64 << 10)
    monkeypatch.setattr(type(one_core.sparkContext), "defaultParallelism", 1)
    sites_df = create_literal_df(one_core, [], TABLE_SCHEMAS["site_locations"])
    features_df = features.create_unsplit_features(
        read_daily(one_core, days_dir), sites_df
    )
    assert max_partition_rows(features_df) < ROWS / 5


def test_incremental_refresh_materializes_only_returned_features(
    spark, odd_dir, scratch_columns
):
    feature_jobs.incremental_feature_refresh(spark, odd_dir)
    assert sum("gage_height_lag_1" in columns for columns in scratch_columns) == 1


def test_large_micro_batch_partition_size_is_bounded(one_core, days_dir, monkeypatch):
    monkeypatch.setattr(sizing, "SCAN_BYTES", 128 << 10)
    one_core.conf.set("spark.sql.files.openCostInBytes", 0)
    job = StreamingJob("days", OutputFolder(one_core), MicroBatchConfig())
    max_partition_sizes = []
    stream_df = job.read(days_dir, "water_daily")
    job.run(
        stream_df,
        lambda batch_df, _: max_partition_sizes.append(max_partition_rows(batch_df)),
    )
    assert len(max_partition_sizes) == 1 and max_partition_sizes[0] < ROWS / 5
    assert one_core.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_scaling_does_not_materialize_features(spark, odd_dir, scratch_columns):
    preparation.scaled_feature_matrix(spark, odd_dir)
    assert not any("gage_height_lag_1" in columns for columns in scratch_columns)


def test_scaled_matrix_stats_does_not_materialize_features(
    spark, odd_dir, scratch_columns
):
    preparation.scaled_matrix_stats(spark, odd_dir)
    assert not any("gage_height_lag_1" in columns for columns in scratch_columns)


@pytest.mark.parametrize(
    "name",
    [
        "rolling_stats",
        "site_mean_encoding",
        "lag_features",
        "trend_features",
        "calendar_features",
        "series_gaps",
    ],
)
def test_shuffle_partition_size_is_bounded(spark, days_dir, request, name):
    expected = JOBS[name](spark, days_dir).toArrow()
    actual_df = JOBS[name](request.getfixturevalue("as_if_large"), days_dir)
    partition_ids = actual_df.withColumn("task", F.spark_partition_id()).toArrow()[
        "task"
    ]
    assert (
        max(partition_ids.value_counts().field("counts").to_pylist())
        < len(expected) / 5
    )
    assert_same_rows(actual_df, expected)


def test_sized_shuffle_partially_aggregates_and_preserves_session_conf(
    as_if_large, days_dir
):
    original_conf = as_if_large.conf.getAll
    deduped_df = cleaning.dedupe_keep_first(read_daily(as_if_large, days_dir))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Aggregate|Exchange", plan) == [
        "Aggregate",
        "Exchange",
        "Aggregate",
    ]
    assert (
        max_partition_rows(deduped_df) < ROWS / 5
        and as_if_large.conf.getAll == original_conf
    )


@pytest.mark.parametrize("name", ["split_summary", "balanced_split"])
def test_split_sampling_partition_size_is_bounded(
    as_if_large, days_dir, monkeypatch, name
):
    captured_dfs = []
    monkeypatch.setattr(
        splits, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    JOBS[name](as_if_large, days_dir)
    assert (
        captured_dfs[0].count() == ROWS
        and max_partition_rows(captured_dfs[0]) < ROWS / 5
    )


@pytest.mark.parametrize(
    "name, table",
    [
        ("engineered_feature_export", preparation.UNSPLIT_FEATURES_TABLE),
    ],
)
def test_features_use_zstd_without_dictionary_encoding(
    spark, odd_dir, output_dir, name, table
):
    JOBS[name](spark, odd_dir, output_dir=output_dir)
    file_metadata = [
        pq.read_metadata(path) for path in Path(output_dir, table).rglob("*.parquet")
    ]
    row_groups = [
        row_group
        for metadata in file_metadata
        for row_group in metadata.to_dict()["row_groups"]
    ]
    column_chunks = [
        chunk for row_group in row_groups for chunk in row_group["columns"]
    ]
    chunk_formats = {
        (chunk["compression"], chunk["has_dictionary_page"]) for chunk in column_chunks
    }
    assert chunk_formats == {("ZSTD", False)}


def count_shuffled_rows(spark, job_group: str) -> int:
    """Return the total number of shuffle records written by a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("columns", [features.TABLE_COLUMNS, features.INPUT_COLUMNS])
def test_unclustered_rows_are_shuffled_once_for_features_and_profile(
    spark, days_dir, columns
):
    unclustered_df = materialize(
        read_daily(spark, days_dir).repartition(30, "obs_date")
    )
    sites_df = create_literal_df(spark, [], TABLE_SCHEMAS["site_locations"])
    job_group = f"scattered-{len(columns)}"
    features_df = features.create_features(
        splits.assign_chronological_splits(unclustered_df), sites_df
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert (
            len(
                features.as_feature_table(features_df, sites_df)
                .select(*columns)
                .toArrow()
            )
            == ROWS
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert ROWS <= count_shuffled_rows(spark, job_group) < 1.1 * ROWS


def test_unused_column_does_not_change_optimized_feature_plan(spark, days_dir):
    labelled_df = splits.assign_chronological_splits(read_daily(spark, days_dir))
    sites_df = create_literal_df(spark, [], TABLE_SCHEMAS["site_locations"])
    baseline_df, modified_df = (
        features.build_complete_features(df, sites_df, ["discharge"]).select(
            *features.INPUT_COLUMNS
        )
        for df in (
            labelled_df,
            labelled_df.withColumn("discharge", F.expr("discharge + 1")),
        )
    )
    plans = [
        df._jdf.queryExecution().optimizedPlan() for df in (baseline_df, modified_df)
    ]
    assert plans[0].sameResult(plans[1])
