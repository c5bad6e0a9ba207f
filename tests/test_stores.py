"""Tests that stores prune partitions by year and return the same rows to batch and streaming jobs."""

import re
from datetime import date
from pathlib import Path

import pytest

from gaugeflow.catalog import JOBS
from gaugeflow.session import run_concurrently
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.schemas import DAILY_RECORD_SCHEMA, TABLE_SCHEMAS
from gaugeflow.sources.tables import read_table
from gaugeflow.sources.workspace import materialize, scratch_scope, create_literal_df
from tests.comparing import assert_same_rows, run_reference_query

YEARLY_ROWS = [(year, "01", date(year, 6, 1), 5.0, 2.0) for year in range(2016, 2026)]


def load(spark, *obs_dates):
    records = [
        {"site_code": "01", "obs_date": obs_date, "source_id": 1}
        for obs_date in obs_dates
    ]
    return create_literal_df(spark, records, f"{DAILY_RECORD_SCHEMA}, source_id bigint")


def test_stream_reads_current_version_of_saved_table(spark, odd_dir, output_dir):
    output = OutputFolder(spark, output_dir)
    estimates_df = read_table(spark, odd_dir, "flow_estimates")
    for _ in range(2):
        output.save("flow_estimates", estimates_df)
    actual_df = JOBS["stream_site_metrics"](spark, output_dir, output_dir=output_dir)
    assert_same_rows(actual_df, run_reference_query("stream_site_metrics", odd_dir))
    output.save("flow_estimates", estimates_df)
    with pytest.raises(ValueError, match="was replaced"):
        JOBS["stream_site_metrics"](spark, output_dir, output_dir=output_dir)


def test_scratch_scope_deletes_its_tables_on_exit(spark):
    with scratch_scope():
        (file_uri,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert not Path(file_uri.removeprefix("file:")).exists()


def test_run_concurrently_preserves_result_order_and_propagates_scope_and_errors(spark):
    with scratch_scope():
        df, int_result = run_concurrently(
            spark, lambda: materialize(spark.range(1).coalesce(1)), int
        )
        (file_uri,) = df.inputFiles()
    assert int_result == 0 and not Path(file_uri.removeprefix("file:")).exists()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, int, lambda: 1 / 0)
