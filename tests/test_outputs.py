"""Tests for output tables, reports and temporary storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gaugeflow.operators.scaling import Scaler, fit_scaler
from gaugeflow.plans.preparation import training_table
from gaugeflow.sources import workspace
from gaugeflow.sources.outputs import OutputFolder
from tests.comparing import collect_sorted_rows


@pytest.fixture
def output(spark, output_dir):
    return OutputFolder(spark, output_dir)


def make_single_row_df(spark, key, value):
    return spark.sql(f"SELECT {key} AS key, {value} AS value")


def test_failed_write_preserves_previous_table_version(spark, output):
    table = output.table("numbers")
    table.replace(spark.range(2))
    failing_df = spark.range(9).withColumn(
        "id", F.expr("if(id < 8, id, raise_error('stopped'))")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    assert collect_sorted_rows(output.table("numbers").read()) == [(0,), (1,)]
    table.replace(spark.range(1))
    assert collect_sorted_rows(output.table("numbers").read()) == [(0,)]


def test_read_ignores_files_without_success_marker(spark, output, output_dir):
    table = output.table("numbers")
    table.append(spark.range(1))
    writer = spark.range(5).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(f"{output_dir}/numbers/00000001-00000001-0a1b2c3d")
    assert table.read().count() == 1


def test_reader_keeps_snapshot_when_table_is_replaced(spark, output):
    snapshot_df = output.save("numbers", spark.range(2))
    output.save("numbers", spark.range(7))
    assert snapshot_df.count() == 2


def test_batch_append_is_idempotent_and_rejects_older_batches(spark, output):
    table = output.table("log")
    for batch_id in (0, 1, 1):
        written_df = table.append(make_single_row_df(spark, batch_id, 0), batch_id)
        assert collect_sorted_rows(written_df) == [(batch_id, 0)]
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="ahead of batch 0"):
        table.append(make_single_row_df(spark, 0, 0), 0)


def test_csv_round_trip_is_lossless(spark, output):
    # These edge-case strings are synthetic.
    texts = [
        "00420017",
        " padded ",
        "",
        None,
        'a "quote", a \\',
        "two\nlines",
        "Rivière",
        "#1",
    ]
    values = [0.1 + 0.2, None, -0.0, 1e-300, 1.25e17, 3.0, -999.0, 5e-324]
    df = spark.createDataFrame(zip(texts, values), "text string, value double")
    assert collect_sorted_rows(output.save_csv("awkward", df)) == collect_sorted_rows(
        df
    )


def test_reads_latest_report(output):
    assert output.last_report("load") is None
    for count in (1, 2):
        output.report("load", {"count": count})
    assert output.last_report("load")["count"] == 2


def test_staging_uses_shared_folder_and_cleans_up_on_exit(spark):
    with workspace.staged(spark.range(3).coalesce(1)) as staged_df:
        (file_uri,) = staged_df.inputFiles()
        assert staged_df.count() == 3
    path = Path(file_uri.removeprefix("file:"))
    assert path.is_relative_to(
        workspace.shared_folder(spark).uri().removeprefix("file:")
    )
    assert not path.exists()


def test_saved_scaler_can_be_loaded(spark, output):
    train_df = spark.sql(
        "FROM VALUES (1D, 7D, 10D), (3D, 7D, 30D) AS t(level, flat, discharge)"
    )
    output.save("scaler", fit_scaler(train_df, ["level", "flat"]))
    loaded_scaler = Scaler.from_table(output.table("scaler").read(), ["level", "flat"])
    assert loaded_scaler == Scaler(("level", "flat"), (2, 7), (1, 1), 20, 10)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
