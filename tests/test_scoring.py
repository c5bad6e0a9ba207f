"""Tests that compare saved-model scoring jobs with directly computed results."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from gaugeflow.plans import scoring
from gaugeflow.plans.preparation import training_table
from gaugeflow.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_missing_discharge_estimates_match_brute_force(spark, data_dir):
    columns = ("gage_height", "site_in_training")
    expected = brute_force.compute_expected_estimates(
        data_dir, "missing_discharge_inputs", "true", *columns
    )
    actual_df = scoring.estimate_missing_discharge(spark, data_dir)
    assert_same_rows(actual_df, expected.select(actual_df.columns))


def test_saved_features_are_scored_without_clip_or_floor(
    spark, tables, odd_dir, output_dir
):
    layer = {"weights": [[-1.0]], "bias": [0.0]}
    model_dir = tables(
        model_bundles=[("plain", ["gage_height"], [0.0], [0.5], 0.0, 1.0, [layer])]
    )
    holdout_df = training_table(spark, odd_dir, output_dir=output_dir).filter(
        "split != 'train'"
    )
    options = {
        "model_name": "plain",
        "features_dir": output_dir,
        "clip": None,
        "floor": False,
    }
    actual = collect_sorted_rows(
        scoring.batch_predict(spark, model_dir, **options), "predicted_discharge"
    )
    assert actual == collect_sorted_rows(
        holdout_df, -2 * holdout_df.gage_height
    ) and min(actual) < (-5,)


def test_spot_check_logs_when_month_has_no_rows(spark, odd_dir, caplog):
    assert scoring.saved_model_spot_check(
        spark, odd_dir, model_name="plain", month=9
    ).isEmpty()
    assert "no test rows in 2024-09" in caplog.text
