"""Tests for jobs on empty and degenerate tables."""

from datetime import date

import pytest

from gaugeflow.catalog import JOBS
from tests.comparing import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def data_dir(empty_dir):
    return empty_dir


@pytest.mark.parametrize(
    "residuals", [[2.0, 2.0], [n / 10 for n in range(101)], [0.3, 0.1 + 0.2, 0.3]]
)
def test_histogram_handles_equal_residuals_and_bin_edges(spark, tables, residuals):
    rows = [
        (str(n), date(2024, 1, 1), residual, 0) for n, residual in enumerate(residuals)
    ]
    data_dir = tables(flow_estimates=rows)
    histogram_df = JOBS["residual_histogram"](spark, data_dir)
    assert_same_rows(histogram_df, run_reference_query("residual_histogram", data_dir))
    assert histogram_df.groupBy().sum("samples").first()[0] == len(rows)
