"""Tests that approximate jobs match exact results within their stated error bounds."""

import numpy as np
import pytest

from gaugeflow.plans import evaluation, feeds, profiling
from tests.comparing import run_reference_query, collect_sorted_rows, run_sql


@pytest.fixture(params=["larger_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(
    values: np.ndarray, estimates: dict[float, float], rank_tolerance: float
):
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).sum() <= (probability + rank_tolerance) * len(values)
        assert (values <= estimate).sum() >= (probability - rank_tolerance) * len(
            values
        )


def test_reading_quartiles(spark, data_dir):
    readings_pdf = run_reference_query("drop_no_data", data_dir).to_pandas()
    groups = dict(
        iter(readings_pdf.groupby(["site_code", "parameter_code"])["reading"])
    )
    actual = feeds.approx_reading_quartiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for site, parameter_code, count, min_value, max_value, *quartiles in actual:
        values = groups[site, parameter_code].to_numpy()
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_quantiles(values, dict(zip((0.25, 0.5, 0.75), quartiles)), 0.01)


def test_error_quantiles(spark, data_dir):
    results_pdf = run_reference_query("scored_results", data_dir).to_pandas()
    groups = dict(iter(results_pdf.groupby("magnitude_bin")["abs_error"]))
    actual = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for label, count, max_error, *quantiles in actual:
        values = groups[label].to_numpy()
        assert (count, max_error) == (len(values), values.max())
        assert_quantiles(values, dict(zip((0.5, 0.9, 0.99), quantiles)), 0.005)


def test_state_coverage(spark, data_dir):
    exact_query = """
        SELECT state_code, year, count(*), count(DISTINCT site_code),
               count(DISTINCT (site_code, obs_date))
        FROM (SELECT *, year(obs_date) AS year FROM water_daily)
        JOIN site_locations USING (site_code)
        GROUP BY state_code, ROLLUP (year) ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
    """
    expected = [
        tuple(row.values()) for row in run_sql(exact_query, data_dir).to_pylist()
    ]
    actual = collect_sorted_rows(profiling.approx_state_coverage(spark, data_dir))
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)
