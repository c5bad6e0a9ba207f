"""Tests for column expressions against hand-computed results."""

from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugeflow.functions import accuracy, dates, numbers, text


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid_cases = {
        "12": 12,
        " 12.5 ": 12.5,
        "+3.40": 3.4,
        "1.2E1": 12,
        "-.5": -0.5,
        "5.": 5,
    }
    invalid_inputs = [
        "",
        " ",
        "Ice",
        "NaN",
        "Infinity",
        "1,250",
        "1e999",
        "0x1p3",
        "7d",
        "7\n",
        "١٢",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    actual = evaluate(spark, *[text.parse_decimal(F.lit(value)) for value in expected])
    assert actual == list(expected.values())


def test_parse_date_prefix_ignores_utc_offset(spark):
    valid_cases = {
        "2024-07-01T23:45:00.000-05:00": date(2024, 7, 1),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid_inputs = [
        "2023-02-29T01:00",
        "2024-7-4T08:15",
        "07/04/2025",
        " 2024-07-01",
        "0000-01-01",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    actual = evaluate(
        spark, *[text.parse_date_prefix(F.lit(value)) for value in expected]
    )
    assert actual == list(expected.values())


def test_calendar_parts_use_iso_weeks_that_start_on_monday(spark):
    parts = dates.calendar_parts(F.lit(date(2024, 12, 30)))
    assert evaluate(spark, *parts.values()) == [2024, 12, 365, 0, 1, 0]


def test_seasons_are_meteorological(spark):
    seasons = [dates.season(F.lit(date(2024, month, 1))) for month in range(1, 13)]
    assert evaluate(spark, *seasons) == [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0]


def test_builds_date_from_year_and_day_of_year(spark):
    date_cols = [dates.date_from_parts(F.lit(year), F.lit(60)) for year in (2023, 2024)]
    assert evaluate(spark, *date_cols) == [date(2023, 3, 1), date(2024, 2, 29)]


def test_utc_day_ignores_session_time_zone(spark):
    timestamps = ["2024-07-01 23:59:59Z", "1969-12-31 23:59:59.5Z"]
    date_cols = [
        dates.utc_day(F.lit(timestamp).cast("timestamp")) for timestamp in timestamps
    ]
    assert evaluate(spark, *date_cols) == [date(2024, 7, 1), date(1969, 12, 31)]


def test_percentages_round_half_up(spark):
    expected = {
        (201, 20_000): 1.01,
        (1, 3): 33.33,
        (2, 3): 66.67,
        (0, 5): 0.0,
        (0, 0): None,
    }
    percent_cols = [
        numbers.rounded_percent(F.lit(count), F.lit(total)) for count, total in expected
    ]
    assert evaluate(spark, *percent_cols) == list(expected.values())


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(st.floats(0, 1e4), min_size=1, max_size=9),
    st.sampled_from([0.0, 0.25, 0.75, 1.0]),
)
def test_quantiles_are_interpolated_linearly(spark, values, probability):
    (actual,) = evaluate(
        spark, numbers.interpolated_quantile(F.lit(sorted(values)), probability)
    )
    assert actual == pytest.approx(np.quantile(values, probability))


def test_magnitude_bins_include_upper_bound(spark):
    expected = {0: None, 100: "0-100", 100.5: "100-500", 5000: "1K-5K", 5001: ">5K"}
    actual = evaluate(
        spark, *[accuracy.magnitude_bin(F.lit(discharge)) for discharge in expected]
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    "pairs, r2",
    [
        ("(1, 1), (2, 2), (3, 4)", 0.5),
        ("(1, 3), (3, 1)", -3.0),
        ("(1, 2)", None),
        ("(0.1, 0.1), (0.1, 0.1), (0.1, 0.1)", 1.0),
        ("(0.1, 0.1), (0.1, 0.1), (0.1, 0.2)", 0.0),
        ("(1e9, 1e9), (1e9 + 1, 1e9 + 1), (1e9 + 2, 1e9 + 3)", 0.5),
    ],
)
def test_r2(spark, pairs, r2):
    df = spark.sql(f"SELECT double(col1) AS a, double(col2) AS p FROM VALUES {pairs}")
    computed_r2 = (
        df.agg(*accuracy.accuracy_metrics("r2", actual="a", predicted="p")).first().r2
    )
    assert computed_r2 == pytest.approx(r2)
