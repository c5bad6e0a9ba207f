"""Small test cases with hand-calculated expected results."""

from datetime import date
from math import sqrt
from pathlib import Path

import pandas as pd
import pytest

from gaugeflow.catalog import JOBS
from tests.comparing import collect_sorted_rows


def july_date(day: int, year: int = 2024) -> date:
    return date(year, 7, day)


def test_series_gaps(spark, tables):
    daily_rows = [
        (day, "01", july_date(day), 1, -999 if day == 4 else 1)
        for day in (1, 2, 4, 6, 8, 12)
    ]
    actual_df = JOBS["series_gaps"](spark, tables(water_daily=daily_rows))
    assert collect_sorted_rows(actual_df) == [
        ("01", 5, july_date(1), july_date(12), 3, 7, 3, july_date(3))
    ]


def test_site_profile_fit(spark, tables):
    daily_rows = [
        (1, "01", date(2020, 1, 1), 1, 1, -999),
        (2, "01", date(2021, 1, 1), 1, 3, 501),
        (3, "01", july_date(1, 2020), 1, 8, 500),
        (4, "01", july_date(1, 2023), 1, 99, 400),
    ]
    data_dir = tables(
        water_daily=daily_rows, site_locations=[("01", "A creek", 44.0, -89.0, "WI")]
    )
    ((_, *profile),) = collect_sorted_rows(JOBS["site_profile_fit"](spark, data_dir))
    assert profile == pytest.approx([4, sqrt(13), 1, 8, 500, 44, -89, sqrt(18)])


def test_site_features(spark, tables):
    years_by_site = {
        "01": (2020, 2021, 2022, 2023),
        "02": (2020, 2023, 2024),
        "03": (2024,),
        "04": (2020,),
    }
    site_dates = [
        (site, july_date(1, year))
        for site in years_by_site
        for year in years_by_site[site]
    ]
    coords_by_site = {"01": (30.0, -90.0), "02": (42.0, -74.0), "03": (60.0, -60.0)}
    data_dir = tables(
        water_daily=[
            (row_id, *site_date, 1, 2) for row_id, site_date in enumerate(site_dates)
        ],
        site_locations=[
            (site, "A creek", *coords, "WI") for site, coords in coords_by_site.items()
        ],
    )
    actual = JOBS["site_features"](spark, data_dir).collect()
    # The first two sites are 20 degrees apart and are weighted 3:1 in the training centroid.
    assert {
        (row.site_code, row.split): row.distance_from_centroid for row in actual
    } == {
        ("01", "train"): 5,
        ("02", "train"): 15,
        ("04", "train"): None,
        ("01", "validation"): 10,
        ("02", "validation"): 10,
        ("02", "test"): 0,
        ("03", "test"): None,
    }
    sines = {row.site_code: (row.latitude_sine, row.longitude_sine) for row in actual}
    assert sines["01"] == pytest.approx((0.5, -1)) and sines["03"] == (None, None)


ESTIMATE_ROWS = [
    *(
        ("01", july_date(day), actual, actual + 1)
        for day, actual in ((1, 2), (2, 4), (5, 6))
    ),
    *(
        ("02", july_date(day), actual, actual + 3)
        for day, actual in ((1, 10), (2, 20), (5, 30))
    ),
    ("03", july_date(1), 900, None),
]


def test_daily_mean_metrics(spark, tables):
    actual = collect_sorted_rows(
        JOBS["daily_mean_metrics"](spark, tables(flow_estimates=ESTIMATE_ROWS))
    )
    daily_means = ((1, 6), (2, 12), (5, 18))
    r2 = pytest.approx(1 - 4 / 24)
    assert actual == [
        (july_date(day), 2, mean, mean + 2, 2, r2) for day, mean in daily_means
    ]


def test_best_site(spark, tables):
    exact_but_constant = [("00", july_date(day), 5, 5) for day in (1, 2, 5)]
    exact_but_short = [("04", july_date(day), day, day) for day in (1, 2, 6)]
    data_dir = tables(
        flow_estimates=ESTIMATE_ROWS + exact_but_constant + exact_but_short
    )
    actual = collect_sorted_rows(
        JOBS["best_site"](spark, data_dir), "site_code", "error", "site_r2", "site_mae"
    )
    assert actual == [("02", 3, pytest.approx(1 - 27 / 200), 3)] * 3


def test_prediction_report_writes_data_for_all_five_charts(spark, tables, output_dir):
    JOBS["prediction_report"](
        spark, tables(flow_estimates=ESTIMATE_ROWS), output_dir=output_dir
    )

    def read_chart_data(name):
        return pd.concat(map(pd.read_csv, Path(output_dir).glob(f"{name}/*/*.csv")))

    assert sorted(read_chart_data("prediction_errors").error.fillna(0)) == [
        0,
        1,
        1,
        1,
        3,
        3,
        3,
    ]
    assert read_chart_data("residual_histogram").sort_values(
        "bin_no"
    ).samples.tolist() == [3, *[0] * 98, 3]
    assert sorted(read_chart_data("top_sites_series").site_rank) == [1, 1, 1, 2, 2, 2]
    assert read_chart_data("error_by_magnitude").sort_values(
        "bin_no"
    ).samples.tolist() == [6, 0, 0, 0, 0]
    assert sorted(read_chart_data("daily_mean_metrics").mean_actual) == [6, 12, 18]
