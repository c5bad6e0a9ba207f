"""Tests for cleaning rules and data quality reports against hand-computed results."""

from datetime import date, timedelta

from gaugeflow.operators import cleaning
from gaugeflow.plans import profiling
from gaugeflow.sources.tables import read_daily
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_daily_rows(site, *measures, first_id=0):
    """Build one row per tuple of measures, on consecutive days."""
    start = date(2024, 1, 1)
    return [
        (first_id + n, site, start + timedelta(n), *row)
        for n, row in enumerate(measures)
    ]


def test_keeps_boundary_values_and_nulls_out_of_range_values(spark, tables):
    rows = make_daily_rows(
        "01", (0, 0, -5, -50, 0), (2e6, 1, -999, 50, 50), (-1, -0.1, 1, 50.1, -0.1)
    )
    cleaned_df = cleaning.clean_daily_records(
        read_daily(spark, tables(water_daily=rows))
    )
    assert [row[3:] for row in collect_sorted_rows(cleaned_df)] == [
        (0, 0, -5, -50, 0),
        (2e6, 1, None, 50, 50),
        (None, None, 1, None, None),
    ]


def test_deduplication_does_not_merge_values_or_ignore_leading_zeros(spark, tables):
    rows = (
        make_daily_rows("01", (-999, 2))
        + make_daily_rows("01", (7, 3), first_id=1)
        + make_daily_rows("1", (8, 4), first_id=2)
    )
    daily_df = read_daily(spark, tables(water_daily=rows))
    assert collect_sorted_rows(
        cleaning.clean_daily_records(daily_df), "id", "discharge"
    ) == [(0, None), (2, 8)]
    assert collect_sorted_rows(cleaning.get_model_rows(daily_df), "site_code") == [
        ("1",)
    ]


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = cleaning.clean_daily_records(read_daily(spark, odd_dir))
    assert_same_rows(cleaning.clean_daily_records(cleaned_df), cleaned_df)


def test_ranks_only_sites_above_minimum_row_count(spark, tables):
    rows = make_daily_rows("01", *[(-999,)] * 100) + make_daily_rows(
        "02", *[(None,)] * 100, (1,), first_id=100
    )
    ranked_df = profiling.missing_by_site(spark, tables(water_daily=rows))
    assert collect_sorted_rows(ranked_df, "site_code", "missing_discharge_pct") == [
        ("02", 99.01)
    ]
