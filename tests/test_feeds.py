"""Tests for parsing service responses and the live feed into typed rows."""

from datetime import date

from gaugeflow.plans import feeds
from gaugeflow.sources.outputs import OutputFolder
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    NOON,
    make_response_body,
    make_listing,
    make_listing_series,
    make_response,
    make_series,
)

JULY_1 = "2024-07-01T23:45:00.000-05:00"


def test_site_discovery_keeps_first_occurrence_even_if_incomplete(spark, tables):
    data_dir = tables(
        state_listings=[
            make_listing(
                3,
                "MN",
                make_response_body(
                    make_listing_series("01", "Later", 1.0), make_listing_series("1")
                ),
            ),
            make_listing(
                2,
                "WI",
                make_response_body(
                    None,
                    make_listing_series("01", None, None),
                    make_listing_series("01", "Fuller"),
                ),
            ),
            make_listing(
                1, "IA", make_response_body(make_listing_series("01")), status=503
            ),
        ]
    )
    assert collect_sorted_rows(feeds.site_discovery(spark, data_dir)) == [
        ("01", None, None, -89.0, "WI", 2, 1),
        ("1", "A creek", 44.5, -89.0, "MN", 3, 1),
    ]


def test_response_body_must_be_single_valid_json_object(spark, tables):
    valid_body = make_response_body(make_series("00060", ("10", JULY_1)))
    # These malformed bodies are synthetic.
    malformed_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "]}",
        valid_body + " x",
        f"{valid_body},{valid_body}",
        "<html>",
    ]
    malformed_bodies += [
        valid_body.replace('"', "'"),
        valid_body.replace("true", "NaN"),
    ]
    bodies = [f" {valid_body}\n", "{}", *malformed_bodies]
    data_dir = tables(
        feed_responses=[
            make_response(n, "1", 2024, body) for n, body in enumerate(bodies)
        ]
    )
    outcomes = dict(
        collect_sorted_rows(
            feeds.response_outcomes(spark, data_dir), "response_id", "outcome"
        )
    )
    assert list(outcomes.values()) == [
        "ok",
        "empty",
        *["malformed"] * len(malformed_bodies),
    ]


def test_scan_preserves_positions_and_reports_dropped_records(
    spark, tables, output_dir
):
    entries = [("Ice", JULY_1), ("-999999.0", JULY_1), ("7", "unknown"), ("12", JULY_1)]
    two_block_series = make_series("00060", *entries)
    two_block_series["values"] += make_series("00060", ("99", JULY_1))["values"]
    data_dir = tables(
        feed_responses=[
            make_response(1, "01", 2024, make_response_body({}, two_block_series)),
            make_response(
                2, "01", 2024, make_response_body(two_block_series), status=500
            ),
            make_response(3, "01", 2024, "{"),
        ]
    )
    readings_df = feeds.instant_values_scan(spark, data_dir, output_dir=output_dir)
    assert collect_sorted_rows(readings_df) == [
        (1, 1, 3, "01", date(2024, 7, 1), JULY_1, "00060", "A parameter", 12)
    ]
    loss_report = OutputFolder(spark, output_dir).last_report("instant_values_losses")
    del loss_report["written_at"]
    assert loss_report == {
        "unusable_responses": 2,
        "valid_entries": 1,
        "no_data_entries": 1,
        "unparsable_entries": 2,
    }


def make_reading(reading_id, value, timestamp=JULY_1, code="00060"):
    return reading_id, "01", timestamp, code, None, value, NOON


def test_unparsable_live_readings_are_quarantined_once_with_reason(
    spark, tables, output_dir
):
    rows = [
        make_reading(1, "-999"),
        make_reading(2, "-999999"),
        make_reading(3, "1,250"),
        make_reading(4, "5", None),
    ]
    valid_df = feeds.drop_no_data(
        spark, tables(gauge_readings=rows * 2), output_dir=output_dir
    )
    assert collect_sorted_rows(valid_df, "reading_id", "reading") == [(1, -999)]
    quarantined_df = OutputFolder(spark, output_dir).table("unparsable_readings").read()
    expected_reasons = [(3, "unparsable_value"), (4, "unparsable_day")]
    assert (
        collect_sorted_rows(quarantined_df, "reading_id", "reason") == expected_reasons
    )


def test_daily_value_is_last_valid_reading_in_feed_order(spark, tables):
    rows = [
        make_reading(1, "10"),
        make_reading(2, "12", "2024-07-01T00:00:00.000-05:00"),
        make_reading(3, "-999999"),
        make_reading(4, "8", "2024-07-02T00:00:00.000-05:00", code="80154"),
    ]
    daily_df = feeds.daily_standardize(spark, tables(gauge_readings=rows))
    assert collect_sorted_rows(daily_df) == [
        ("01", date(2024, 7, 1), 12, -999, -999, -999, -999)
    ]
