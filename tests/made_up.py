"""Test data generators. All rows, including the malformed text, are synthetic."""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gaugeflow.measures import MEASURE_NAMES
from gaugeflow.operators.features import INPUT_COLUMNS

_TEXT = pa.string()
_NUMBER = pa.float64()
_ID = pa.int64()
_DAY = pa.date32()
_INSTANT = pa.timestamp("us", "UTC")
_NUMBERS = pa.list_(pa.float64())
_DATE_RANGE_FIELDS = {"start_date": _DAY, "end_date": _DAY}
_RESPONSE_FIELDS = {"fetched_at": _INSTANT, "http_status": pa.int32(), "body": _TEXT}
_BATCH_NORM_FIELDS = ("gamma", "beta", "moving_mean", "moving_variance")
_LAYER_FIELDS = {
    "weights": pa.list_(_NUMBERS),
    **dict.fromkeys(("bias", *_BATCH_NORM_FIELDS), _NUMBERS),
}

SCHEMAS = {
    "state_listings": {
        "listing_id": _ID,
        "state_code": _TEXT,
        **_DATE_RANGE_FIELDS,
        **_RESPONSE_FIELDS,
    },
    "feed_responses": {
        "response_id": _ID,
        "feed": _TEXT,
        "site_code": _TEXT,
        **_DATE_RANGE_FIELDS,
        "parameter_codes": pa.list_(_TEXT),
        **_RESPONSE_FIELDS,
    },
    "gauge_readings": {
        "reading_id": _ID,
        **dict.fromkeys(
            ("site_code", "date_time", "parameter_code", "parameter_name"), _TEXT
        ),
        "value_text": _TEXT,
        "received_at": _INSTANT,
    },
    "daily_offers": {
        "offer_id": _ID,
        "batch_id": _ID,
        "offered_at": _INSTANT,
        "record_json": _TEXT,
    },
    "site_locations": {
        "site_code": _TEXT,
        "site_name": _TEXT,
        "latitude": _NUMBER,
        "longitude": _NUMBER,
        "state_code": _TEXT,
    },
    "water_daily": {
        "id": _ID,
        "site_code": _TEXT,
        "obs_date": _DAY,
        **dict.fromkeys(MEASURE_NAMES, _NUMBER),
    },
    "flow_estimates": {
        "site_code": _TEXT,
        "obs_date": _DAY,
        "actual_discharge": _NUMBER,
        "predicted_discharge": _NUMBER,
    },
    "fetch_orders": {
        "order_id": _ID,
        "kind": _TEXT,
        "subject": _TEXT,
        **_DATE_RANGE_FIELDS,
    },
    "service_replies": {
        "reply_id": _ID,
        "feed": _TEXT,
        "subject": _TEXT,
        **_DATE_RANGE_FIELDS,
        "parameter_list": _TEXT,
        "http_status": pa.int32(),
        "body": _TEXT,
    },
    "model_bundles": {
        "model_name": _TEXT,
        "feature_names": pa.list_(_TEXT),
        "feature_means": _NUMBERS,
        "feature_stds": _NUMBERS,
        "target_mean": _NUMBER,
        "target_std": _NUMBER,
        "layers": pa.list_(pa.struct(_LAYER_FIELDS)),
    },
}

NOON = datetime(2025, 7, 15, 12, tzinfo=UTC)


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every input table from tuples in column order. Missing trailing values are null."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_series(
    parameter_code: str | None, *entries: tuple, name: str | None = "A parameter"
) -> dict:
    """Build a time series from (value, timestamp) string pairs."""
    block = {
        "value": [
            {"value": value, "dateTime": timestamp} for value, timestamp in entries
        ]
    }
    variable = {
        "variableCode": [{"value": parameter_code}],
        "variableDescription": name,
    }
    return {"variable": variable, "values": [block]}


def make_listing_series(
    site_code: str | None, name: str | None = "A creek", latitude: float | None = 44.5
) -> dict:
    """Build a listing series containing the metadata for one site."""
    location = {"geogLocation": {"latitude": latitude, "longitude": -89}}
    return {
        "sourceInfo": {
            "siteCode": [{"value": site_code}],
            "siteName": name,
            "geoLocation": location,
        }
    }


def make_response_body(*all_series: dict | None) -> str:
    return json.dumps({"value": {"timeSeries": all_series}, "complete": True})


def make_listing(
    listing_id: int, state: str, body: str | None, status: int | None = 200
) -> tuple:
    return listing_id, state, date(2016, 1, 1), date(2024, 12, 31), NOON, status, body


def make_response(
    response_id: int, site: str, year: int, body: str | None, status: int | None = 200
) -> tuple:
    """Build an unfiltered instantaneous-values response row for one calendar year."""
    return (
        response_id,
        "iv",
        site,
        date(year, 1, 1),
        date(year, 12, 31),
        None,
        NOON,
        status,
        body,
    )


def make_incoming_record(site, day, **measures) -> str:
    """Build an incoming JSON record. Unspecified measures get the missing-value sentinel."""
    return json.dumps(
        {"site_code": site, "date": day} | dict.fromkeys(MEASURE_NAMES, -999) | measures
    )


def make_model_bundles() -> list[tuple]:
    """Build two small untrained models with different feature orders."""
    rng = np.random.default_rng(5)

    def make_layer(input_dim: int, units: int, batch_norm: bool = False) -> dict:
        fields = _BATCH_NORM_FIELDS if batch_norm else ()
        return {
            "weights": rng.normal(0, 0.3, (input_dim, units)).tolist(),
            "bias": rng.normal(0, 1, units).tolist(),
            **{name: rng.uniform(0.5, 2, units).tolist() for name in fields},
        }

    def make_bundle(name: str, feature_names: list[str], layers: list[dict]) -> tuple:
        means = rng.normal(3, 2, len(feature_names))
        stds = rng.uniform(0.5, 20, len(feature_names))
        return name, feature_names, means.tolist(), stds.tolist(), 900.0, 400.0, layers

    num_features = len(INPUT_COLUMNS)
    return [
        make_bundle(
            "plain",
            sorted(INPUT_COLUMNS),
            [make_layer(num_features, 6), make_layer(6, 1)],
        ),
        make_bundle(
            "regularized",
            list(INPUT_COLUMNS),
            [make_layer(num_features, 8, True), make_layer(8, 4), make_layer(4, 1)],
        ),
    ]


_SITES = (
    "00420017",
    "0420017",
    "00000001",
    "10000001",
    "20000002",
    ' 7,"é" ',
    "30000003",
)
_PARAMETER_CODES = (
    "00060",
    "00060",
    "00065",
    "00065",
    "63160",
    "00010",
    "00300",
    "80154",
    "60",
    "00060 ",
)
_EDGE_CASE_VALUES = (
    *(None, "", "Ice", "NaN", "Infinity", "1,250", "1e999", "0x10", "7d", "1 2", "-"),
    *(
        "-999999",
        "-999999.0",
        "-9.99999e5",
        "-999",
        " 12.5 ",
        "1.2E1",
        "+3.40",
        ".5",
        "5.",
        "-2",
    ),
)
_EDGE_CASE_TIMES = (
    None,
    "",
    "unknown",
    "2023-02-29T01:00",
    "2024-7-4T08:15",
    " 2024-07-04",
    "2024-07",
)
_SAMPLE_DAYS = (date(2025, 7, 14), date(2025, 7, 15))


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate rows for every table, skewed so that about a third belong to the first site."""
    rng = random.Random(11)
    return {
        "site_locations": [
            (_SITES[0], "Great River", 37.2, -88.8, "IL"),
            (_SITES[1], None, 45.0, None, "WI"),
            (_SITES[2], 'A "quoted", name ', None, -90.5, "wi"),
            (_SITES[3], "Dry Wash", 33.5, -111.0, None),
            (_SITES[5], "Newcomer", 46.25, -91.0, "WI"),
            ("99999999", "Never Measured", 40.0, -100.0, "NE"),
        ],
        "water_daily": _random_daily_records(rng),
        "state_listings": [
            _random_listing(rng, listing_id) for listing_id in _ids(rng, 30)
        ],
        "feed_responses": [
            _random_response(rng, response_id) for response_id in _ids(rng, 250)
        ],
        "gauge_readings": _random_readings(rng),
        "daily_offers": [
            (n, rng.randrange(9), NOON, _random_incoming_record(rng))
            for n in _ids(rng, 400)
        ],
        "flow_estimates": _random_estimates(rng),
        "model_bundles": make_model_bundles(),
        **_make_service_tables(rng),
    }


def _make_service_tables(draw: random.Random) -> dict[str, list[tuple]]:
    """Generate fetch orders, including duplicates, and zero to two replies per request."""
    historical_range = (date(2016, 1, 1), date(2024, 12, 31))
    states = ("WI", "wi", "MN", "OH", "WI ", "IA")
    year_ranges = [
        (date(year, 1, 1), date(year, 12, 31)) for year in (2015, 2022, 2023, 2024)
    ]
    parameter_lists = [
        "00060,00065,63160,00010,00300",
        "00060,00065,63160",
        "80154,80155",
        None,
        "",
    ]
    date_ranges = (historical_range, _SAMPLE_DAYS)
    kinds = ("standard", "complete", "parameters", "other")
    orders = [("listing", state, *draw.choice(date_ranges)) for state in 3 * states]
    orders += [
        (draw.choice(kinds), _random_site(draw), *_SAMPLE_DAYS) for _ in range(60)
    ]
    requests = [
        ("sites", state, *date_range, None)
        for state in states
        for date_range in date_ranges
    ]
    requests += [
        ("iv", site, *year_range, parameter_lists[0])
        for site in _SITES
        for year_range in year_ranges
    ]
    for feed, site, codes in product(("iv", "dv"), _SITES, parameter_lists):
        requests.append((feed, site, *_SAMPLE_DAYS, codes))
    replies = [
        (
            *request,
            *(_random_listing if request[0] == "sites" else _random_response)(
                draw, reply_index
            )[-2:],
        )
        for request in requests
        for reply_index in range(draw.choice([0, 1, 1, 1, 1, 2]))
    ]
    return {
        name: [(row_id, *row) for row_id, row in zip(_ids(draw, len(rows)), rows)]
        for name, rows in (("fetch_orders", orders), ("service_replies", replies))
    }


def _ids(draw: random.Random, count: int) -> list[int]:
    return draw.sample(range(-count, 3 * count), count)


def _random_site(draw: random.Random) -> str:
    return _SITES[0] if draw.random() < 0.25 else draw.choice(_SITES)


def _random_day(draw: random.Random) -> date:
    start_dates = [
        date(2022, 6, 25),
        date(2024, 2, 25),
        date(2024, 12, 28),
        date(2025, 7, 9),
    ]
    return draw.choice(start_dates) + timedelta(draw.randrange(8))


def _random_entry(draw: random.Random) -> tuple:
    value = (
        draw.choice(_EDGE_CASE_VALUES)
        if draw.random() < 0.3
        else f"{draw.uniform(0, 30):.2f}"
    )
    timestamp = f"{_random_day(draw)}T{draw.choice(['00:15', '23:45'])}:00.000-05:00"
    return value, draw.choice(_EDGE_CASE_TIMES) if draw.random() < 0.1 else timestamp


def _random_response_fields(draw: random.Random, body: str) -> tuple:
    truncated = body[: draw.randrange(len(body))]
    edge_cases = [
        None,
        "",
        "<html></html>",
        "{}",
        '{"value": null}',
        truncated,
        body[:-1],
        body + "}",
        body * 2,
    ]
    status = draw.choice([None, 404, 503]) if draw.random() < 0.1 else 200
    return NOON, status, draw.choice(edge_cases) if draw.random() < 0.25 else body


def _random_listing(draw: random.Random, number: int) -> tuple:
    def random_listing_series() -> dict | None:
        site_code = draw.choice([*_SITES[:6], "55555555", None])
        series = make_listing_series(
            site_code,
            draw.choice([None, f"Name {number}"]),
            draw.choice([None, 40, 41.5]),
        )
        return draw.choice(
            [series, series, series, None, {}, {"sourceInfo": {"siteCode": []}}]
        )

    body = make_response_body(
        *[random_listing_series() for _ in range(draw.randrange(6))]
    )
    return *make_listing(number, draw.choice(["WI", "wi", "MN"]), None)[
        :4
    ], *_random_response_fields(draw, body)


def _random_response(draw: random.Random, number: int) -> tuple:
    def random_series() -> dict | None:
        entries = [_random_entry(draw) for _ in range(draw.randrange(8))]
        parameter_code = draw.choice([*_PARAMETER_CODES, None])
        name = draw.choice([None, str(number)])
        series = make_series(parameter_code, *entries, name=name)
        series["values"][0]["value"].insert(draw.randrange(3), draw.choice([None, {}]))
        series["values"] += make_series("00060", _random_entry(draw))["values"]
        return (
            series
            if draw.random() < 0.8
            else draw.choice([None, {}, series | {"values": []}])
        )

    year = draw.choice([2015, 2022, 2024, 2024, 2025])
    date_range = draw.choice(
        3 * [(date(year, 1, 1), date(year, 12, 31))] + [_SAMPLE_DAYS]
    )
    body = make_response_body(*[random_series() for _ in range(draw.randrange(7))])
    request = draw.choice(["iv", "iv", "iv", "dv"]), _random_site(draw), *date_range
    return (
        number,
        *request,
        draw.choice([None, [], ["00060"]]),
        *_random_response_fields(draw, body),
    )


def _random_readings(draw: random.Random) -> list[tuple]:
    rows = []
    for reading_id in _ids(draw, 1500):
        value, timestamp = _random_entry(draw)
        received_at = NOON - timedelta(minutes=draw.randrange(5 * 24 * 60))
        row = (
            reading_id,
            _random_site(draw),
            timestamp,
            draw.choice(_PARAMETER_CODES),
            None,
            value,
            received_at,
        )
        rows += [row] * draw.choice([1, 1, 1, 2, 3])
    return rows


def _random_incoming_record(draw: random.Random) -> str | None:
    site = _random_site(draw)
    day = str(_random_day(draw))
    values = {
        name: draw.choice([None, -999, -1, 0, 2.5, 7, 1e3])
        for name in MEASURE_NAMES[:2]
    }
    valid_json = make_incoming_record(site, day, **values)
    edge_cases = [
        *(
            None,
            "",
            "[]",
            "null",
            "7",
            valid_json[:-1],
            valid_json + " x",
            f"[{valid_json}]",
        ),
        *(
            valid_json.replace("date", "Date"),
            valid_json.replace('"', "'"),
            valid_json.replace("-999", "1e999"),
        ),
        *(
            make_incoming_record(invalid_site, day)
            for invalid_site in (None, "", 420017)
        ),
        *(
            make_incoming_record(site, invalid_date)
            for invalid_date in (
                None,
                "2023-02-29",
                "2024-7-4",
                f"{day}T00:00",
                20240704,
            )
        ),
        *(
            make_incoming_record(site, day, temperature=invalid_value)
            for invalid_value in ("7", "Ice", True, [], {"value": 1})
        ),
        *(
            make_incoming_record(site, ancient_date)
            for ancient_date in ("0024-07-01", "1582-10-10")
        ),
        make_incoming_record(site, day, remark='"date": unsure', damaged="no"),
    ]
    return draw.choice(edge_cases) if draw.random() < 0.5 else valid_json


def _random_daily_records(draw: random.Random) -> list[tuple]:
    def maybe_corrupt(value: float, *invalid_values: float) -> float | None:
        return (
            draw.choice([None, -999, *invalid_values])
            if draw.random() < 0.08
            else value
        )

    def random_measures(site: str, day: date) -> tuple:
        height = round(5 + 3 * math.sin(day.toordinal() / 9) + draw.random(), 2)
        discharge = 15_000 * height**2 if site == _SITES[0] else 20 * height**2
        if site == _SITES[3]:
            height, discharge = 0.1, 0
        return (
            maybe_corrupt(discharge, -5, -999999),
            maybe_corrupt(height, -0.01),
            maybe_corrupt(500 + height, -3) if site in _SITES[:2] else -999,
            maybe_corrupt(draw.choice([-50, 0, 4.5, 21, 50]), -50.1, 50.1),
            maybe_corrupt(draw.choice([0, 9.5, 50]), -0.1, 50.1),
        )

    start_dates = [
        date(2020, 2, 20),
        *[date(year, 6, 10) for year in range(2021, 2026)],
    ]
    start_dates.append(date(2024, 12, 10))
    start_dates_by_site = dict.fromkeys(_SITES[:5], start_dates) | {
        _SITES[5]: start_dates[4:],
        _SITES[6]: start_dates[5:6],
    }
    rows = [("40000004", date(2022, 1, 1), 3, 1, None, None, None)]
    for site, site_start_dates in start_dates_by_site.items():
        for day in (
            start + timedelta(offset)
            for start in site_start_dates
            for offset in range(35)
        ):
            num_records = draw.choice(
                [1, 2, 5] if site == _SITES[0] else [0, 1, 1, 1, 1, 1, 2]
            )
            rows += [
                (site, day, *random_measures(site, day)) for _ in range(num_records)
            ]
    return [(row_id, *row) for row_id, row in zip(_ids(draw, len(rows)), rows)]


def _random_estimates(draw: random.Random) -> list[tuple]:
    days = [date(2024, 2, 28), date(2024, 3, 1), date(2024, 6, 30), date(2024, 12, 1)]
    days += [date(2024, 7, day) for day in (2, 3, 9, 20)]
    rows = [
        ("40000004", date(2024, 9, 9), 7, 8),
        ("50000005", date(2024, 7, 1), 7, None),
    ]
    for day in days:
        rows += [("60000006", day, 0, 0), ("70000007", day, 0.1, 0.3)]
        for site in _SITES:
            actual = draw.choice([0, 0.5, 100, 100.5, 500, 5000, 5001, 1e6])
            rows.append(
                (site, day, actual, None if draw.random() < 0.1 else 1.1 * actual + 2)
            )
    return rows
