"""Tests for the water service client. All responses are stubbed, so no network calls are made."""

import io
import re
from datetime import date
from urllib.error import HTTPError
from gaugeflow.sources import service
from gaugeflow.sources.service import WaterService
from tests.comparing import collect_sorted_rows
from tests.made_up import make_response_body

URL = "https://water.invalid/"


def test_requests_include_query_parameters_and_are_rate_limited(spark):
    requests_df = spark.createDataFrame(
        [
            ("dv", "01", date(2024, 1, 1), date(2024, 1, 2), ["80154", "80155"]),
            ("iv", "0 &", date(2024, 1, 1), date(2024, 1, 2), None),
        ],
        ["feed", "site_code", "start_date", "end_date", "parameter_codes"],
    )
    echo_service = WaterService(
        URL, connections=1, pause_seconds=0.3, transport=lambda url: (200, url)
    )
    (daily_url, daily_time), (instant_url, instant_time) = collect_sorted_rows(
        echo_service.fetch_readings(requests_df), "body", "fetched_at"
    )
    common_params = "startDT=2024-01-01&endDT=2024-01-02&siteStatus=active"
    assert (
        daily_url
        == f"{URL}dv/?format=json&sites=01&parameterCd=80154%2C80155&{common_params}"
    )
    assert instant_url == f"{URL}iv/?format=json&sites=0+%26&{common_params}"
    assert abs((instant_time - daily_time).total_seconds()) >= 0.3


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", None, io.BytesIO(b"slow down"))

    monkeypatch.setattr(service.urllib.request, "urlopen", raise_http_error)
    assert service.http_get(URL) == (429, "slow down")
