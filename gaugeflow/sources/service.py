"""A rate-limited water service client that sends HTTP requests from the executors."""

import sys
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 120

# Takes a URL and returns the HTTP status and body. Raises OSError if no response is received.
Transport = Callable[[str], tuple[int, str]]

_RESPONSE_FIELDS = "fetched_at timestamp, http_status int, body string, error string"


def http_get(url: str) -> tuple[int, str]:
    """Fetch a URL and return its status and body. HTTP error statuses do not raise."""
    try:
        response = urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    except HTTPError as exc:
        response = exc
    with response:
        return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class WaterService:
    """A water service client, configured with a base URL and rate limits.

    At most ``connections`` requests run concurrently, regardless of cluster size, and each
    connection waits ``pause_seconds`` after every request. Responses are archived in batches of
    ``requests_per_save``, so an interruption loses at most one batch.
    """

    url: str
    connections: int = 4
    pause_seconds: float = 1.0
    requests_per_save: int = 5_000
    transport: Transport = http_get

    def fetch_readings(self, requests_df: DataFrame) -> DataFrame:
        """Fetch readings by ``feed``, ``site_code``, date range and ``parameter_codes``.

        A null ``parameter_codes`` requests every parameter available for the site.
        """
        params = {
            "sites": F.col("site_code"),
            "parameterCd": F.array_join("parameter_codes", ","),
        }
        return self._fetch(requests_df, F.col("feed"), params)

    def fetch_listings(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the active sites for each request's ``state_code`` and date range."""
        return self._fetch(requests_df, F.lit("dv"), {"stateCd": F.col("state_code")})

    def _fetch(
        self, requests_df: DataFrame, feed: Column, params: Mapping[str, Column]
    ) -> DataFrame:
        """Add the response or ``error``. Every action resends the requests, so write the result once."""
        params = {
            "format": F.lit("json"),
            **params,
            "startDT": F.col("start_date").cast("string"),
            "endDT": F.col("end_date").cast("string"),
            "siteStatus": F.lit("active"),
        }
        encoded_params = [
            F.concat(F.lit(f"{key}="), F.url_encode(value))
            for key, value in params.items()
        ]
        base_url = F.lit(self.url.rstrip("/"))
        url = F.format_string(
            "%s/%s/?%s", base_url, feed, F.concat_ws("&", *encoded_params)
        )
        with_url_df = requests_df.withColumn("url", url).repartition(
            self.connections, "url"
        )
        request_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in with_url_df.dtypes
        )
        return with_url_df.mapInArrow(
            self._answer_all, f"{request_schema}, {_RESPONSE_FIELDS}"
        ).drop("url")

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        # Response bodies can be megabytes, so yield each one before fetching the next.
        for batch in batches:
            for row_index, url in enumerate(batch["url"].to_pylist()):
                request = batch.slice(row_index, 1)
                yield pa.record_batch(
                    dict(zip(batch.schema.names, request)) | self._answer(url)
                )
                time.sleep(self.pause_seconds)

    def _answer(self, url: str) -> dict[str, pa.Array]:
        status = body = error = None
        try:
            status, body = self.transport(url)
        except (OSError, HTTPException) as exc:
            error = f"{type(exc).__name__}: {exc}"
        return {
            "fetched_at": pa.array([datetime.now(UTC)], pa.timestamp("us", "UTC")),
            "http_status": pa.array([status], pa.int32()),
            "body": pa.array([body], pa.string()),
            "error": pa.array([error], pa.string()),
        }
