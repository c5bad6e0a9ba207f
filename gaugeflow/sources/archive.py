"""Parquet archives of water service responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.frames import with_running_offset
from gaugeflow.operators.keys import get_max_id
from gaugeflow.operators.payloads import with_parse_error
from gaugeflow.sources.files import SharedPath
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.replay import RecordedService
from gaugeflow.sources.schemas import TABLE_SCHEMAS
from gaugeflow.sources.service import WaterService
from gaugeflow.sources.workspace import materialize, scratch_scope

LISTINGS = "state_listings"
RESPONSES = "feed_responses"

# Archive name -> (response ID column, request key columns).
_LAYOUTS = {
    LISTINGS: ("listing_id", ("state_code", "start_date", "end_date")),
    RESPONSES: (
        "response_id",
        ("feed", "site_code", "start_date", "end_date", "parameter_codes"),
    ),
}


class ResponseArchive:
    """An append-only response archive in the output folder, plus any responses in ``earlier_dir``.

    New responses are appended as plain Parquet files under ``<name>.parquet`` for batch and
    streaming jobs to read. Responses are independent of each other, so a partial write leaves the
    archive valid.
    """

    def __init__(self, output: OutputFolder, name: str, earlier_dir: str | None = None):
        self._name = name
        self._id, self._request = _LAYOUTS[name]
        self._earlier = SharedPath(
            output.spark, f"{earlier_dir or output.path}/{name}.parquet"
        )
        self._added = output.path / f"{name}.parquet"

    def read(self) -> DataFrame:
        """Read all archived responses. ``error`` holds the reason a request failed, if recorded."""
        uris = {path.uri() for path in (self._earlier, self._added) if path.exists()}
        reader = self._added.spark.read.schema(
            f"{TABLE_SCHEMAS[self._name]}, error string"
        )
        return reader.parquet(*sorted(uris))

    @scratch_scope()
    def fetch(
        self, requests_df: DataFrame, service: WaterService | RecordedService
    ) -> DataFrame:
        """Send distinct requests, archive each response or failure, and return the new rows.

        IDs are assigned in ascending ``priority`` order.
        """
        fetch_fn = (
            service.fetch_listings if self._name == LISTINGS else service.fetch_readings
        )
        first_id = get_max_id(self.read(), self._id) + 1
        ranked_df = with_running_offset(
            requests_df, "place", ["priority", *self._request], F.lit(1)
        )
        id_col = (F.col("place") + first_id).alias(self._id)
        numbered_df = materialize(ranked_df.select(id_col, *self._request))
        # Write at least one batch so that the archive is readable even when there are no requests.
        end_id = first_id + max(numbered_df.count(), 1)
        for batch_start in range(first_id, end_id, service.requests_per_save):
            in_batch = F.col(self._id).between(
                batch_start, batch_start + service.requests_per_save - 1
            )
            fetch_fn(numbered_df.filter(in_batch)).write.parquet(
                str(self._added), mode="append"
            )
        return self.read().filter(F.col(self._id) >= first_id)

    def answer(
        self, requests_df: DataFrame, service: WaterService | RecordedService
    ) -> DataFrame:
        """Return the latest archived response per distinct request, with its minimum ``priority``.

        Only requests without a valid response are fetched, so a failure never supersedes a success.
        """
        request_key = F.struct(*self._request).alias("request")
        distinct_requests_df = requests_df.groupBy(request_key).agg(
            F.min("priority").alias("priority")
        )
        archived_df = (
            self.read()
            .select("*", request_key)
            .join(distinct_requests_df, "request", "left_semi")
        )
        valid_df = with_parse_error(archived_df).filter(F.isnull("problem"))
        missing_df = distinct_requests_df.join(valid_df, "request", "left_anti")
        self.fetch(missing_df.select("request.*", "priority"), service)
        responses_df = self.read()
        latest_ids_df = responses_df.groupBy(request_key).agg(
            F.max(self._id).alias(self._id)
        )
        return responses_df.join(
            latest_ids_df.join(distinct_requests_df, "request").drop("request"),
            self._id,
        )
