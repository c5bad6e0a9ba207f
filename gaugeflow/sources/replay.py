"""A fake water service that replays responses from a table of recordings."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.frames import alias_columns
from gaugeflow.operators.keys import keep_first

_REQUEST_KEYS = ("feed", "subject", "start_date", "end_date", "parameter_list")


@dataclass(frozen=True)
class RecordedService:
    """A ``WaterService`` replacement that joins each request to its earliest recorded response."""

    replies: DataFrame
    # Repeating a request is free, so intermediate saves are unnecessary.
    requests_per_save: ClassVar[int] = 1 << 60

    def fetch_readings(self, requests_df: DataFrame) -> DataFrame:
        """Look up readings by ``feed``, ``site_code``, date range and ``parameter_codes``."""
        parameter_list = F.array_join("parameter_codes", ",")
        return self._fetch(
            requests_df, F.col("feed"), F.col("site_code"), parameter_list
        )

    def fetch_listings(self, requests_df: DataFrame) -> DataFrame:
        """Look up site listings by ``state_code`` and date range."""
        parameter_list = F.lit(None).cast("string")
        return self._fetch(
            requests_df, F.lit("sites"), F.col("state_code"), parameter_list
        )

    def _fetch(
        self,
        requests_df: DataFrame,
        feed: Column,
        subject: Column,
        parameter_list: Column,
    ) -> DataFrame:
        key_cols = (
            feed,
            subject,
            F.col("start_date"),
            F.col("end_date"),
            parameter_list,
        )
        keyed_df = requests_df.withColumn(
            "request", F.struct(*alias_columns(dict(zip(_REQUEST_KEYS, key_cols))))
        )
        responses_df = self.replies.withColumn(
            "request", F.struct(*_REQUEST_KEYS)
        ).drop(*_REQUEST_KEYS)
        return keyed_df.join(
            keep_first(responses_df, ["request"], "reply_id"), "request", "left"
        ).select(
            *requests_df.columns,
            F.current_timestamp().alias("fetched_at"),
            "http_status",
            "body",
            F.when(F.isnull("reply_id"), "no reply was recorded").alias("error"),
        )
