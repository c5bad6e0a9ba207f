"""Cleaned daily history for a feature table, stored so incremental loads read only what they need."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.measures import DAY_KEY, MEASURE_NAMES, SITE_KEY
from gaugeflow.operators.cleaning import dedupe_keep_first, is_model_row
from gaugeflow.operators.keys import in_range_of, keep_last, get_distinct_years
from gaugeflow.operators.series import LOOKBACK_ROWS
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.schemas import TABLE_SCHEMAS
from gaugeflow.sources.sizing import repartition_by_site
from gaugeflow.sources.workspace import staged

# Changes within this many of a site's latest rows can be recomputed from its tail alone.
MUTABLE_TAIL_ROWS = 30

_DAY_SCHEMA = f"{TABLE_SCHEMAS['water_daily']}, batch_id int"
_TAIL_SCHEMA = f"site_code string, closed_until date, days array<struct<{_DAY_SCHEMA}>>, batch_id int"


def _tails(daily_df: DataFrame, site_state_df: DataFrame) -> DataFrame:
    """Build each site's tail: all records after ``closed_until``, plus their lookback model rows."""
    recency_window = Window.partitionBy(*SITE_KEY, is_model_row()).orderBy(
        F.desc("obs_date")
    )
    row_num = F.col("age")
    ranked_df = daily_df.withColumn("age", F.row_number().over(recency_window))
    recent_df = ranked_df.filter(
        row_num
        <= MUTABLE_TAIL_ROWS + F.when(is_model_row(), LOOKBACK_ROWS).otherwise(1)
    )
    tails_df = recent_df.groupBy(*SITE_KEY).agg(
        F.max(F.when(row_num > MUTABLE_TAIL_ROWS, F.col("obs_date"))).alias(
            "closed_now"
        ),
        F.collect_list(F.struct("id", *DAY_KEY, *MEASURE_NAMES, "batch_id")).alias(
            "days"
        ),
    )
    closed_until = F.greatest("closed_now", "closed_until").alias("closed_until")
    return tails_df.join(site_state_df.drop("days"), "site_code").select(
        *SITE_KEY, closed_until, "days"
    )


class SeriesHistory:
    """Stores all ingested daily records, plus a short tail of each site's latest records.

    A batch that extends a series, or updates its last few weeks, needs only that site's tail. The
    full history is read only for sites with older changes. Records without a usable value are
    also retained, because they take precedence over duplicates with higher ids.
    """

    def __init__(self, output: OutputFolder, name: str):
        self._days = output.table(
            f"{name}_days", _DAY_SCHEMA, by_year=True, merge=dedupe_keep_first
        )
        self._tails = output.table(
            f"{name}_tails",
            _TAIL_SCHEMA,
            merge=lambda df: keep_last(df, SITE_KEY, "batch_id"),
        )

    def next_batch(self) -> int:
        """Return the id of the first uncommitted batch."""
        return self._tails.next_number()

    def was_stopped(self) -> bool:
        """Return whether a batch was interrupted. Any ``absorb`` call with its id completes it."""
        return self._days.next_number() > self.next_batch()

    def unknown(self, batch_df: DataFrame) -> DataFrame:
        """Return the staged, cleaned records that are new or differ from the stored values."""
        stored_df = self._days.read(get_distinct_years(batch_df))
        join_conditions = [
            batch_df[name].eqNullSafe(stored_df[name])
            for name in (*DAY_KEY, *MEASURE_NAMES)
        ]
        return batch_df.join(stored_df, join_conditions, "left_anti")

    @contextmanager
    def absorb(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Store cleaned records and yield them with enough history to recompute the affected rows.

        ``changed`` flags the model rows that the batch adds, replaces or invalidates. The batch
        commits when the block exits, and can be replayed with the same id until the next batch.
        """
        appended_df = self._days.append(
            batch_df.withColumn("batch_id", F.lit(batch_id)), batch_id
        )
        changes_df = appended_df.groupBy(*SITE_KEY).agg(
            F.min("obs_date").alias("first_change")
        )
        with staged(
            changes_df.join(self._tails.read(before=batch_id), "site_code", "left")
        ) as site_state_df:
            daily_df = appended_df.unionByName(site_state_df.select(F.inline("days")))
            late_sites_df = site_state_df.filter("first_change <= closed_until").select(
                *SITE_KEY
            )
            if not late_sites_df.isEmpty():
                history_df = self._days.read(before=batch_id).filter(
                    in_range_of(late_sites_df, "site_code")
                )
                daily_df = daily_df.unionByName(
                    history_df.join(late_sites_df, "site_code", "left_semi")
                )
            has_model_row = F.bool_or(is_model_row()).over(Window.partitionBy(*DAY_KEY))
            daily_df = dedupe_keep_first(
                repartition_by_site(daily_df).withColumn("changed", has_model_row)
            )
            yield daily_df.withColumn(
                "changed", F.col("changed") & (F.col("batch_id") == batch_id)
            )
            tails_df = _tails(daily_df, site_state_df).withColumn(
                "batch_id", F.lit(batch_id)
            )
            self._tails.append(tails_df, batch_id)
