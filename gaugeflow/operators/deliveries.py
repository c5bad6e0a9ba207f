"""A compact bitmap ledger for exact counts of delivered live readings.

Each reading sets one bit, indexed by its id, in a 64-bit word of the bitmap for its class. Merging
with bitwise OR deduplicates redelivered readings and needs far fewer rows than a table of ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import utc_day
from gaugeflow.operators import readings
from gaugeflow.operators.frames import alias_columns
from gaugeflow.operators.readings import has_status

GROUP_KEY = ("received_date", "parameter_code")

# A reading is late if it arrives at least this many days after its observation date.
LATE_DAYS = 2

_WORD_BITS = 6
_CLASS_COUNT_COLUMNS = (
    "valid_readings",
    "no_data_readings",
    "unparsable_readings",
    "late_readings",
)

COUNTS_SCHEMA = "received_date date, parameter_code string, " + ", ".join(
    f"{name} bigint" for name in ("deliveries", *_CLASS_COUNT_COLUMNS)
)


def to_ledger_entries(feed_df: DataFrame) -> DataFrame:
    """Convert each delivered row to a ledger entry."""
    received_date = utc_day(F.col("received_at"))
    is_valid = has_status(readings.VALID)
    conditions = (
        is_valid,
        has_status(readings.NO_DATA_MARKER),
        has_status(readings.BAD_VALUE, readings.BAD_DAY),
        is_valid & (F.datediff(received_date, "obs_date") >= LATE_DAYS),
    )
    bit_mask = F.expr(f"shiftleft(1L, int(reading_id & {2**_WORD_BITS - 1}))")
    bitmaps = {
        name: F.when(cond, bit_mask).otherwise(0)
        for name, cond in zip(_CLASS_COUNT_COLUMNS, conditions)
    }
    return readings.parse_readings(feed_df).select(
        received_date.alias("received_date"),
        "parameter_code",
        F.shiftright("reading_id", _WORD_BITS).alias("word"),
        F.lit(1).cast("long").alias("deliveries"),
        *alias_columns(bitmaps),
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per group and word index. The result can be merged again."""
    bitmaps = {name: F.bit_or(name) for name in _CLASS_COUNT_COLUMNS}
    return entries.groupBy(*GROUP_KEY, "word").agg(
        *alias_columns({"deliveries": F.sum("deliveries")} | bitmaps)
    )


def count_readings(ledger_df: DataFrame) -> DataFrame:
    """Count deliveries and the distinct readings of each class per group of a merged ledger."""
    counts = {name: F.sum(F.bit_count(name)) for name in _CLASS_COUNT_COLUMNS}
    return ledger_df.groupBy(*GROUP_KEY).agg(
        *alias_columns({"deliveries": F.sum("deliveries")} | counts)
    )
