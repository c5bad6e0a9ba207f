"""Parse raw readings and aggregate them into daily records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.text import parse_decimal, parse_date_prefix
from gaugeflow.measures import DAY_KEY, MEASURE_NAMES, MEASURES, MISSING, NO_DATA
from gaugeflow.operators.frames import alias_columns, with_columns_once

VALID = "valid"
NO_DATA_MARKER = "no_data"
BAD_VALUE = "unparsable_value"
BAD_DAY = "unparsable_day"

MEASURE_CODES = tuple(measure.parameter_code for measure in MEASURES)
LIVE_COLUMNS = ("reading_id", *DAY_KEY, "parameter_code", "reading")

# The rank error of the quartile sketch is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000


def parse_readings(readings_df: DataFrame) -> DataFrame:
    """Parse ``value_text`` and ``date_time`` to add ``reading``, ``obs_date`` and ``status``."""
    parsed_cols = {
        "reading": parse_decimal(F.col("value_text")),
        "obs_date": parse_date_prefix(F.col("date_time")),
    }
    status = (
        F.when(F.col("reading") == NO_DATA, NO_DATA_MARKER)
        .when(F.isnull("reading"), BAD_VALUE)
        .when(F.isnull("obs_date"), BAD_DAY)
        .otherwise(VALID)
    )
    return with_columns_once(readings_df, parsed_cols).withColumn("status", status)


def has_status(*statuses: str) -> Column:
    """Return a predicate matching parsed readings with any of the given statuses."""
    return F.col("status").isin(*statuses)


def filter_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Parse readings and keep those with a valid value and date."""
    return parse_readings(readings_df).filter(has_status(VALID))


def deduplicate_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Return the valid live feed readings with duplicate deliveries removed."""
    return filter_valid_readings(readings_df).select(*LIVE_COLUMNS).distinct()


def triage_readings(readings_df: DataFrame) -> DataFrame:
    """Deduplicate live readings and drop no-data markers. Unparsable rows keep their raw text."""
    is_unparsable = has_status(BAD_VALUE, BAD_DAY)
    raw_cols = {
        name: F.when(is_unparsable, F.col(name)) for name in ("date_time", "value_text")
    }
    parsed_df = parse_readings(readings_df).filter(~has_status(NO_DATA_MARKER))
    return parsed_df.select(
        *LIVE_COLUMNS, *alias_columns(raw_cols), "status"
    ).distinct()


def unparsable_readings(triaged_df: DataFrame) -> DataFrame:
    """Return the triaged readings with an unparsable value or date, along with the ``reason``."""
    return triaged_df.filter(has_status(BAD_VALUE, BAD_DAY)).selectExpr(
        "reading_id",
        "site_code",
        "parameter_code",
        "date_time",
        "value_text",
        "status AS reason",
    )


def measure_pivot_columns(position: Column) -> dict[str, Column]:
    """Build expressions that pivot a parsed reading into per-measure value and position columns."""
    valid_code = F.when(has_status(VALID), F.col("parameter_code"))
    reading = F.col("reading")
    pivot_cols = {}
    for measure in MEASURES:
        matches_measure = valid_code == measure.parameter_code
        pivot_cols[measure.name] = F.when(matches_measure, reading)
        pivot_cols[f"{measure.name}_position"] = F.when(matches_measure, position)
    return pivot_cols


def last_of_each_measure(slots: DataFrame, key: Sequence[str] = DAY_KEY) -> DataFrame:
    """Aggregate pivoted readings by key, keeping each measure's value with the highest position.

    The output has the same pivot columns as the input, so partial results can be re-aggregated.
    """
    agg_exprs = []
    for name in MEASURE_NAMES:
        agg_exprs.append(F.expr(f"max_by({name}, {name}_position) AS {name}"))
        agg_exprs.append(F.expr(f"max({name}_position) AS {name}_position"))
    return slots.groupBy(*key).agg(*agg_exprs)


def as_daily_records(slots: DataFrame) -> DataFrame:
    """Convert aggregated pivot rows to daily records, filling null measures with ``MISSING``."""
    records_df = slots.drop(*[f"{name}_position" for name in MEASURE_NAMES])
    return records_df.fillna(MISSING, MEASURE_NAMES)


def pivot_live_readings(readings_df: DataFrame) -> DataFrame:
    """Pivot valid live feed readings into value and position columns for the five measures."""
    valid_df = filter_valid_readings(
        readings_df.filter(F.col("parameter_code").isin(*MEASURE_CODES))
    )
    return valid_df.select(
        *DAY_KEY, *alias_columns(measure_pivot_columns(F.col("reading_id")))
    )


def aggregate_daily_records(readings_df: DataFrame) -> DataFrame:
    """Aggregate by site and local date, keeping each measure's last valid reading in feed order."""
    return as_daily_records(last_of_each_measure(pivot_live_readings(readings_df)))


def compute_reading_quartiles(readings_df: DataFrame) -> DataFrame:
    """Compute count, min, max and approximate quartiles of valid readings per site and parameter.

    Deduplicating on the reading id spreads a high-volume gauge across all tasks, which avoids skew;
    each task then shuffles only one small sketch for it.
    """
    percentiles = {"quant_25": 0.25, "quant_50": 0.5, "quant_75": 0.75}
    summary_df = (
        deduplicate_valid_readings(readings_df)
        .groupBy("site_code", "parameter_code")
        .agg(
            F.count("*").alias("readings"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.percentile_approx(
                "reading", list(percentiles.values()), QUARTILE_ACCURACY
            ).alias("found"),
        )
    )
    quartile_cols = {
        name: F.get("found", index) for index, name in enumerate(percentiles)
    }
    return summary_df.withColumns(quartile_cols).drop("found")
