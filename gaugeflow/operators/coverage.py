"""Daily data coverage by state, year, measure and site.

Rows are pre-aggregated before joining the site table, so the joins shuffle one row per site or
site-year and no site can become a hot key.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import percent, rounded_percent
from gaugeflow.measures import MEASURE_NAMES
from gaugeflow.operators.cleaning import is_model_row, sentinel_to_null, with_location
from gaugeflow.operators.frames import alias_columns, stack_records

# Number of 64-bit words needed for a bitmap with one bit per day of the year.
_YEAR_BITMAP_WORDS = 6

_OVERVIEW_FIELDS = (
    "section",
    "subject",
    "records",
    "sites",
    "first_date",
    "last_date",
    "year_range",
    "records_per_site",
    "available_pct",
)


def _coverage_aggregates() -> list[Column]:
    """Return aggregates for the record count and date range."""
    return [
        F.count("*").alias("records"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    ]


def _site_rollup_aggregates() -> dict[str, Column]:
    """Return aggregates that roll up per-site record counts and date ranges."""
    return {
        "records": F.coalesce(F.sum("records"), F.lit(0)),
        "sites": F.count("site_code"),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
    }


def _non_null_counts() -> list[Column]:
    return [F.count(name).alias(name) for name in MEASURE_NAMES]


def _overview_struct(section: str, **fields: Column) -> Column:
    fields["section"] = F.lit(section)
    return F.struct(
        *alias_columns(
            {name: fields.get(name, F.lit(None)) for name in _OVERVIEW_FIELDS}
        )
    )


def build_overview(daily_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Build a coverage report with overall, per-state and per-measure sections in one scan."""
    site_stats_df = (
        sentinel_to_null(daily_df)
        .groupBy("site_code")
        .agg(*_coverage_aggregates(), *_non_null_counts())
    )
    # The struct distinguishes a known site with a null state from an unmatched site.
    states_df = sites_df.select("site_code", F.struct("state_code").alias("state"))
    # A rollup of empty input has no grand total, so add a placeholder row that affects no counts.
    placeholder_df = daily_df.sparkSession.range(0, 1, 1, 1).select()
    aggregates = _site_rollup_aggregates()
    totals_df = (
        site_stats_df.join(states_df, "site_code", "left")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("state")
        .agg(
            (F.grouping("state") == 1).alias("is_total"),
            *alias_columns(
                aggregates
                | {name: F.coalesce(F.sum(name), F.lit(0)) for name in MEASURE_NAMES}
            ),
        )
        .filter("is_total OR state IS NOT NULL")
    )

    coverage_columns = {name: F.col(name) for name in aggregates}
    state_struct = _overview_struct(
        "state", subject=F.col("state.state_code"), **coverage_columns
    )
    total_struct = _overview_struct(
        "overview",
        subject=F.lit("all"),
        year_range=F.year("last_date") - F.year("first_date"),
        records_per_site=F.try_divide("records", "sites"),
        **coverage_columns,
    )
    measure_structs = [
        _overview_struct(
            "measure",
            subject=F.lit(name),
            records=F.col(name),
            available_pct=rounded_percent(F.col(name), coverage_columns["records"]),
        )
        for name in MEASURE_NAMES
    ]
    report_rows = F.when(
        F.col("is_total"), F.array(total_struct, *measure_structs)
    ).otherwise(F.array(state_struct))
    return totals_df.select(F.inline(report_rows))


def rank_states(cleaned_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Rank states by cleaned record count, with each state's site count and date range."""
    model_row_count = F.count_if(is_model_row()).alias("model_records")
    # An unpartitioned window is safe here because there is only one row per state.
    rank_window = Window.orderBy(F.desc("records"), F.asc_nulls_last("state_code"))
    return (
        cleaned_df.groupBy("site_code")
        .agg(*_coverage_aggregates(), model_row_count)
        .join(sites_df, "site_code")
        .groupBy("state_code")
        .agg(
            *alias_columns(
                {**_site_rollup_aggregates(), "model_records": F.sum("model_records")}
            )
        )
        .select(
            F.row_number().over(rank_window).alias("rank_no"),
            "state_code",
            "records",
            "sites",
            "model_records",
            "first_date",
            "last_date",
        )
    )


def compute_availability(cleaned_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Count non-null daily values and reporting sites per state, year and measure."""
    site_years_df = cleaned_df.groupBy(
        "site_code", F.year("obs_date").alias("year")
    ).agg(F.count("*").alias("records"), *_non_null_counts())
    aggregates_by_measure = {
        name: {
            "records": F.sum("records"),
            "available": F.sum(name),
            "reporting_sites": F.count_if(F.col(name) > 0),
        }
        for name in MEASURE_NAMES
    }
    return (
        with_location(site_years_df, sites_df)
        .groupBy("state_code", "year")
        .agg(stack_records("measure", aggregates_by_measure))
        .withColumn(
            "available_pct", rounded_percent(F.col("available"), F.col("records"))
        )
    )


def find_calendar_gaps(df: DataFrame) -> DataFrame:
    """Summarize the date gaps in each site's time series. Expects one row per site and day."""
    previous_date = F.lag("obs_date").over(
        Window.partitionBy("site_code").orderBy("obs_date")
    )
    gap_days = F.col("skipped")
    # Packed sort key for max_by: longest gap, with ties broken by earliest date.
    sort_key = F.shiftleft(gap_days, 32) - F.unix_date("obs_date")
    return (
        df.withColumn("gap_start", F.date_add(previous_date, 1))
        .withColumn("skipped", F.expr("coalesce(datediff(obs_date, gap_start), 0L)"))
        .groupBy("site_code")
        .agg(
            *_coverage_aggregates(),
            F.count_if(gap_days > 0).alias("gaps"),
            F.sum(gap_days).alias("missing_days"),
            F.max(gap_days).alias("longest_gap_days"),
            F.max_by("gap_start", F.when(gap_days > 0, sort_key)).alias(
                "longest_gap_start"
            ),
        )
    )


def compute_location_coverage(df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of rows whose site has a known latitude."""
    counts_df = with_location(df.groupBy("site_code").count(), sites_df).selectExpr(
        "coalesce(sum(count), 0) AS model_rows",
        "coalesce(sum(count) FILTER (WHERE latitude IS NOT NULL), 0) AS located_rows",
    )
    return counts_df.withColumn(
        "located_pct", percent(F.col("located_rows"), F.col("model_rows"))
    )


def sketch_distinct_counts_by_state(
    daily_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Count distinct sites and site-days per state and year, and per state over all years.

    Each site-year is shuffled as a 48-byte bitmap of its days, regardless of row count. The
    bitmaps are lossless and their counts are additive, so the ``approx_*`` columns are exact.
    """
    day_of_year = F.dayofyear("obs_date")
    bit_mask = F.expr("shiftleft(1L, dayofyear(obs_date) % 64)")
    bitmap_words = [
        F.bit_or(F.when(F.shiftright(day_of_year, 6) == i, bit_mask))
        for i in range(_YEAR_BITMAP_WORDS)
    ]
    site_years_df = daily_df.groupBy("site_code", F.year("obs_date").alias("year")).agg(
        F.count("*").alias("records"),
        sum(F.zeroifnull(F.bit_count(word)) for word in bitmap_words).alias("days"),
    )
    return (
        site_years_df.join(sites_df, "site_code")
        .groupingSets([["state_code", "year"], ["state_code"]], "state_code", "year")
        .agg(
            F.sum("records").alias("records"),
            F.count_distinct("site_code").alias("approx_sites"),
            F.sum("days").alias("approx_site_days"),
        )
    )
