"""Parse stored water service JSON responses into sites, readings and daily records.

A response body contains series, each series contains blocks, and each block contains entries.
Bodies are parsed map-side; only the flattened rows are shuffled.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gaugeflow.measures import (
    DAY_KEY,
    FLOW_CODES,
    MEASURE_NAMES,
    SEDIMENT_CODES,
    SITE_KEY,
)
from gaugeflow.operators import readings
from gaugeflow.operators.documents import with_parsed_json
from gaugeflow.operators.frames import alias_columns
from gaugeflow.operators.keys import keep_first
from gaugeflow.operators.readings import has_status
from gaugeflow.sources import schemas

INSTANT_FEED = "iv"
DAILY_FEED = "dv"
MALFORMED = "malformed_body"

_READING_KEY = ("response_id", "series_pos", "value_pos")
_READING_VALUES = (*DAY_KEY, "date_time", "parameter_code", "parameter_name", "reading")
_PARAMETER_EXPRS = (
    "get(series.variable.variableCode, 0).value AS parameter_code",
    "series.variable.variableDescription AS parameter_name",
)


def filter_by_feed(responses: DataFrame, feed: str) -> DataFrame:
    """Filter responses to the given feed, instantaneous or daily."""
    return responses.filter(F.col("feed") == feed)


def _parse_responses(responses: DataFrame, *series_fields: str) -> DataFrame:
    """Replace ``body`` with the parsed ``all_series`` array and a nullable ``problem`` code."""
    status = F.col("http_status")
    body = F.when(status == 200, F.col("body"))
    error_code = (
        F.when(F.isnull(status), "no_answer")
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(F.isnull("document"), MALFORMED)
    )
    return (
        with_parsed_json(
            responses, body, schemas.build_response_body_schema(*series_fields)
        )
        .withColumns(
            {"problem": error_code, "all_series": F.col("document.value.timeSeries")}
        )
        .drop("body", "document")
    )


def _explode_series(responses: DataFrame, *series_fields: str) -> DataFrame:
    """Explode into ``series`` and ``series_pos``. A response with no series keeps one null row."""
    explode_expr = "posexplode_outer(all_series) AS (series_pos, series)"
    return (
        _parse_responses(responses, *series_fields)
        .selectExpr("*", explode_expr)
        .drop("all_series")
    )


def with_parse_error(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``problem``: an error code, or null if the response is valid."""
    return _parse_responses(responses, schemas.SERIES_VARIABLE).drop("all_series")


def _extract_site_mentions(listings_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return one row per series in the listings, with its site metadata."""
    return _explode_series(listings_df, schemas.SERIES_SITE).selectExpr(
        "get(series.sourceInfo.siteCode, 0).value AS site_code",
        "series.sourceInfo.siteName AS site_name",
        "series.sourceInfo.geoLocation.geogLocation.*",
        "state_code",
        "listing_id",
        "series_pos",
        *extra_exprs,
    )


def discover_sites(listings_df: DataFrame) -> DataFrame:
    """Return one row per listed site, with the metadata and position of its first occurrence."""
    mentions_df = _extract_site_mentions(listings_df).dropna(subset="site_code")
    return keep_first(mentions_df, SITE_KEY, "listing_id", "series_pos")


def extract_sites_and_errors(
    listings_df: DataFrame, order: str = "listing_id"
) -> DataFrame:
    """Return sites as in ``discover_sites``, ranking listings by ``order``, plus listing errors.

    Each failed or malformed listing yields one row with its ``problem`` and a null ``site_code``,
    so a single parse produces both the sites and the errors.
    """
    error_key_expr = "if(problem IS NULL, NULL, listing_id) AS unusable"
    mentions_df = _extract_site_mentions(
        listings_df, "problem", f"{order} AS turn", error_key_expr
    )
    sites_and_errors_df = mentions_df.dropna(how="all", subset=["site_code", "problem"])
    deduplicated_df = keep_first(
        sites_and_errors_df, (*SITE_KEY, "unusable"), "turn", "series_pos"
    )
    return deduplicated_df.drop("turn", "unusable")


def _classify_outcome(valid_count: Column) -> Column:
    """Derive a response's outcome from its ``problem`` and its number of valid records."""
    return (
        F.when(F.col("problem") == MALFORMED, "malformed")
        .when(F.isnotnull("problem"), "failed")
        .when(valid_count == 0, "empty")
        .otherwise("ok")
    )


def classify_listings(listings_df: DataFrame) -> DataFrame:
    """Add each listing's ``outcome`` and its count of distinct ``sites``."""
    site_codes = F.expr(
        "transform(all_series, series -> get(series.sourceInfo.siteCode, 0).value)"
    )
    site_count = F.zeroifnull(
        F.array_size(F.array_distinct(F.array_compact(site_codes)))
    ).cast("long")
    parsed_df = _parse_responses(
        listings_df.withColumn("text", F.col("body")), schemas.SERIES_SITE
    )
    counts_df = parsed_df.withColumn("sites", site_count).withColumnRenamed(
        "text", "body"
    )
    return counts_df.select(
        *listings_df.columns,
        _classify_outcome(F.col("sites")).alias("outcome"),
        "sites",
    )


def catalog_parameters(responses: DataFrame) -> DataFrame:
    """Return each parameter's first occurrence per site in unfiltered instantaneous responses."""
    unfiltered_df = filter_by_feed(responses, INSTANT_FEED).filter(
        F.isnull("parameter_codes")
    )
    order_cols = ("response_id", "series_pos")
    parameters_df = (
        _explode_series(unfiltered_df, schemas.SERIES_VARIABLE)
        .selectExpr("site_code", *_PARAMETER_EXPRS, *order_cols)
        .dropna(subset="parameter_code")
    )
    return keep_first(parameters_df, ("site_code", "parameter_code"), *order_cols).drop(
        *order_cols
    )


def entries(responses: DataFrame) -> DataFrame:
    """Flatten responses to one parsed row per entry in the first block of each series.

    Responses and series without entries keep one row with a null ``status``, so a single pass can
    account for everything that was fetched.
    """
    explode_expr = "posexplode_outer(get(series.values, 0).value) AS (value_pos, entry)"
    flattened_df = (
        _explode_series(responses, schemas.SERIES_VARIABLE, schemas.SERIES_VALUES)
        .selectExpr("*", *_PARAMETER_EXPRS)
        .selectExpr("*", explode_expr)
        .selectExpr("*", "entry.value AS value_text", "entry.dateTime AS date_time")
        .drop("series", "entry")
    )
    status = F.when(F.isnotnull("value_pos"), F.col("status"))
    return readings.parse_readings(flattened_df).withColumn("status", status)


def _entry_counts() -> list[Column]:
    return [
        F.count_if(has_status(readings.VALID)).alias("valid_entries"),
        F.count_if(has_status(readings.NO_DATA_MARKER)).alias("no_data_entries"),
        F.count_if(has_status(readings.BAD_VALUE, readings.BAD_DAY)).alias(
            "unparsable_entries"
        ),
    ]


def scan_readings(
    responses: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return one row per valid entry. ``observation`` collects counts of the dropped records."""
    entries_df = entries(responses)
    if observation is not None:
        error_count = F.count("problem").alias("unusable_responses")
        entries_df = entries_df.observe(observation, error_count, *_entry_counts())
    return entries_df.filter(has_status(readings.VALID)).select(
        *_READING_KEY, "feed", *_READING_VALUES
    )


def extract_flow_and_sediment_readings(responses: DataFrame) -> DataFrame:
    """Extract instantaneous flow, stage and elevation readings, and daily sediment readings."""
    feed = F.col("feed")
    code = F.col("parameter_code")
    is_flow = (feed == INSTANT_FEED) & code.isin(*FLOW_CODES)
    is_sediment = (feed == DAILY_FEED) & code.isin(*SEDIMENT_CODES)
    feed_responses_df = responses.filter(feed.isin(INSTANT_FEED, DAILY_FEED))
    return scan_readings(feed_responses_df).filter(is_flow | is_sediment)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome, series count and entry counts by status."""
    key_cols = ("response_id", "feed", "site_code")
    series_count = (
        F.coalesce(F.max("series_pos") + 1, F.lit(0)).cast("long").alias("series_count")
    )
    counts_df = (
        entries(responses)
        .groupBy(*key_cols, "problem")
        .agg(series_count, *_entry_counts())
    )
    outcome = _classify_outcome(F.col("valid_entries"))
    return counts_df.withColumn("problem", outcome).withColumnRenamed(
        "problem", "outcome"
    )


def summarize_parameters_by_request(responses: DataFrame) -> DataFrame:
    """Compute the count, date range, min and max of valid readings per response and parameter.

    A response with no parameters keeps one row, so its ``outcome`` is still reported.
    """
    request_cols = ("feed", "site_code", "start_date", "end_date", "parameter_list")
    has_parameter = F.isnotnull("parameter_code")
    is_valid = has_status(readings.VALID) & has_parameter
    obs_date = F.when(is_valid, F.col("obs_date"))
    reading = F.when(is_valid, F.col("reading"))
    agg_exprs = {
        "parameter_name": F.min_by(
            F.when(has_parameter, F.col("parameter_name")), "series_pos"
        ),
        "readings": F.count(reading),
        "first_date": F.min(obs_date),
        "last_date": F.max(obs_date),
        "min_reading": F.min(reading),
        "max_reading": F.max(reading),
    }
    parameters_df = (
        entries(
            responses.withColumn("parameter_list", F.array_join("parameter_codes", ","))
        )
        .groupBy("response_id", *request_cols, "problem", "parameter_code")
        .agg(*alias_columns(agg_exprs), *_entry_counts())
    )
    response_window = Window.partitionBy("response_id")
    return (
        parameters_df.withColumn(
            "outcome", _classify_outcome(F.sum("valid_entries").over(response_window))
        )
        .withColumn("codes", F.count("parameter_code").over(response_window))
        .filter(has_parameter | (F.col("codes") == 0))
        .select(*request_cols, "outcome", "parameter_code", *agg_exprs)
    )


def offered_days(responses: DataFrame) -> DataFrame:
    """Build daily records per response from each measure's last valid reading in payload order.

    Entries that produce no record are grouped into one row with a null ``obs_date``, so every
    response appears in the output with its ``problem`` and the ``year`` its request starts in.
    """
    is_valid_measure = has_status(readings.VALID) & F.col("parameter_code").isin(
        *readings.MEASURE_CODES
    )
    # Pack both positions into one long so Spark can still use hash aggregation.
    payload_position = F.shiftleft(F.col("series_pos").cast("long"), 32) + F.col(
        "value_pos"
    )
    pivoted_df = entries(responses).withColumns(
        {
            "year": F.year("start_date"),
            "obs_date": F.when(is_valid_measure, F.col("obs_date")),
            **readings.measure_pivot_columns(payload_position),
        }
    )
    key_cols = ("response_id", "year", "problem", *DAY_KEY)
    return readings.as_daily_records(
        readings.last_of_each_measure(pivoted_df, key_cols)
    )


def first_offered_days(offered: DataFrame, order: str = "response_id") -> DataFrame:
    """Deduplicate by site and date, keeping the record from the first response by id or year."""
    deduplicated_df = keep_first(offered.dropna(subset="obs_date"), DAY_KEY, order)
    return deduplicated_df.select(*DAY_KEY, *MEASURE_NAMES, "response_id")


def unusable_responses(offered: DataFrame) -> DataFrame:
    """Return the failed or malformed responses in ``offered_days`` output, with their error."""
    return offered.dropna(subset="problem").select(
        "response_id", "site_code", "problem"
    )
