"""Explicit schemas for the input tables and the JSON documents they contain."""

from gaugeflow.measures import MEASURE_NAMES


def build_daily_schema(*measurements: str) -> str:
    """Build a DDL schema with the site and date keys and one double column per measurement."""
    return ", ".join(
        ["site_code string, obs_date date", *(f"{m} double" for m in measurements)]
    )


DAILY_RECORD_SCHEMA = build_daily_schema(*MEASURE_NAMES)

_REQUEST_RANGE_FIELDS = "start_date date, end_date date"
_RESPONSE_FIELDS = "fetched_at timestamp, http_status int, body string"
_LAYER_SCHEMA = (
    "struct<weights array<array<double>>, bias array<double>, gamma array<double>,"
    " beta array<double>, moving_mean array<double>, moving_variance array<double>>"
)

TABLE_SCHEMAS = {
    "state_listings": f"listing_id bigint, state_code string, {_REQUEST_RANGE_FIELDS}, {_RESPONSE_FIELDS}",
    "feed_responses": (
        f"response_id bigint, feed string, site_code string, {_REQUEST_RANGE_FIELDS},"
        f" parameter_codes array<string>, {_RESPONSE_FIELDS}"
    ),
    "gauge_readings": (
        "reading_id bigint, site_code string, date_time string, parameter_code string,"
        " parameter_name string, value_text string, received_at timestamp"
    ),
    "daily_offers": "offer_id bigint, batch_id bigint, offered_at timestamp, record_json string",
    "site_locations": (
        "site_code string, site_name string, latitude double, longitude double, state_code string"
    ),
    "water_daily": f"id bigint, {DAILY_RECORD_SCHEMA}",
    "flow_estimates": build_daily_schema("actual_discharge", "predicted_discharge"),
    "fetch_orders": f"order_id bigint, kind string, subject string, {_REQUEST_RANGE_FIELDS}",
    "service_replies": (
        f"reply_id bigint, feed string, subject string, {_REQUEST_RANGE_FIELDS}, parameter_list string,"
        " http_status int, body string"
    ),
    "model_bundles": (
        "model_name string, feature_names array<string>, feature_means array<double>,"
        " feature_stds array<double>, target_mean double, target_std double,"
        f" layers array<{_LAYER_SCHEMA}>"
    ),
}

# Fields of a single time series in a water service response body.
SERIES_SITE = (
    "sourceInfo struct<siteName string, siteCode array<struct<value string>>,"
    " geoLocation struct<geogLocation struct<latitude double, longitude double>>>"
)
SERIES_VARIABLE = "variable struct<variableCode array<struct<value string>>, variableDescription string>"
SERIES_VALUES = (
    "`values` array<struct<value array<struct<value string, dateTime string>>>>"
)


def build_response_body_schema(*series_fields: str) -> str:
    """Build a response body schema with only these series fields. The parser skips all others."""
    return f"struct<value struct<timeSeries array<struct<{', '.join(series_fields)}>>>>"


# Incoming record fields are parsed as variants, which preserve what typed fields would lose:
# whether a key is missing or null, and whether a value is a JSON string or a number.
RECORD_FIELDS = ("site_code", "date", *MEASURE_NAMES)
INCOMING_RECORD_SCHEMA = (
    "struct<" + ", ".join(f"`{name}` variant" for name in RECORD_FIELDS) + ">"
)
