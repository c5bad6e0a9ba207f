"""Convert user orders into water service API requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.dates import year_end, year_start
from gaugeflow.measures import FLOW_CODES, SEDIMENT_CODES
from gaugeflow.operators.payloads import DAILY_FEED, INSTANT_FEED
from gaugeflow.operators.readings import MEASURE_CODES

LISTING = "listing"

# The (feed, parameter codes) to request for each kind of site order. None requests all parameters.
FEEDS_BY_ORDER_KIND = {
    "standard": [(INSTANT_FEED, list(MEASURE_CODES))],
    "complete": [(INSTANT_FEED, list(FLOW_CODES)), (DAILY_FEED, list(SEDIMENT_CODES))],
    "parameters": [(INSTANT_FEED, None)],
}


def build_listing_requests(orders_df: DataFrame) -> DataFrame:
    """Build one request per listing order. Earlier orders get a lower ``priority`` value."""
    return orders_df.filter(F.col("kind") == LISTING).selectExpr(
        "subject AS state_code", "start_date", "end_date", "order_id AS priority"
    )


def build_site_requests(orders_df: DataFrame) -> DataFrame:
    """Expand each site order into one or two requests. Other kinds of order are dropped."""

    def build_request(feed: str, codes: list[str] | None) -> Column:
        parameter_codes = F.lit(codes).cast("array<string>").alias("parameter_codes")
        return F.struct(F.lit(feed).alias("feed"), parameter_codes)

    requests_by_kind = [
        F.when(
            F.col("kind") == kind,
            F.array(*[build_request(*spec) for spec in request_specs]),
        )
        for kind, request_specs in FEEDS_BY_ORDER_KIND.items()
    ]
    return orders_df.select(
        "*", F.inline(F.coalesce(*requests_by_kind))
    ).withColumnsRenamed({"subject": "site_code", "order_id": "priority"})


def build_yearly_requests(
    sites_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build one request per site and year for the five measures, prioritising earlier years."""
    year = F.explode(F.sequence(F.lit(first_year), F.lit(last_year), F.lit(1))).alias(
        "order_id"
    )
    orders_df = sites_df.selectExpr(
        "site_code AS subject", "'standard' AS kind"
    ).select("*", year)
    date_cols = {
        "start_date": year_start(F.col("order_id")),
        "end_date": year_end(F.col("order_id")),
    }
    return build_site_requests(orders_df.withColumns(date_cols))
