"""Jobs that each build one feature group over the full time series.

Statistics are fitted on the training years of the chronological split.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.measures import DAY_KEY
from gaugeflow.operators import (
    cleaning,
    climatology,
    features,
    offers,
    refresh,
    series,
    site_profile,
)
from gaugeflow.operators.keys import filter_new_rows, get_distinct_years
from gaugeflow.operators.splits import TRAIN, in_split, assign_chronological_splits
from gaugeflow.sources.history import SeriesHistory
from gaugeflow.sources.outputs import OutputFolder
from gaugeflow.sources.schemas import build_daily_schema
from gaugeflow.sources.stores import UpsertTable
from gaugeflow.sources.tables import read_daily, read_documents, read_sites
from gaugeflow.sources.workspace import materialize, staged

# Base ID for incoming records, so they sort after all stored records and then by batch number.
_INCOMING_RECORD_ID = 1 << 62


def _read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_chronological_splits(
        cleaning.get_model_rows(read_daily(spark, data_dir))
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar, season and cyclical time-of-year features for each model row."""
    df = features.with_calendar(_read_model_rows(spark, data_dir))
    return df.select(*DAY_KEY, *features.CALENDAR_COLUMNS)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site gage height lags of 1, 7, 14 and 30 rows."""
    df = series.with_lags(_read_model_rows(spark, data_dir))
    return df.select(*DAY_KEY, "gage_height", *series.LAG_COLUMNS)


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site rolling gage height statistics over the last 7, 14 and 30 rows."""
    df = series.with_rolling_stats(_read_model_rows(spark, data_dir))
    return df.select(*DAY_KEY, *series.ROLLING_COLUMNS)


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gage height slope and deltas over 1, 7, 14 and 30 rows for each model row."""
    df = series.with_deltas(
        series.with_slope(series.with_lags(_read_model_rows(spark, data_dir)))
    )
    return df.select(*DAY_KEY, *series.DELTA_COLUMNS, series.SLOPE_COLUMN)


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged and rolling water temperature and a thaw flag for each model row."""
    df = series.with_temperature(_read_model_rows(spark, data_dir))
    return df.select(*DAY_KEY, *series.TEMPERATURE_COLUMNS)


def climatology_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gage height climatology per site and day of year."""
    return climatology.fit_climatology(
        _read_model_rows(spark, data_dir).filter(in_split(TRAIN))
    )


def climate_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site's day-of-year gage height climatology and anomaly for each model row."""
    df = climatology.with_climatology(
        _read_model_rows(spark, data_dir), in_split(TRAIN)
    )
    feature_columns = (*climatology.CLIMATE_COLUMNS, *climatology.ANOMALY_COLUMNS)
    return df.select(*DAY_KEY, "gage_height", *feature_columns)


def site_profile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each site's profile: gage height statistics, elevation, location and seasonality."""
    train_df = _read_model_rows(spark, data_dir).filter(in_split(TRAIN))
    profiles, _ = site_profile.fit_site_profiles(train_df, read_sites(spark, data_dir))
    return profiles


def site_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the site profile and distance from the split centroid to each row assigned to a split."""
    df = materialize(_read_model_rows(spark, data_dir).dropna(subset="split"))
    profiles, centroids = site_profile.fit_site_profiles(
        df, read_sites(spark, data_dir)
    )
    return site_profile.attach_site_profile(
        df, profiles, centroids, F.col("split")
    ).select(
        *DAY_KEY, "split", *site_profile.PROFILE_COLUMNS, *site_profile.LOCATION_COLUMNS
    )


def site_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each model row's site as its mean gage height in the training set."""
    df = site_profile.with_site_encoding(
        _read_model_rows(spark, data_dir), in_split(TRAIN)
    )
    return df.select(*DAY_KEY, site_profile.ENCODING_COLUMN)


def _upsert_features(
    history: SeriesHistory, table: UpsertTable, cleaned_df: DataFrame
) -> None:
    """Upsert the features affected by the cleaned records, without materializing a result."""
    with history.absorb(cleaned_df, history.next_batch()) as context_df:
        affected_df = refresh.compute_affected_features(context_df).withColumn(
            "withdrawn", ~F.col("modelled")
        )
        table.upsert(affected_df.select(*DAY_KEY, *series.GAGE_COLUMNS, "withdrawn"))


def _upsert_and_return_features(
    history: SeriesHistory, table: UpsertTable, cleaned_df: DataFrame
) -> DataFrame:
    """Upsert the features affected by the cleaned records, and return the inserts and updates."""
    change_type = (
        F.when(F.col("changed"), "inserted").otherwise("updated").alias("change")
    )
    is_withdrawn = (~F.col("modelled")).alias("withdrawn")
    with history.absorb(cleaned_df, history.next_batch()) as context_df:
        affected_df = refresh.compute_affected_features(context_df)
        changes_df = materialize(
            affected_df.select(
                *DAY_KEY, change_type, *series.GAGE_COLUMNS, is_withdrawn
            )
        )
        table.upsert(changes_df.drop("change"))
    return changes_df.filter("NOT withdrawn").drop("withdrawn")


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored lag, rolling and trend features after a load.

    The first run builds ``series_features`` from the daily records. Later runs pick up any
    site-day not yet processed, whether incoming or already stored. Only the new rows and up to 30
    rows following each are written, and they are returned as ``inserted`` or ``updated``.
    """
    table_name = "series_features"
    output = OutputFolder(spark, output_dir)
    table = UpsertTable(
        output, table_name, build_daily_schema(*series.GAGE_COLUMNS), DAY_KEY
    )
    history = SeriesHistory(output, table_name)
    daily_df = read_daily(spark, data_dir)
    processed_range = output.last_report(f"{table_name}_ids") or {
        "lowest": None,
        "highest": None,
    }
    is_processed = F.col("id").between(
        processed_range["lowest"], processed_range["highest"]
    )
    unprocessed_df = (
        daily_df
        if processed_range["lowest"] is None
        else daily_df.filter(~is_processed)
    )
    id_range_df = unprocessed_df.agg(
        F.least(F.min("id"), F.lit(processed_range["lowest"])).alias("lowest"),
        F.greatest(F.max("id"), F.lit(processed_range["highest"])).alias("highest"),
    )
    stored_df = cleaning.clean_daily_records(unprocessed_df)
    if history.was_stopped():
        _upsert_features(history, table, stored_df.limit(0))
    if history.next_batch() == 0:
        _upsert_features(history, table, stored_df)
        stored_df = stored_df.limit(0)

    validated_df = offers.check_offers(read_documents(spark, data_dir, "daily_offers"))
    with staged(
        offers.first_sound_offers(validated_df).drop("offer_id")
    ) as incoming_df:
        new_df = filter_new_rows(
            incoming_df,
            read_daily(spark, data_dir, get_distinct_years(incoming_df)),
            DAY_KEY,
        )
        new_df = new_df.withColumn(
            "id", F.lit(_INCOMING_RECORD_ID + history.next_batch())
        )
        with staged(
            stored_df.unionByName(cleaning.clean_daily_records(new_df))
        ) as batch_df:
            changes_df = _upsert_and_return_features(
                history, table, history.unknown(batch_df)
            )
    output.report(f"{table_name}_ids", id_range_df.first().asDict())
    return changes_df
