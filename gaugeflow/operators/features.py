"""Build the feature table of 58 model inputs and handle missing values.

No input is derived from discharge, which is the prediction target.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.dates import calendar_parts, yearly_cyclical_features
from gaugeflow.functions.numbers import rounded_percent
from gaugeflow.measures import DAY_KEY, MEASURE_NAMES, SITE_KEY
from gaugeflow.operators import climatology, series, site_profile
from gaugeflow.operators.cleaning import with_location
from gaugeflow.operators.frames import prevent_pruning
from gaugeflow.operators.splits import TRAIN, SplitStrategy, in_split
from gaugeflow.sources.sizing import repartition_by_site

CALENDAR_PARTS = (
    "year",
    "month",
    "day_of_year",
    "day_of_week",
    "week_of_year",
    "season",
)
CALENDAR_COLUMNS = (
    *CALENDAR_PARTS,
    "day_of_year_sine",
    "day_of_year_cosine",
    "month_sine",
    "month_cosine",
)
DERIVED_COLUMNS = (
    *CALENDAR_COLUMNS,
    *series.GAGE_COLUMNS,
    *climatology.CLIMATE_COLUMNS,
    *climatology.ANOMALY_COLUMNS,
    *site_profile.PROFILE_COLUMNS,
    *site_profile.LOCATION_COLUMNS,
    *series.TEMPERATURE_COLUMNS,
    site_profile.ENCODING_COLUMN,
)
INPUT_COLUMNS = ("gage_height", "stream_elevation", *DERIVED_COLUMNS)
TABLE_COLUMNS = (
    *DAY_KEY,
    *MEASURE_NAMES,
    "latitude",
    "longitude",
    "state_code",
    *DERIVED_COLUMNS,
)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add calendar features and their yearly cyclical encodings."""
    obs_date = F.col("obs_date")
    return df.withColumns(calendar_parts(obs_date) | yearly_cyclical_features(obs_date))


def create_features(
    split_df: DataFrame,
    sites_df: DataFrame,
    *,
    per_split: bool = True,
    unread: Sequence[str] = (),
) -> DataFrame:
    """Add all derived features to cleaned rows that have a ``split`` column.

    Statistics are fitted on training rows only. With ``per_split``, time series features and the
    centroid are computed separately for each split. Otherwise the series span all rows and the
    training centroid is used, as in scoring.

    Rows are shuffled once, by site, while still narrow, and every window and join reuses that
    partitioning. The site profile reuses the same shuffle: with a site's rows co-located, it
    shuffles at most twelve rows per site instead of one wide row per day. The shared shuffle
    includes all columns, but Spark may prune those listed in ``unread``.
    """
    is_training = in_split(TRAIN)
    series_key = SITE_KEY
    centroid_split = F.lit(TRAIN)
    if per_split:
        series_key = (*SITE_KEY, "split")
        centroid_split = F.col("split")
    partitioned_df = repartition_by_site(split_df)
    profile_df, centroids_df = site_profile.fit_site_profiles(
        prevent_pruning(partitioned_df, *unread), sites_df
    )

    df = climatology.with_climatology(
        prevent_pruning(partitioned_df, *SITE_KEY, *unread), is_training
    )
    df = series.with_series_features(df, series_key)
    return with_calendar(
        site_profile.attach_site_profile(df, profile_df, centroids_df, centroid_split)
    )


def create_unsplit_features(
    df: DataFrame, sites_df: DataFrame, unread: Sequence[str] = ()
) -> DataFrame:
    """Add all derived features using statistics fitted on all rows, including later years."""
    train_df = df.withColumn("split", F.lit(TRAIN))
    return create_features(train_df, sites_df, per_split=False, unread=unread).drop(
        "split"
    )


class TrainingStatistics(NamedTuple):
    """Statistics fitted on the training split, reused to build features for new data."""

    climate: DataFrame
    profile: DataFrame
    centroids: DataFrame

    @classmethod
    def fit(cls, split_df: DataFrame, sites_df: DataFrame) -> "TrainingStatistics":
        train_df = split_df.filter(in_split(TRAIN))
        return cls(
            climatology.fit_climatology(train_df),
            *site_profile.fit_site_profiles(train_df, sites_df),
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Add all derived features except the time series features."""
        df = with_calendar(climatology.attach_climatology(df, self.climate))
        return site_profile.attach_site_profile(
            df, self.profile, self.centroids, F.lit(TRAIN)
        )


def has_history() -> Column:
    """Check whether a row has the required lag features. False for a series' first seven rows."""
    return F.isnotnull("gage_height_lag_1") & F.isnotnull("gage_height_lag_7")


def fill_missing_inputs(features_df: DataFrame) -> DataFrame:
    """Fill null model inputs with 0."""
    # ``fillna`` also checks for NaN, making the generated code for 58 columns too long for the JIT.
    return features_df.withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in INPUT_COLUMNS}
    )


def handle_missing(features_df: DataFrame) -> DataFrame:
    """Drop rows without the required lag features and fill the remaining null inputs with 0."""
    return fill_missing_inputs(features_df.filter(has_history()))


def build_split_features(
    df: DataFrame, sites_df: DataFrame, strategy: SplitStrategy = SplitStrategy()
) -> DataFrame:
    """Build train, validation and test features from model rows, leaving nulls unfilled."""
    return create_features(strategy.label(df).dropna(subset="split"), sites_df)


def build_complete_features(
    split_df: DataFrame, sites_df: DataFrame, unread: Sequence[str] = ()
) -> DataFrame:
    """Build null-free features for training and evaluation from rows with a ``split``."""
    return handle_missing(
        create_features(split_df.dropna(subset="split"), sites_df, unread=unread)
    )


def build_training_rows(
    df: DataFrame, sites_df: DataFrame, strategy: SplitStrategy = SplitStrategy()
) -> DataFrame:
    """Assign model rows to splits and build null-free features for training and evaluation."""
    return build_complete_features(strategy.label(df), sites_df)


def as_feature_table(features_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Conform features to the table schema: daily record, site location and derived columns."""
    split_columns = ["split"] if "split" in features_df.columns else []
    return with_location(features_df, sites_df).select(*TABLE_COLUMNS, *split_columns)


def _null_input_names() -> Column:
    """Return an array of the names of a row's null inputs."""
    null_names_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in INPUT_COLUMNS
    )
    return F.expr(f"array_compact(array({null_names_sql}))")


def profile_nulls(features_df: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` inputs by null count for each split."""
    rank_window = Window.partitionBy("split").orderBy(
        F.desc("missing_rows"), "feature_name"
    )
    return (
        features_df.select(
            "split", F.explode(_null_input_names()).alias("feature_name")
        )
        .groupBy("split", "feature_name")
        .agg(F.count("*").alias("missing_rows"))
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= limit)
        .select("split", "rank_no", "feature_name", "missing_rows")
    )


def summarize_row_loss(features_df: DataFrame) -> DataFrame:
    """Count the rows and sites that ``handle_missing`` drops and the nulls it fills, per split."""
    is_retained = has_history()
    site_counts_df = features_df.groupBy("site_code", "split").agg(
        F.count("*").alias("rows"),
        F.count_if(is_retained).alias("kept"),
        F.sum(
            F.when(is_retained, F.array_size(_null_input_names())).otherwise(0)
        ).alias("filled"),
    )
    rows_before = F.sum("rows")
    rows_after = F.sum("kept")
    return site_counts_df.groupBy("split").agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_dropped"),
        rows_after.alias("rows_after"),
        rounded_percent(rows_before - rows_after, rows_before).alias("dropped_pct"),
        F.count_if(F.col("kept") == 0).alias("sites_lost"),
        F.sum("filled").alias("cells_filled"),
    )
