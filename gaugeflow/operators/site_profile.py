"""Site-level features: training set statistics and location within the gauge network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.dates import cyclical_encoding
from gaugeflow.operators.frames import alias_columns
from gaugeflow.operators.splits import SPLITS, TRAIN, in_split

PROFILE_COLUMNS = (
    "site_gage_height_mean",
    "site_gage_height_std",
    "site_gage_height_min",
    "site_gage_height_max",
    "site_elevation",
    "site_latitude",
    "site_longitude",
    "site_gage_height_seasonality",
)
LOCATION_COLUMNS = (
    "latitude_sine",
    "latitude_cosine",
    "longitude_sine",
    "longitude_cosine",
    "distance_from_centroid",
)
ENCODING_COLUMN = "encoded_site_code"

_COORDINATE_COLUMNS = ("latitude", "longitude")


def _summarize_sites(split_df: DataFrame) -> DataFrame:
    """Compute training statistics and per-split row counts for each site with training rows.

    Rows are aggregated once by calendar month; the monthly aggregates are then merged per site.
    """
    is_training = in_split(TRAIN)
    train_height = F.when(is_training, F.col("gage_height"))
    elevation_date = F.when(
        is_training & F.isnotnull("stream_elevation"), F.col("obs_date")
    )
    by_month = split_df.filter(F.isnotnull("site_code")).groupBy(
        "site_code", F.month("obs_date")
    )
    monthly_df = by_month.agg(
        *(F.count_if(in_split(split)).alias(split) for split in SPLITS),
        F.avg(train_height).alias("mean"),
        F.var_pop(train_height).alias("variance"),
        F.min(train_height).alias("lowest"),
        F.max(train_height).alias("highest"),
        F.min(elevation_date).alias("elevation_day"),
        F.min_by("stream_elevation", elevation_date).alias("elevation"),
    )
    site_window = Window.partitionBy("site_code")
    train_count = F.col(TRAIN)
    site_mean = F.try_divide(
        F.sum(train_count * F.col("mean")).over(site_window),
        F.sum(train_count).over(site_window),
    )
    sum_of_squares = F.sum(train_count * F.expr("variance + pow(mean - site_mean, 2)"))
    agg_exprs = {
        "site_gage_height_mean": F.max("site_mean"),
        "site_gage_height_std": F.sqrt(
            F.try_divide(sum_of_squares, F.sum(train_count) - 1)
        ),
        "site_gage_height_min": F.min("lowest"),
        "site_gage_height_max": F.max("highest"),
        "site_elevation": F.min_by("elevation", "elevation_day"),
        "site_gage_height_seasonality": F.stddev_samp("mean"),
        **{split: F.sum(split) for split in SPLITS},
    }
    # Catalyst does not prune columns below a generator, so all consumers reuse one shuffle.
    inlined_stats = F.inline(F.array(F.struct(*alias_columns(agg_exprs))))
    by_site = monthly_df.withColumn("site_mean", site_mean).groupBy("site_code")
    return by_site.agg(inlined_stats).filter(train_count > 0)


def fit_site_profiles(
    split_df: DataFrame, sites_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute site profiles and centroids in one scan of rows that have a ``split`` column.

    A profile holds a site's training gage height statistics, first non-null elevation, standard
    deviation of monthly means, and coordinates. The centroids are a single row mapping each split
    to the mean coordinates of its rows. Both include only sites with training rows.
    """
    coordinates_df = sites_df.selectExpr(
        "site_code", *[f"{axis} AS site_{axis}" for axis in _COORDINATE_COLUMNS]
    )
    summary_df = _summarize_sites(split_df).join(coordinates_df, "site_code", "left")

    def weighted_mean(split: str, axis: str) -> Column:
        weight = F.col(split)
        coord = F.col(f"site_{axis}")
        return F.try_divide(
            F.sum(weight * coord), F.sum(F.when(coord.isNotNull(), weight))
        ).alias(axis)

    means = (
        F.struct(*(weighted_mean(split, axis) for axis in _COORDINATE_COLUMNS))
        for split in SPLITS
    )
    centroids = F.map_from_arrays(F.lit(list(SPLITS)), F.array(*means))
    return summary_df.select("site_code", *PROFILE_COLUMNS), summary_df.agg(
        centroids.alias("centroids")
    )


def attach_site_profile(
    df: DataFrame,
    profile_df: DataFrame,
    centroids_df: DataFrame,
    centroid_split: Column,
) -> DataFrame:
    """Add the site profile, encoding and location features, using ``centroid_split``'s centroid.

    The profile table grows with the number of sites, so Spark decides whether to broadcast it.
    """
    site_features = {ENCODING_COLUMN: F.col("site_gage_height_mean")}
    for axis in _COORDINATE_COLUMNS:
        site_features |= cyclical_encoding(axis, F.radians(f"site_{axis}"))
    offsets = [
        F.expr(f"site_{axis} - _centroid.{axis}") for axis in _COORDINATE_COLUMNS
    ]
    return (
        df.join(profile_df.withColumns(site_features), "site_code", "left")
        .withColumn(
            "_centroid", F.try_element_at(centroids_df.scalar(), centroid_split)
        )
        .withColumn("distance_from_centroid", F.hypot(*offsets))
        .drop("_centroid")
    )


def with_site_encoding(df: DataFrame, is_training: Column) -> DataFrame:
    """Encode each site as its mean training gage height, without building a full profile."""
    train_mean = F.avg(F.when(is_training, F.col("gage_height")))
    return df.withColumn(
        ENCODING_COLUMN, train_mean.over(Window.partitionBy("site_code"))
    )
