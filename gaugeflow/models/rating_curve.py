"""Per-site rating curves, the standard hydrological model of discharge from gage height."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.measures import TARGET


def fit_curves(train_df: DataFrame) -> DataFrame:
    """Fit the power law ``discharge = exp(log_factor) * gage_height ** exponent`` for each site.

    Uses log-log least squares on days with positive discharge and gage height. Sites with fewer
    than two distinct heights on those days are dropped.
    """
    log_discharge = F.log(TARGET)
    log_height = F.log("gage_height")
    return (
        train_df.filter((F.col(TARGET) > 0) & (F.col("gage_height") > 0))
        .groupBy("site_code")
        .agg(
            F.count("*").alias("observations"),
            F.regr_intercept(log_discharge, log_height).alias("log_factor"),
            F.regr_slope(log_discharge, log_height).alias("exponent"),
        )
        .dropna(subset="exponent")
    )


def estimate() -> Column:
    """Predict discharge for a row joined to its site's curve. A gage height of 0 gives 0."""
    discharge = F.exp(F.col("log_factor") + F.col("exponent") * F.log("gage_height"))
    return F.when(F.isnotnull("exponent"), F.coalesce(discharge, F.lit(0.0)))
