"""Standardisation of the model inputs and target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.measures import TARGET
from gaugeflow.operators.features import INPUT_COLUMNS

# Clip standardised inputs to this many standard deviations, so a single outlier cannot dominate.
CLIP_LIMIT = 5.0


def _unpivot_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Unpivot the given columns to one row per value, with the column's position."""
    return df.select(F.posexplode(F.array(*col_names)).alias("position", "cell"))


def _double_array(values: Sequence[float]) -> Column:
    return F.expr(f"array({', '.join(f'{value!r}D' for value in values)})")


def _clip(value: Column, limit: float) -> Column:
    """Clip a non-null value to the range ``[-limit, limit]``."""
    return F.least(F.greatest(value, F.lit(-limit)), F.lit(limit))


def fit_scaler(
    train_df: DataFrame, input_cols: Sequence[str] = INPUT_COLUMNS
) -> DataFrame:
    """Compute the mean and scale of each input and of the target, whose ``input_pos`` is null.

    The scale is the population standard deviation, or 1 for a constant column.
    """
    col_names = [*input_cols, TARGET]
    position = F.col("position")
    scale = F.when(F.min("cell") < F.max("cell"), F.nullifzero(F.stddev_pop("cell")))
    return (
        _unpivot_columns(train_df, col_names)
        .groupBy(position)
        .agg(
            F.get(F.lit(col_names), position).alias("feature_name"),
            F.when(position < len(input_cols), position).alias("input_pos"),
            F.avg("cell").alias("train_mean"),
            F.coalesce(scale, F.lit(1.0)).alias("train_scale"),
        )
        .drop("position")
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler with the mean and scale of each input, in order, and the target."""

    inputs: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    target_mean: float
    target_scale: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, input_cols: Sequence[str] = INPUT_COLUMNS
    ) -> "Scaler":
        """Fit on the training data. Empty data gives an identity scaler (mean 0, scale 1)."""
        return cls.from_table(fit_scaler(train_df, input_cols), input_cols)

    @classmethod
    def from_table(
        cls, stats_df: DataFrame, input_cols: Sequence[str] = INPUT_COLUMNS
    ) -> "Scaler":
        """Load the result of ``fit_scaler``, which has one row per column."""
        stats = {
            row.feature_name: (row.train_mean, row.train_scale)
            for row in stats_df.collect()
        }
        means, scales = zip(
            *(stats.get(name, (0.0, 1.0)) for name in (*input_cols, TARGET))
        )
        return cls(tuple(input_cols), means[:-1], scales[:-1], means[-1], scales[-1])

    def features(self, clip: float = CLIP_LIMIT) -> Column:
        """Return the standardised, clipped inputs as an array column. Inputs must be non-null."""
        means = _double_array(self.means)
        scales = _double_array(self.scales)
        return F.transform(
            F.array(*self.inputs),
            lambda value, index: _clip((value - means[index]) / scales[index], clip),
        )

    def scaled_target(self) -> Column:
        """Return the standardised discharge."""
        return (F.col(TARGET) - self.target_mean) / self.target_scale

    def discharge(self, scaled: Column) -> Column:
        """Inverse-transform a standardised prediction to the original units."""
        return scaled * self.target_scale + self.target_mean


def compute_matrix_stats(
    train_df: DataFrame, scaler: Scaler, clip: float = CLIP_LIMIT
) -> DataFrame:
    """Return one row of statistics for the scaled inputs (before and after clipping) and target."""
    position = F.col("position")
    mean = F.get(_double_array([*scaler.means, scaler.target_mean]), position)
    scale = F.get(_double_array([*scaler.scales, scaler.target_scale]), position)
    scaled = (F.col("cell") - mean) / scale
    is_input = position < len(scaler.inputs)
    scaled_df = _unpivot_columns(train_df, [*scaler.inputs, TARGET]).select(
        F.when(is_input, scaled).alias("before"),
        F.when(is_input, _clip(scaled, clip)).alias("after"),
        F.when(~is_input, scaled).alias("target"),
    )
    return scaled_df.agg(
        F.count("before").alias("cells"),
        F.min("before").alias("min_before"),
        F.max("before").alias("max_before"),
        F.min("after").alias("min_after"),
        F.max("after").alias("max_after"),
        F.avg("after").alias("clipped_mean"),
        F.stddev_pop("after").alias("clipped_std"),
        F.avg("target").alias("target_mean"),
        F.stddev_pop("target").alias("target_std"),
    )
