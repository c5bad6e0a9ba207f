"""Feature importance for a network, measured by masking each feature with its training mean."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.measures import TARGET
from gaugeflow.models import network
from gaugeflow.models.bundle import ModelBundle
from gaugeflow.sources.workspace import create_literal_df

_PARTIAL_SUMS_SCHEMA = (
    "feature_name string, samples bigint, base double, masked double, change double"
)


def compute_masking_effects(
    df: DataFrame, bundle: ModelBundle, clip_limit: float | None, floor_at_zero: bool
) -> DataFrame:
    """Return the baseline RMSE, masked RMSE and mean absolute prediction change per feature.

    Each batch is scored under all masks on its executor, so only a few partial sums per feature
    are shuffled.
    """
    layers = bundle.layers
    feature_names = list(bundle.scaler.inputs)
    means = bundle.scaler.means
    scales = bundle.scaler.scales
    target_mean = bundle.scaler.target_mean
    target_scale = bundle.scaler.target_scale

    def predict_discharge(scaled: np.ndarray) -> np.ndarray:
        discharge = (
            network.predict_masked(layers, scaled).T * target_scale + target_mean
        )
        return np.maximum(discharge, 0) if floor_at_zero else discharge

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch[name] for name in feature_names])
            scaled = network.standardize(values, means, scales, clip_limit)
            actual = batch[TARGET].to_numpy()
            predictions = predict_discharge(scaled)
            masked = predictions[:-1]
            baseline = predictions[-1]
            yield pa.record_batch(
                {
                    "feature_name": feature_names,
                    "samples": np.full(len(feature_names), len(actual)),
                    "base": np.full(
                        len(feature_names), ((baseline - actual) ** 2).sum()
                    ),
                    "masked": ((masked - actual) ** 2).sum(axis=1),
                    "change": np.abs(masked - baseline).sum(axis=1),
                }
            )

    placeholder_rows = [{"feature_name": name, "samples": 0} for name in feature_names]
    sums_df = df.select(TARGET, *feature_names).mapInArrow(
        compute_partial_sums, _PARTIAL_SUMS_SCHEMA
    )
    sums_df = sums_df.union(
        create_literal_df(df.sparkSession, placeholder_rows, _PARTIAL_SUMS_SCHEMA)
    )
    sample_count = F.sum("samples")
    base_rmse, masked_rmse = (
        F.sqrt(F.try_divide(F.sum(name), sample_count)) for name in ("base", "masked")
    )
    return sums_df.groupBy("feature_name").agg(
        sample_count.alias("samples"),
        base_rmse.alias("base_rmse"),
        masked_rmse.alias("masked_rmse"),
        (masked_rmse - base_rmse).alias("rmse_increase"),
        F.try_divide(F.sum("change"), sample_count).alias("mean_abs_change"),
    )
