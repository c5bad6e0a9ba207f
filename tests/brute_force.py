"""Single-machine reference implementations of model scoring and accuracy metrics."""

import numpy as np
import pyarrow as pa

from gaugeflow.definitions import build_definition_query
from tests.comparing import run_sql


def load_model_bundles(data_dir: str) -> dict[str, dict]:
    rows = run_sql("FROM model_bundles", data_dir).to_pylist()
    return {row["model_name"]: row for row in rows}


def estimate(features: pa.Table, bundle: dict) -> np.ndarray:
    """Predict with a model bundle, clipping the standardized inputs and flooring the output at 0."""
    activations = np.column_stack([features[name] for name in bundle["feature_names"]])
    activations = np.clip(
        (activations - bundle["feature_means"]) / bundle["feature_stds"], -5, 5
    )
    for layer in bundle["layers"]:
        activations = (
            np.einsum("ri,ij->rj", activations, layer["weights"]) + layer["bias"]
        )
        if layer is not bundle["layers"][-1]:
            activations = np.where(activations < 0, 0, activations)
            if layer["gamma"] is not None:
                std = np.sqrt(np.add(layer["moving_variance"], 0.001))
                activations = (
                    layer["gamma"] * (activations - layer["moving_mean"]) / std
                    + layer["beta"]
                )
    return np.maximum(
        activations[:, 0] * bundle["target_std"] + bundle["target_mean"], 0
    )


def compute_expected_estimates(
    data_dir: str, feature_table: str, condition: str, *columns: str
) -> pa.Table:
    """Return the final model's predictions for the matching rows of a SQL-defined feature table."""
    features = run_sql(
        f"SELECT *, discharge AS actual_discharge FROM ({build_definition_query(feature_table)}) WHERE {condition}",
        data_dir,
    )
    predictions = estimate(features, load_model_bundles(data_dir)["regularized"])
    selected = features.select(["site_code", "obs_date", *columns])
    return selected.append_column("predicted_discharge", pa.array(predictions))


def r2(actual, predicted) -> float:
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    return 1 - ((predicted - actual) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
