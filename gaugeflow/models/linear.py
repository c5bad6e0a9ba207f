"""Ridge regression baseline, trained on the same features as the networks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.models import network
from gaugeflow.models.bundle import ModelBundle
from gaugeflow.models.summing import tree_sum
from gaugeflow.operators.scaling import CLIP_LIMIT, Scaler
from gaugeflow.sources.workspace import create_literal_df

PENALTY = 0.01


def fit_ridge(
    train_df: DataFrame, scaler: Scaler, penalty: float = PENALTY
) -> ModelBundle:
    """Minimise the mean squared error plus ``penalty`` times the sum of the squared weights.

    Computes the Gram matrix in one pass and solves the normal equations exactly. The L2 penalty
    makes the solution unique even though some features are duplicates. The result is a network
    without hidden layers, which is saved and scored like any other.
    """
    means, scales = scaler.means, scaler.scales

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        *inputs, target = batch.columns
        scaled = network.standardize(np.column_stack(inputs), means, scales, CLIP_LIMIT)
        augmented = np.column_stack([scaled, np.ones(len(scaled)), target])
        return (augmented.T @ augmented).ravel()

    df = train_df.select(*scaler.inputs, scaler.scaled_target().alias("target"))
    if df.isEmpty():
        raise ValueError("there are no train rows")
    gram = tree_sum(df, compute_gram_matrix, df.rdd.getNumPartitions()).reshape(
        len(means) + 2, -1
    )
    moments = gram / gram[-2, -2]
    penalty_matrix = np.diag([penalty] * len(means) + [0.0])
    solution = np.linalg.solve(moments[:-1, :-1] + penalty_matrix, moments[:-1, -1])
    return ModelBundle(
        "linear", scaler, [{"weights": solution[:-1, None], "bias": solution[-1:]}]
    )


def get_coefficients(spark: SparkSession, model: ModelBundle) -> DataFrame:
    """Return a linear model's weights by feature name, including the intercept."""
    (layer,) = model.layers
    names = (*model.scaler.inputs, "intercept")
    weights = (*layer["weights"][:, 0], *layer["bias"])
    records = [
        {"feature_name": name, "weight": weight} for name, weight in zip(names, weights)
    ]
    return create_literal_df(spark, records, "feature_name string, weight double")
