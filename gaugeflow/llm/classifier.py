"""A two-layer network for binary classification, with temperature scaling (Guo et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
CALIBRATION_FOLDS = 3


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    weights: Sequence[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _train(
    inputs: np.ndarray, labels: np.ndarray, hidden_units: int, steps: int, seed: int
) -> list[np.ndarray]:
    """Minimize cross-entropy with Adam and learning rate decay. Empty input gives zero logits."""
    rng = np.random.default_rng(seed)
    w1 = rng.normal(0, 0.1, (inputs.shape[1], hidden_units))
    weights = [w1, np.full(hidden_units, 0.1), np.zeros(hidden_units), np.zeros(1)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        learning_rate = 2 * LEARNING_RATE * (1 - step / (steps + 1))
        batch = rng.integers(len(labels), size=BATCH_ROWS)
        hidden, logits = _forward(weights, inputs[batch])
        d_logits = (_sigmoid(logits) - labels[batch]) / BATCH_ROWS
        d_hidden = np.outer(d_logits, weights[2]) * (hidden > 0)
        grads = (
            inputs[batch].T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ hidden,
            d_logits.sum(),
        )
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            grad = grad + WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            denominator = np.sqrt(v / (1 - 0.999**step)) + 1e-8
            param -= learning_rate * m / (1 - 0.9**step) / denominator
    return weights


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature between 1/8 and 8 that minimizes the log loss.

    Labels are smoothed as in Platt (1999) to avoid overconfidence on a perfectly classified sample.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        negatives + 2
    )

    def loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).sum()

    return float(min(np.geomspace(1 / 8, 8, 97), key=loss))


@dataclass(frozen=True)
class Classifier:
    """A fitted classifier: feature standardization parameters, network weights and temperature."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Sequence[np.ndarray]
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row."""
        _, logits = _forward(self.weights, (features - self.centre) / self.scale)
        return _sigmoid(logits / self.temperature)


def fit_classifier(
    features: np.ndarray,
    labels: np.ndarray,
    group_sizes: Sequence[int],
    hidden_units: int = 32,
    steps: int = 500,
    seed: int = 0,
) -> Classifier:
    """Fit the network on all rows, and calibrate its temperature on out-of-fold logits.

    ``group_sizes`` gives the number of features in each feature group. Each group is scaled to a
    total variance of 1, so that large groups do not dominate small ones.
    """
    count = max(len(labels), 1)
    mean = features.sum(axis=0) / count
    variances = np.split(
        ((features - mean) ** 2).sum(axis=0) / count, np.cumsum(group_sizes)[:-1]
    )
    scale = np.repeat(
        [max(np.sqrt(group.sum()), 1e-2) for group in variances], group_sizes
    )
    inputs = (features - mean) / scale

    oof_logits = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        holdout_mask = np.arange(len(labels)) % CALIBRATION_FOLDS == fold
        weights = _train(
            inputs[~holdout_mask], labels[~holdout_mask], hidden_units, steps, seed
        )
        oof_logits[holdout_mask] = _forward(weights, inputs[holdout_mask])[1]
    weights = _train(inputs, labels, hidden_units, steps, seed)
    return Classifier(mean, scale, weights, fit_temperature(oof_logits, labels))
