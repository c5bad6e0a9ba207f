"""Per-row prediction errors, aggregate accuracy metrics, and flow magnitude bins."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

ACTUAL = "actual_discharge"
PREDICTED = "predicted_discharge"

# Exclusive lower bound of each bin, in cubic feet per second (cfs). Zero-flow days have no bin.
MAGNITUDE_BINS = {"0-100": 0, "100-500": 100, "500-1K": 500, "1K-5K": 1000, ">5K": 5000}


def error_columns() -> dict[str, Column]:
    """Return per-row error columns. Adding 1 cfs keeps the percentage finite on zero-flow days."""
    actual = F.col(ACTUAL)
    predicted = F.col(PREDICTED)
    error = predicted - actual
    return {
        "error": error,
        "abs_error": F.abs(error),
        "pct_error": F.try_divide(100 * error, actual + 1),
        "residual": actual - predicted,
    }


def magnitude_bin(discharge: Column) -> Column:
    """Return the magnitude bin label for a discharge. Upper bounds are inclusive."""
    bins_desc = reversed(MAGNITUDE_BINS.items())
    return F.coalesce(
        *[F.when(discharge > lower_bound, label) for label, lower_bound in bins_desc]
    )


def accuracy_metrics(
    *metrics: str,
    actual: str = ACTUAL,
    predicted: str = PREDICTED,
    prefix: str = "",
    window: WindowSpec | None = None,
) -> list[Column]:
    """Return aggregates named ``<prefix><metric>``, for ``agg`` or, with a window, for ``select``.

    Supported metrics are ``samples``, ``mean_error``, ``mse``, ``rmse``, ``mae`` and ``r2``.
    ``r2`` is null for fewer than two samples. If the actual value is constant, it is 1 when every
    prediction is exact and 0 otherwise.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    error = F.col(predicted) - F.col(actual)
    n_samples = apply_window(F.count(error))
    mse = apply_window(F.avg(error * error))
    mae = apply_window(F.avg(F.abs(error)))
    has_variance = apply_window(F.min(actual)) < apply_window(F.max(actual))
    r2 = 1 - F.try_divide(mse, apply_window(F.var_pop(actual)))
    metric_exprs = {
        "samples": n_samples,
        "mean_error": apply_window(F.avg(error)),
        "mse": mse,
        "rmse": F.sqrt(mse),
        "mae": mae,
        "r2": F.when(
            n_samples >= 2, F.when(has_variance, r2).when(mae == 0, 1.0).otherwise(0.0)
        ),
    }
    return [metric_exprs[metric].alias(prefix + metric) for metric in metrics]
