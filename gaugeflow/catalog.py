"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeflow.plans import (
    cleaning,
    collection,
    end_to_end,
    evaluation,
    extracts,
    features,
    feeds,
    loading,
    preparation,
    profiling,
    scoring,
    training,
)
from gaugeflow.streaming import ingest, modelling, readings

_MODULES = (
    feeds,
    collection,
    loading,
    extracts,
    profiling,
    cleaning,
    features,
    preparation,
    training,
    scoring,
    evaluation,
    end_to_end,
    ingest,
    readings,
    modelling,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
