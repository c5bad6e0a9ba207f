"""Discharge models: distributed training, saved bundles and scoring."""

from pyspark import cloudpickle
