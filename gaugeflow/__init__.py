"""River-gauge time series on Spark: ingest, clean, build features, train and evaluate."""

__version__ = "0.1.0"
