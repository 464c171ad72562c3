"""Price-series features, direction models and signal evaluation on Apache Spark."""

__version__ = "0.1.0"
