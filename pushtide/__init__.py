"""Batch and streaming analytics over repository activity, on Apache Spark."""

__version__ = "0.1.0"
