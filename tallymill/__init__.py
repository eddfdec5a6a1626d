"""Batch, streaming and model-fitting jobs for sales, weather, text and point data on Apache Spark."""

__version__ = "0.1.0"
