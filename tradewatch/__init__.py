"""Ingest, validate and score market trades for anomalies on Apache Spark."""

__version__ = "0.1.0"
