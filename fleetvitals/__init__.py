"""Spark-based health checks for a fleet of database servers, from raw diagnostic exports to report data."""

__version__ = "0.1.0"
