"""Ingestion, validation, reporting and alerting for HTTP request logs with Apache Spark."""

__version__ = "0.1.0"
