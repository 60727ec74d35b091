"""Retail sales warehouse, data quality checks and revenue forecasts on Apache Spark."""

__version__ = "0.1.0"
