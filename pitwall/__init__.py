"""Pitwall: a motor-racing data warehouse on Apache Spark, with ETL, quality checks and reports."""

__version__ = "0.1.0"
