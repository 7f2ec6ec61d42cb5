"""Data quality checks: on raw tables before a load, and on the warehouse before and after it."""
