"""Structured Streaming jobs that incrementally update stored tables.

Late-arriving rows are never dropped. The final tables are independent of arrival order, micro-batch
boundaries and restarts.
"""
