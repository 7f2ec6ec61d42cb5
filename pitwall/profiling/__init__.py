"""Profiling of raw tables before a load. All profiles include duplicate and unresolved rows."""
