"""Statistical and machine learning models of race outcomes."""
