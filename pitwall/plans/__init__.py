"""End-to-end batch jobs for ingestion, storage, validation and reporting."""
