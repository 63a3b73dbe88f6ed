"""Incremental ingestion of the application log."""
