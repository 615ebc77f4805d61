"""Batch jobs that write their results: ingestion, publishing, training, reporting, maintenance."""
