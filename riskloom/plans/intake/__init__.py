"""File and message ingestion."""
