"""Data sources and sinks: tables, CSV files, topics, directories and databases."""
