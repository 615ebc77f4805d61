"""Feature profiling and preprocessing for the labelled table."""
