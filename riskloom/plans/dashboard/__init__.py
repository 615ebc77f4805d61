"""Dashboard reports."""
