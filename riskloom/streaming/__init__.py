"""Structured Streaming jobs for fraud detection and monitoring."""
