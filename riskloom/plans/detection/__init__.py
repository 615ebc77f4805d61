"""Streaming and batch payment scoring."""
