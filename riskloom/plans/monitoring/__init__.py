"""Streaming monitors, run by replaying the tables."""
