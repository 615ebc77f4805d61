"""Evaluation of stored predictions."""
