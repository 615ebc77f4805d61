"""Model training and comparison."""
