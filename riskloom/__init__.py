"""Payment-risk analytics on Spark: train a fraud model, score payments, report on decisions."""

__version__ = "0.1.0"
