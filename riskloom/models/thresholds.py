"""Read and write the serving threshold, stored as a JSON object with a ``threshold`` key."""

import json

from pyspark.sql import SparkSession

from riskloom.functions.decisions import DEFAULT_THRESHOLD
from riskloom.sources.folders import Location


def serialize_threshold(threshold: float) -> str:
    """Serialize the threshold to JSON at full precision."""
    return json.dumps({"threshold": threshold})


def parse_threshold(text: str | None) -> float:
    """Parse the threshold from JSON, using the default if the text is empty or lacks the key."""
    settings = json.loads(text) if text and text.strip() else {}
    if not isinstance(settings, dict):
        raise ValueError(f"a threshold file must hold a JSON object, not {text!r}")
    threshold = settings.get("threshold")
    return DEFAULT_THRESHOLD if threshold is None else float(threshold)


def write_threshold(spark: SparkSession, path: str, threshold: float) -> None:
    """Replace the threshold file atomically so a running detector never reads a partial write."""
    Location(spark, path).write_text(serialize_threshold(threshold))


def read_threshold(spark: SparkSession, path: str) -> float:
    """Read the threshold from ``path``, using the default if the file or key is missing.

    An empty file raises ``ValueError`` because it most likely indicates a failed write.
    """
    file = Location(spark, path)
    if not file.exists():
        return DEFAULT_THRESHOLD
    if not (text := file.read_text().strip()):
        raise ValueError(f"the threshold file {path} is empty")
    return parse_threshold(text)
