"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. To write to a permanent location, call the underlying job directly.

Queries that can be expressed in SQL have a ``.sql`` file of the same name in their package.
"""

from datetime import datetime

# Default "current time" for queries, fixed so that reruns are reproducible.
DEFAULT_CLOCK = datetime(2025, 5, 24)
