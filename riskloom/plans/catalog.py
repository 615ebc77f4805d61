"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.dashboard import queries as dashboard
from riskloom.plans.detection import queries as detection
from riskloom.plans.entities import queries as entities
from riskloom.plans.evaluation import queries as evaluation
from riskloom.plans.features import queries as features
from riskloom.plans.intake import queries as intake
from riskloom.plans.monitoring import queries as monitoring
from riskloom.plans.store import queries as store
from riskloom.plans.training import queries as training

_QUERY_MODULES = (
    intake,
    features,
    training,
    detection,
    store,
    dashboard,
    evaluation,
    entities,
    monitoring,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
