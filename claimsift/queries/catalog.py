"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimsift.queries import (
    deliveries,
    evaluation,
    features,
    models,
    preparation,
    profiles,
    reports,
    rules,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    data_prep_modules = (deliveries, profiles, rules, features, preparation)
    return {
        name: function
        for module in (
            *data_prep_modules,
            models,
            evaluation,
            reports,
            updates,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
