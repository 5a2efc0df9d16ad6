"""Query registry, used to list queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridwright.queries import (
    file_jobs,
    grids,
    hotspots,
    joins,
    layers,
    models,
    readers,
    selections,
    trips,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

GROUPS = (
    readers,
    file_jobs,
    selections,
    joins,
    layers,
    grids,
    hotspots,
    trips,
    updates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name, in definition order."""
    return {
        name: member
        for module in GROUPS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
