"""Discovery of named queries: functions that take a SparkSession and an input data directory."""

import inspect
from collections.abc import Callable
from types import ModuleType

from tallyline.analytics import queries as analytics
from tallyline.collector import queries as collector
from tallyline.jobs import queries as jobs
from tallyline.models import queries as models


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries() -> dict[str, Callable]:
    """Return all named queries in the library, keyed by name."""
    modules = (analytics, jobs, collector, models)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }
