"""Query registry: the public functions that take ``(spark, data_dir)`` and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "plans.events",
    "plans.chunks",
    "plans.rebuild",
    "plans.retention",
    "plans.deliveries",
    "streaming.replays",
    "reports.streams",
    "reports.logs",
    "reports.runs",
    "reports.tasks",
    "reports.hosts",
    "reports.notifications",
    "models.runs",
    "models.deliveries",
    "models.hosts",
    "models.volume",
    "models.patterns",
)


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in module order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(import_module(f"runledger.{module}")).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_query(function)
    }


def query_description(query: Callable[..., DataFrame]) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
