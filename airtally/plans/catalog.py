"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airtally.plans import (
    air,
    backfills,
    figures,
    instruments,
    levels,
    loads,
    maps,
    readings,
    reports,
    studies,
    upkeep,
    weather,
    yearbook,
)

_MODULES = (
    loads,
    readings,
    levels,
    reports,
    weather,
    figures,
    upkeep,
    instruments,
    air,
    yearbook,
    maps,
    backfills,
    studies,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
