"""Entry points for all analyses and jobs. Each takes a SparkSession and a data directory.

The CLI runs these functions. By default, no filters are applied and the run date is today. Jobs
that persist results write to ``out_dir``, or to a scratch directory if it is not set.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from fundsieve.queries import (
    alerts,
    catalog,
    detection,
    drift,
    exposure,
    learning,
    loading,
    network,
    quality,
    reports,
    risk,
    screens,
    streams,
    trends,
)

AREAS = (
    reports,
    loading,
    detection,
    exposure,
    alerts,
    trends,
    risk,
    screens,
    catalog,
    quality,
    drift,
    network,
    learning,
    streams,
)


def build_query_registry(
    modules: Iterable[ModuleType] = AREAS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each module, keyed by name and in module order."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
