"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tallyweir.plans import (
    behaviour,
    estimates,
    ingestion,
    lookups,
    messages,
    monitoring,
    operations,
    quality,
    reports,
    rollups,
    storage,
    streams,
)

PLAN_MODULES = (
    ingestion,
    messages,
    storage,
    rollups,
    operations,
    reports,
    lookups,
    quality,
    monitoring,
    behaviour,
    streams,
    estimates,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a module, excluding imported ones."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
