"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from millrace.plans import (
    energy,
    energy_weather,
    ingestion,
    live,
    quality,
    upkeep,
    usage_models,
    viewing,
    weather,
)


def discover_plans(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


PLANS = discover_plans(
    ingestion,
    live,
    viewing,
    energy,
    weather,
    energy_weather,
    usage_models,
    quality,
    upkeep,
)
