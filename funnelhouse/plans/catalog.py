"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelhouse.plans import (
    audits,
    behaviour,
    drills,
    kpis,
    live,
    narratives,
    predictions,
    serving,
    warehouse,
)

PLAN_MODULES = (
    warehouse,
    kpis,
    narratives,
    audits,
    serving,
    behaviour,
    live,
    predictions,
    drills,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
