"""Plan discovery by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from skyhex.plans import (
    cities,
    hits,
    lookups,
    operations,
    streams,
    studies,
    traffic,
    weather,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            cities,
            weather,
            traffic,
            hits,
            studies,
            operations,
            lookups,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
