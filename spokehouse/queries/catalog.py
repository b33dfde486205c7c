"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from spokehouse.queries import (
    availability,
    builds,
    demand,
    fleet,
    history,
    landing,
    learning,
    models,
    quality,
    rebalancing,
    sketches,
    streams,
    weather,
)

TOPICS = (
    landing,
    models,
    builds,
    history,
    quality,
    demand,
    availability,
    fleet,
    weather,
    rebalancing,
    sketches,
    learning,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the topic modules, keyed by name in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
