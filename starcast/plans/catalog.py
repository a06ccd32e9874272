"""Registry of reports by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from starcast.plans import (
    accuracy,
    baskets,
    boosted,
    deliveries,
    filtering,
    latent,
    ratings,
    replays,
    similarity,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ratings,
    similarity,
    filtering,
    accuracy,
    boosted,
    latent,
    baskets,
    deliveries,
    replays,
)


def discover_reports(module: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


REPORTS = {
    name: plan for module in MODULES for name, plan in discover_reports(module).items()
}
