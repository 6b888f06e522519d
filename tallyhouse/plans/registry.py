"""Registry of all plans, keyed by name, for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    activity,
    dimensions,
    experiments,
    games,
    graph,
    matches,
    monthly,
    tables,
    traffic,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    dimensions,
    graph,
    games,
    activity,
    monthly,
    traffic,
    tables,
    matches,
    experiments,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
