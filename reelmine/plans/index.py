"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelmine.plans import (
    clustering,
    graph,
    learning,
    loading,
    mining,
    ratings,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name, excluding imported functions."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plans_by_name() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return get_public_functions(
        ratings, mining, graph, clustering, loading, streams, learning
    )
