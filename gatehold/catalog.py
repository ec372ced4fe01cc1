"""Job registry. A job is a public function that requires only ``spark`` and ``tables``."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from gatehold.plans import (
    baselines,
    classifiers,
    evaluation,
    exploration,
    extraction,
    features,
    history,
    loads,
    monitoring,
    nightly,
    publishing,
    quality,
    regressions,
    rescoring,
    tuning,
    upkeep,
)
from gatehold.streaming import aggregates, deliveries, scoring

_MODULES = (
    history,
    extraction,
    loads,
    upkeep,
    nightly,
    features,
    exploration,
    baselines,
    regressions,
    tuning,
    rescoring,
    classifiers,
    evaluation,
    publishing,
    quality,
    monitoring,
    deliveries,
    aggregates,
    scoring,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and _required_params(member) == ["spark", "tables"]
    }


def _required_params(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


JOBS = discover_jobs(*_MODULES)
