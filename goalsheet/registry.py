"""Job discovery. Jobs are public functions of ``jobs`` modules in ``plans`` and ``streaming``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from goalsheet import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all football jobs by name. Each takes a session, a data folder and keyword options."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if module_info.name.endswith(".jobs"):
                jobs |= discover_jobs(importlib.import_module(module_info.name))
    return jobs
