"""Batch job discovery. A job is a public function in a subpackage taking ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks import plans


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs keyed by name, ordered by subpackage."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.name.rpartition(".")[0] == plans.__name__:
            continue
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and _is_job(member)
            ):
                jobs[name] = member
    return jobs


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
