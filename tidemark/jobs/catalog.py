"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import walk_packages

from pyspark.sql import DataFrame

import tidemark.jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in this package whose first parameter is `spark`, keyed by name."""
    jobs = {}
    for module_info in walk_packages(
        tidemark.jobs.__path__, f"{tidemark.jobs.__name__}."
    ):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and list(inspect.signature(function).parameters)[:1] == [
                "spark"
            ]:
                jobs[name] = function
    return jobs
