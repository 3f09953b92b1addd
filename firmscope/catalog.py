"""Registry of the jobs that run on a data directory, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from firmscope import learning, plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def _discover_jobs() -> Iterator[tuple[str, Job]]:
    """Yield ``(name, function)`` for public functions whose first parameters are ``spark`` and ``data_dir``."""
    for package in (plans, streaming, learning):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and list(
                    inspect.signature(function).parameters
                )[:2] == ["spark", "data_dir"]:
                    yield name, function


JOBS = dict(_discover_jobs())
