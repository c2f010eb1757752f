"""Discovery of the queries and jobs that can be run by name on a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("needscope.plans", "needscope.jobs", "needscope.streaming")


def discover_jobs(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions that require only ``spark`` and ``data_dir`` and return a DataFrame, keyed by name."""
    jobs = {}
    for package in map(import_module, packages or PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in vars(import_module(module_info.name)).items():
                if (
                    inspect.isfunction(func)
                    and func.__module__ == module_info.name
                    and _is_runnable(func)
                ):
                    jobs[name] = func
    return jobs


def _is_runnable(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        not func.__name__.startswith("_")
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
