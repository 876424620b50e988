"""Catalog of built-in jobs, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from rosterline import plans
from rosterline.streaming import replays


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in job modules whose first parameters are ``spark, data_dir``."""
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
        if module.name != "inputs"
    ]
    return {
        name: function
        for module in [*modules, replays]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
