"""Discovery of the library's built-in queries."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickmill import plans, streaming

_PREFIX = "run_"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``run_*(spark, data_dir)`` function, keyed by its name without the prefix."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name.removeprefix(_PREFIX): function
        for module in modules
        for name, function in vars(module).items()
        if name.startswith(_PREFIX)
    }
