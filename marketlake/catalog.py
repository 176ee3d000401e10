"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketlake import plans


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in a `marketlake.plans` module other than `*_sql`."""
    module_names = (
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{plans.__name__}.{name}") for name in module_names
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
