"""Job discovery. A job is a public function whose first parameters are `spark` and `data_dir`."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tallyline import plans, streaming


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_files(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job accepts an `output_dir`. Such jobs default to a new directory in the workspace."""
    return "output_dir" in inspect.signature(job).parameters
