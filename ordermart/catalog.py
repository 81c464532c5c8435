"""Registry of built-in jobs. A job is a function that takes a session and a ``source_dir`` and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "transforms",
    "analytics",
    "history",
    "streaming",
    "models",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in a package's ``jobs`` module, keyed by name."""
    module = importlib.import_module(f"ordermart.{package}.jobs")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
