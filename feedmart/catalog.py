"""Every named query: a function of a session and a data folder that returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "models",
    "plans",
    "reports",
    "quality",
    "incremental",
    "analytics",
    "learning",
    "streaming",
)

Query = Callable[..., DataFrame]


def get_package_queries(package: str) -> dict[str, Query]:
    """The public functions of a package's `queries` module, in the order of their definition."""
    module = import_module(f"feedmart.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """The queries of all packages by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
