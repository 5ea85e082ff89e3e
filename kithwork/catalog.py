"""Registry of the queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "reports",
    "ingest",
    "operators",
    "streaming",
    "graph",
    "sketches",
    "learning",
    "sources",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module, in definition order."""
    module = import_module(f"kithwork.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each maps a session and a data directory to a DataFrame."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }


def writes_output(query: Query) -> bool:
    """Return whether the query writes its own files to an ``output`` directory (third argument)."""
    return "output" in inspect.signature(query).parameters
