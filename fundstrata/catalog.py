"""Catalog of queries and their reference SQL definitions.

A query is a public function of a ``queries`` module. It takes a session and a folder of input tables.

Its definition is the ``.sql`` file of the same name in that module's directory. Definitions are written for
DuckDB, over views named after the input tables. They favour clarity over scalability, and the tests validate
the Spark results against them.
"""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_AREAS = (
    "plans",
    "feed",
    "deals",
    "funds",
    "crm",
    "marketing",
    "advisors",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by subject area."""
    modules = [importlib.import_module(f"fundstrata.{area}.queries") for area in _AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query, name: str | None = None) -> str | None:
    """Return a query's reference SQL, or None if the file does not exist.

    If ``name`` is given, read ``<name>.sql`` from the same directory instead.
    """
    path = Path(inspect.getfile(query)).with_name(f"{name or query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
