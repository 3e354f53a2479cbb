"""Discover the named queries and load their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from billfold.plans import (
    assistant,
    billing,
    documents,
    lookups,
    predictions,
    retrieval,
    steps,
    streams,
)

_QUERY_MODULES = (
    documents,
    billing,
    lookups,
    retrieval,
    assistant,
    streams,
    predictions,
    steps,
)
_SQL_FOLDER = resources.files("billfold.plans") / "sql"


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions in this package, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_duckdb_sql(name: str) -> str:
    """Load the reference DuckDB SQL used to validate a query's results.

    The input tables must be registered as views. In a SQL file, `@other` expands to the contents
    of other.sql as a subquery.
    """
    sql = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{load_duckdb_sql(match[1])})", sql)
