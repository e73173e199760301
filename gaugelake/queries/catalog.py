"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugelake.queries import (
    checks,
    learning,
    loading,
    maintenance,
    metrics,
    pages,
    rejects,
    reports,
    streams,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    pages,
    validation,
    metrics,
    checks,
    rejects,
    maintenance,
    reports,
    streams,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}


def describe_query(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def statement(name: str) -> str | None:
    """Return the query's reference SQL, or None if it has no fixed expected result."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
