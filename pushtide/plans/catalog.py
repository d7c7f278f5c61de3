"""Registry of all named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pushtide.plans import (
    captures,
    dashboard,
    estimates,
    pushes,
    repos,
    stars,
    streams,
    words,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (captures, dashboard, estimates, pushes, repos, stars, streams, words)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def get_duckdb_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a named query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
