"""Registry of the named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forgetide.plans import (
    dashboard,
    ingest,
    insights,
    monitoring,
    networks,
    predictions,
    streams,
    table,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        streams,
        table,
        dashboard,
        monitoring,
        insights,
        networks,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def get_reference_sql(name: str) -> str | None:
    """Return the query's reference DuckDB SQL, or None for estimates, models and iterative graph queries."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def describe_queries() -> str:
    """Format each query's name and docstring as help text."""
    return "\n".join(f"{name}\n    {query.__doc__}" for name, query in QUERIES.items())
