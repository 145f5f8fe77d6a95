"""Registry of the queries that run on a data directory, and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from hearthbook.jobs import queries as job_queries
from hearthbook.models import queries as model_queries
from hearthbook.operators import queries as operator_queries
from hearthbook.streaming import queries as streaming_queries

Query = Callable[..., DataFrame]

_MODULES = (operator_queries, job_queries, streaming_queries, model_queries)


def all_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for the query with its default parameters, if any.

    The reference SQL is the test oracle for the Spark plans and is not designed to scale.
    It divides in double precision, so it can misround exact halves for quotients in the millions.
    """
    sql_file = resources.files(query.__module__) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
