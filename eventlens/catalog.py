"""Registry of named queries and the equivalent SQL used to cross-check them in DuckDB.

A named query is a public function in one of `QUERY_MODULES` that takes a SparkSession and a data
directory. Its optional SQL lives in `sql/<name>.sql` in the same package, where a `${name}`
placeholder expands to another query's SQL.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

NamedQuery = Callable[..., DataFrame]

INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")

QUERY_MODULES = (
    "reports.queries",
    "plans.queries",
    "loading.queries",
    "streaming.queries",
    "quality.queries",
    "trends.queries",
    "audience.queries",
    "journeys.queries",
    "items.queries",
    "estimates.queries",
    "models.queries",
    "explore.rows",
    "explore.columns",
    "explore.counts",
)


def named_queries() -> dict[str, NamedQuery]:
    """Return all named queries, keyed by name."""
    modules = [import_module(f"eventlens.{module}") for module in QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_query_sql(query: NamedQuery) -> str | None:
    package = query.__module__.rpartition(".")[0]
    sql_file = package and resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not (sql_file and sql_file.is_file()):
        return None
    return INCLUDE_PATTERN.sub(
        lambda match: _load_query_sql(named_queries()[match[1]]),
        sql_file.read_text("utf-8"),
    )


def with_shared_views(statement: str) -> str:
    """Prepend the views in `shared_views.sql` to build a self-contained DuckDB statement."""
    views = resources.files("eventlens").joinpath("shared_views.sql").read_text("utf-8")
    return f"{views}SELECT * FROM (\n{statement}\n)"


def cross_check_sql(query: NamedQuery) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None if it has none."""
    statement = _load_query_sql(query)
    return statement and with_shared_views(statement)
