"""Look up the predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from gridposition.plans import (
    estimates,
    ingestion,
    quality,
    reports,
    steps,
    streams,
    trading,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("gridposition.plans") / "sql"


def discover_queries() -> dict[str, Query]:
    """Return every public function in this package's query modules, keyed by name."""
    return {
        name: function
        for module in (reports, ingestion, quality, trading, streams, estimates, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_description(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def load_duckdb_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` as one DuckDB statement over views named after the landing tables.

    The statements are simple reference implementations used to validate the Spark results.
    """
    common_sql, query_sql = (
        (_SQL_DIR / f"{stem}.sql").read_text("utf-8") for stem in ("common", name)
    )
    return f"{common_sql}\nSELECT * FROM (\n{query_sql})"
