"""Run small queries concurrently, since Spark planning and scheduling dominate their runtime."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from gridposition.plans.catalog import discover_queries


def run_selected_queries(
    request: pytest.FixtureRequest,
    test_func: Callable,
    spark: SparkSession,
    data_dir: str,
) -> dict[str, Future[pa.Table]]:
    """Run the query for each selected ``test_func`` case and return futures keyed by ``name``."""
    items = (item for item in request.session.items if item.function is test_func)
    names = [item.callspec.params["name"] for item in items]
    queries = discover_queries()

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}
