"""Check that each query with a reference SQL statement matches DuckDB's result for that statement."""

from importlib.resources import files

import pytest

from gridposition.plans.catalog import discover_queries
from tests.support.compare import assert_matches_sql
from tests.support.settings import CLUSTER_LIKE_CONF, session_settings
from tests.support.side_by_side import run_selected_queries

SQL_FILES = {
    file.name.removesuffix(".sql")
    for file in files("gridposition.plans").joinpath("sql").iterdir()
}
STATEMENTS = {
    **{name: name for name in discover_queries() if name in SQL_FILES},
    "net_energy": "daily_position",
    "round_money": "fleet_report",
    "order_report": "fleet_report",
    "stream_fleet_report": "fleet_report",
}


def test_every_sql_file_maps_to_a_query():
    assert SQL_FILES - {"common"} == set(STATEMENTS.values())


@pytest.fixture(scope="module")
def sample_results(request, spark, small_dir):
    return run_selected_queries(request, test_on_the_sample_tables, spark, small_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_the_sample_tables(sample_results, small_dir, name):
    assert_matches_sql(sample_results[name].result(), STATEMENTS[name], small_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, odd_dir):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        return run_selected_queries(
            request, test_on_awkward_rows_spread_over_partitions, spark, odd_dir
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_on_awkward_rows_spread_over_partitions(awkward_results, odd_dir, name):
    assert_matches_sql(awkward_results[name].result(), STATEMENTS[name], odd_dir)
