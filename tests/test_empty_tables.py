"""Check that every query handles empty landing tables, as on a new deployment."""

import pytest

from gridposition.plans.catalog import discover_queries
from gridposition.sinks.report_csv import HEADER
from tests.support.builders import write_landing
from tests.support.compare import collect_rows
from tests.support.side_by_side import run_selected_queries


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    empty_dir = write_landing(tmp_path_factory.mktemp("empty"))
    return run_selected_queries(
        request, test_no_rows_in_give_no_rows_out, spark, empty_dir
    )


@pytest.mark.parametrize("name", discover_queries())
def test_no_rows_in_give_no_rows_out(results, name):
    expected = [(0, HEADER)] if name == "write_report_csv" else []
    assert collect_rows(results[name].result()) == expected
