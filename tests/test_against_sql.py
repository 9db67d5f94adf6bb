"""Check that every job with a plain SQL equivalent matches its reference query."""

import pyarrow as pa
import pytest

from haulsight.jobs import JOBS
from haulsight.plain_sql import list_sql_jobs
from tests.support import assert_same_table, routes_of_large_inputs, run_concurrently

parametrize_jobs = pytest.mark.parametrize("name", list_sql_jobs())


def run_jobs(spark, request, data_dir):
    """Run only the jobs needed by the selected test cases that use the requesting fixture."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in getattr(item, "fixturenames", ())
    ]
    return run_concurrently(
        spark, lambda name: JOBS[name](spark, data_dir).toArrow(), job_names
    )


@pytest.fixture(scope="module")
def on_fleet(spark, request, small_dir):
    return run_jobs(spark, request, small_dir)


@pytest.fixture(scope="module")
def on_awkward_fleet(spark, request, awkward_dir):
    with routes_of_large_inputs(spark):
        return run_jobs(spark, request, awkward_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, empty_dir):
    return run_jobs(spark, request, empty_dir)


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 2], "x": [0.5, float("nan")]},
        {"id": [1, 2], "x": [0.500001, None]},
        {"id": [1, 3], "x": [0.5, None]},
        {"id": [1.0, 2.0], "x": [0.5, None]},
        {"id": [1, 2, 2], "x": [0.5, None, None]},
    ],
)
def test_assert_same_table_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"id": [1, 2], "x": [0.5, None]}), pa.table(other))
