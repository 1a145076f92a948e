"""Tests that each job's output matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from slotcast import statements
from tests.support import JOBS, assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(spark, data_root, request):
    """Run the selected comparisons concurrently, since a single job on small tables leaves most cores idle."""
    data_dir = data_root / "sf0.01"

    def compare(name):
        assert_matches_sql(JOBS[name](spark, str(data_dir)), name, data_dir)

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if name in statements.names()])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
