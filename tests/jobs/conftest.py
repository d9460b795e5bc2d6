"""Fixture that runs small jobs concurrently, since a single job leaves most cores idle."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from plumbline.catalog import discover_jobs
from tests.support import physical_plan

# Jobs must avoid cross joins, row-at-a-time Python UDFs and aggregates that buffer a whole group.
SLOW_OPERATORS = (
    r"Cartesian|NestedLoop|BatchEvalPython|collect_list|collect_set|percentile\("
)


@pytest.fixture(scope="module")
def job_result(request, spark):
    """Return a job output getter. Its first call per dataset runs all jobs the module needs."""
    jobs, futures = discover_jobs(), {}
    tests = [item for item in request.session.items if item.module is request.module]
    job_names = {
        item.callspec.params["name"]
        for item in tests
        if "job_result" in item.fixturenames
    }

    def run_job(name: str, data_dir: str):
        df = jobs[name](spark, data_dir)
        assert not re.search(SLOW_OPERATORS, physical_plan(df))
        return df.toArrow()

    def get_result(name: str, data_dir: str):
        if data_dir not in futures:
            with ThreadPoolExecutor(6) as pool:
                futures[data_dir] = {
                    job: pool.submit(run_job, job, data_dir) for job in job_names
                }
        return futures[data_dir][name].result()

    return get_result
