"""Test built-in jobs against their reference SQL on typical, edge-case, dirty and empty data."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from kentro.catalog import discover_builtin_jobs
from tests.compare import assert_matches_sql


def _iter_job_params():
    for name, job in discover_builtin_jobs().items():
        sql_module = importlib.import_module(f"{job.__module__}_sql")
        yield pytest.param(job, getattr(sql_module, name.upper(), None), id=name)


JOBS = list(_iter_job_params())

# Jobs without reference SQL are tested elsewhere; here they only need to handle empty tables.
CASES = [
    pytest.param((*job.values, dir_fixture), id=f"{job.id}-{dir_fixture}")
    for dir_fixture in ("small_dir", "odd_dir", "dirty_dir", "empty_dir")
    for job in JOBS
    if job.values[1] or dir_fixture == "empty_dir"
]


def _assert_job_result(spark, job, sql: str | None, data_dir: str) -> None:
    result_df = job(spark, data_dir)
    if sql:
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases in a thread pool, since each spends most of its time waiting."""
    selected_items = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    cases = [item.callspec.params["case"] for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(
            _assert_job_result, spark, *case[:2], request.getfixturevalue(case[2])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
def test_job_matches_reference_sql(checks, case):
    checks[case].result()
