"""Run every corpus job on edge-case rows with colliding column names, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from kentro.arrow import create_small_dataframe
from kentro.catalog import get_module_jobs
from kentro.llm import queries
from tests.llm.samples import CLASHING_NAMES, EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents

JOBS = get_module_jobs(queries)
LABEL_ROWS = [
    (4, 1, 0),
    (4, 1, 0),
    (5, None, 1),
    (6, 0, None),
    (7, None, None),
    (None, 1, 0),
]
EMBEDDING_ROWS = [(0, [1.0]), (0, [1.0]), (1, [2.0]), (20, None), (None, [3.0])]

# Jobs that identify documents by ID drop the row with a null ID.
EXPECTED_FIRST_COLUMN_VALUES = dict.fromkeys(JOBS, {*EDGE_CASE_TEXTS, None}) | {
    "near_duplicate_groups": {*EDGE_CASE_TEXTS},
    "repeated_passages": {*EDGE_CASE_TEXTS},
    "source_mix": {*EDGE_CASE_TEXTS},
    "nearest_embeddings": {0},
}


@pytest.fixture(scope="module", params=[True, False], ids=["odd", "empty"])
def has_rows(request):
    return request.param


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, has_rows):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": documents(spark, EDGE_CASE_ROWS),
        "labels": create_small_dataframe(
            spark, LABEL_ROWS, "doc_id bigint, quality int, toxic int"
        ),
        "embeddings": create_small_dataframe(
            spark, EMBEDDING_ROWS, "vec_id bigint, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        df = df.withColumns({column: F.lit(column) for column in CLASHING_NAMES})
        df.filter(F.lit(has_rows)).write.parquet(f"{data_dir}/{name}.parquet")

    def run_job(job) -> list:
        return job(spark, data_dir).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_job, job) for name, job in JOBS.items()}


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_ids(results, has_rows, name):
    assert {row[0] for row in results[name].result()} == (
        EXPECTED_FIRST_COLUMN_VALUES[name] if has_rows else set()
    )
