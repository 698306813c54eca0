"""Test each query that has reference SQL against it, on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from viewtide.plans.registry import QUERIES, get_reference_sql

# These queries fail without staged files; test_staged_jobs covers those failures.
QUERIES_REQUIRING_STAGED_FILES = {
    "scan_latest_batch",
    "staged_load_job",
    "load_restart_job",
}

CASES = [
    (name, dataset)
    for dataset in ("odd", "sample", "empty")
    for name in QUERIES
    if get_reference_sql(name)
    and not (dataset == "empty" and name in QUERIES_REQUIRING_STAGED_FILES)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            data_dirs[tables],
            get_reference_sql(name),
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        test.name: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_sql(request, comparisons, name, tables):
    comparisons[request.node.name].result()
