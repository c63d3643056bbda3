"""Compare exact-result jobs with their DuckDB SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest

from lakesteward.registry import JOBS
from tests.support import assert_same_rows, run_sql, sample_dir, write_tables

# Query planning dominates the runtime of small jobs, so run several concurrently.
CONCURRENT_JOBS = 6


def get_reference_sql(job_name: str) -> str | None:
    module_name = JOBS[job_name].__module__.removesuffix("jobs") + "sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), f"{job_name.upper()}_SQL", None
    )


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return {"sample": sample_dir(), "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the selected cases up front and yield their futures, keyed by job and dataset."""

    def run_job(job_name: str, dataset: str) -> pa.Table:
        return JOBS[job_name](spark, folders[dataset]).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(results, folders, name, data):
    expected = run_sql(get_reference_sql(name), folders[data])
    assert_same_rows(results[name, data].result(), expected)
    if data == "awkward":
        assert expected.num_rows > 0


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if not get_reference_sql(name)])
def test_job_without_reference_sql_handles_edge_case_and_empty_data(
    results, name, data
):
    result = results[name, data].result()
    assert result.num_rows > 0 or data == "empty"
