"""Check every job against its reference SQL on typical, edge-case and empty data, and on the large-scale code paths."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pyarrow as pa
import pytest

from careatlas import catalog
from careatlas.definitions import load_reference_sql, load_invariants_sql
from tests.support import as_if_huge, assert_same_table, run_sql

JOBS = catalog.discover_jobs()
DEFINITIONS = {
    name: sql for name, job in JOBS.items() if (sql := load_reference_sql(job))
}
FACTS = {name: sql for name, job in JOBS.items() if (sql := load_invariants_sql(job))}

DATA_FIXTURES = {
    "small": "small_data",
    "awkward": "awkward_data",
    "awkward_as_if_huge": "awkward_data",
    "empty": "empty_data",
}


@pytest.fixture(scope="module", params=DATA_FIXTURES)
def outcomes(request, spark) -> dict[str, Future]:
    """Compute each selected job's actual and expected output on one dataset. Jobs are small and run concurrently."""
    data_dir = request.getfixturevalue(DATA_FIXTURES[request.param])

    def run_job_and_reference(name: str) -> tuple[pa.Table, pa.Table]:
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            data_dir, DEFINITIONS.get(name) or FACTS[name]
        )

    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    with (
        as_if_huge(spark) if request.param.endswith("huge") else nullcontext()
    ), ThreadPoolExecutor(8) as pool:
        return {
            case["name"]: pool.submit(run_job_and_reference, case["name"])
            for case in cases
            if case["outcomes"] == request.param
        }


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_reference_sql(outcomes, name):
    assert_same_table(*outcomes[name].result())


@pytest.mark.parametrize("name", FACTS)
def test_job_satisfies_invariants(outcomes, name):
    actual, invariants = outcomes[name].result()
    common_columns = [
        column for column in invariants.schema.names if column in actual.schema.names
    ]
    assert common_columns[0] == invariants.schema.names[0]
    assert_same_table(actual.select(common_columns), invariants.select(common_columns))
