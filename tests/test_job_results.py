"""Every job against its SQL or brute-force equivalent, on ordinary, awkward and empty sources."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from loadwright.plans import all_jobs
from tests.brute_force import EXPECTED
from tests.result_schemas import RESULT_SCHEMAS
from tests.support import assert_same_rows, assert_schema, equivalent_sql, run_sql

JOBS = all_jobs()
JOBS_WITH_REFERENCE = sorted(
    name for name, job in JOBS.items() if name in EXPECTED or equivalent_sql(job)
)
# These have no single right result, or none that is simpler to state; they have their own tests.
JOBS_WITHOUT_REFERENCE = {
    "approx_amount_quantiles",
    "approx_key_counts",
    "mapping_target_schemas",
    "sequence_sparse",
    "transformation_type_model",
}


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """The selected jobs, started a few at a time: on tables this small they mostly wait."""

    def run(name: str, source: str):
        result = JOBS[name](spark, str(sources[source]))
        assert_schema(result, RESULT_SCHEMAS[name])
        return result.drop("load_ts").columns, result.drop("load_ts").collect()

    selected = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in request.session.items
        if item.originalname == test_job_gives_the_stated_rows.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
@pytest.mark.parametrize("source", ["ordinary", "awkward", "empty"])
def test_job_gives_the_stated_rows(results, sources, name, source):
    columns, rows = results[name, source].result()
    if name in EXPECTED:
        expected = EXPECTED[name](sources[source])
    else:
        expected_columns, expected = run_sql(
            equivalent_sql(JOBS[name]), sources[source]
        )
        assert columns == expected_columns
    assert_same_rows(rows, expected)


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_REFERENCE))
def test_open_job_gives_the_promised_columns(spark, sources, name):
    assert_schema(JOBS[name](spark, str(sources["empty"])), RESULT_SCHEMAS[name])


def test_every_job_is_checked():
    assert set(JOBS_WITH_REFERENCE) | JOBS_WITHOUT_REFERENCE == set(JOBS)
