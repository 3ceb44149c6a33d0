"""Tests that each job with reference SQL returns the same rows as DuckDB, on both typical and edge-case data."""

from __future__ import annotations

import importlib
import importlib.util
from functools import partial

import pytest

from tests.helpers import assert_same_rows, run_sql, run_concurrently
from tillcast.cli import find_jobs


def get_reference_sql(job) -> str | None:
    sql_module = f"{job.__module__}_sql"
    return importlib.util.find_spec(sql_module) and getattr(
        importlib.import_module(sql_module), job.__name__.upper(), None
    )


JOBS = {name: job for name, job in find_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return run_concurrently(
        {name: partial(job, spark, data_dir) for name, job in JOBS.items()}
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, results, data_dir):
    # The imported-model SQL evaluates sines of angles in the tens of thousands, losing a few digits of precision.
    tolerance = 1e-7 if name.startswith("imported_model") else 1e-9
    expected = run_sql(get_reference_sql(JOBS[name]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected, tolerance)
