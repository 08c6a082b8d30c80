"""Check that every job with an exact result matches its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from sendworth.jobs import JOBS
from tests.compare import assert_tables_equal, run_sql, get_reference_sql
from tests.odd_tables import LOOKUPS, TABLES, write_tables


@pytest.fixture(scope="module")
def results(
    request, pool, spark, spark_at_scale, sample_dir, odd_dir, tmp_path_factory
):
    """Return a future per selected test that resolves to the job's output and its reference SQL output, if any."""

    def write_truncated_tables(max_rows: int) -> str:
        tables = {
            name: rows if name in LOOKUPS else rows[:max_rows]
            for name, rows in TABLES.items()
        }
        return write_tables(tmp_path_factory.mktemp("short"), tables)

    settings = {
        "sample": (spark, sample_dir),
        "odd": (spark, odd_dir),
        "odd_at_scale": (spark_at_scale, odd_dir),
        "one_row": (spark, write_truncated_tables(1)),
        "empty": (spark, write_truncated_tables(0)),
    }

    def run_case(job: str, setting: str):
        session, data_dir = settings[setting]
        return JOBS[job](session, data_dir).toArrow(), get_reference_sql(
            job
        ) and run_sql(data_dir, get_reference_sql(job))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (case["job"], case["setting"]): pool.submit(run_case, **case)
        for case in selected_cases
    }


@pytest.mark.parametrize("job", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("setting", ["sample", "odd", "odd_at_scale", "empty"])
def test_job_matches_reference_sql(results, job, setting):
    assert_tables_equal(*results[job, setting].result())


@pytest.mark.parametrize("job", [name for name in JOBS if not get_reference_sql(name)])
@pytest.mark.parametrize("setting", ["odd_at_scale", "one_row", "empty"])
def test_job_without_reference_sql_returns_finite_values(results, job, setting):
    result, _ = results[job, setting].result()
    assert result.num_rows > 0 or setting == "empty"
    float_values = [
        value
        for row in result.to_pylist()
        for value in row.values()
        if isinstance(value, float)
    ]
    assert all(abs(value) < float("inf") for value in float_values)
