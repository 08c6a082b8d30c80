"""Compare a Spark result with a DuckDB result or another Spark result, as multisets of typed rows."""

from __future__ import annotations

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sendworth.jobs import JOBS
from sendworth.sources.tables import SCHEMAS, table_path

# Interpolated quantiles, products and sums of squares may differ by rounding error. Other doubles must match exactly.
APPROXIMATE_COLUMNS = (
    "median_fee_pct",
    "p90_transfers",
    "p95_payout",
    "effect_size",
    "h_statistic",
    "returned_pct",
)


def get_reference_sql(job: str) -> str | None:
    """Return the job's reference DuckDB query, or None if its package does not define one."""
    module = JOBS[job].__module__.replace("queries", "duckdb_sql")
    return (
        getattr(importlib.import_module(module), job.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            if Path(path := table_path(data_dir, table)).exists():
                connection.execute(f"create view {table} as select * from '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (name, "ascending")
        for name in sorted(
            actual.column_names, key=lambda name: name in APPROXIMATE_COLUMNS
        )
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if actual_row != expected_row:
            assert all(
                _values_equal(
                    actual_row[name], expected_row[name], name in APPROXIMATE_COLUMNS
                )
                for name in actual_row
            ), f"{actual_row} != {expected_row}"


def _values_equal(actual, expected, approximate: bool) -> bool:
    if approximate and isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected
