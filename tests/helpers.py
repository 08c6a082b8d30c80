"""Test helpers for building small DataFrames, collecting rows and simulating job crashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sendworth.sources.published import PublishedFolder
from sendworth.sources.tables import SCHEMAS
from sendworth.sources.warehouse import Warehouse
from tests.odd_tables import to_arrow_table


def create_input_df(spark: SparkSession, table: str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from `rows` using the input table's declared schema."""
    return spark.createDataFrame(to_arrow_table(table, rows), SCHEMAS[table])


def sorted_rows(rows: DataFrame | Sequence[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


class SimulatedCrashError(Exception):
    """Raised by a test to simulate a job crash."""


class CrashingWarehouse(Warehouse):
    """A warehouse that crashes after writing the files of the `stop_at` table but before publishing them."""

    def __init__(self, spark: SparkSession, root: str, stop_at: str) -> None:
        super().__init__(spark, root)
        self.stop_at = stop_at

    def _folder(self, table: str) -> PublishedFolder:
        folder = super()._folder(table)
        if table == self.stop_at:
            folder.publish = _simulate_crash
        return folder


def _simulate_crash(*_) -> None:
    raise SimulatedCrashError("stopped by the test")
