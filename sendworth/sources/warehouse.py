"""Named tables under one root directory. Each is plain Parquet at `<root>/<table>`, which any tool can read."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sendworth.functions import quoted
from sendworth.operators.joins import lookup_join
from sendworth.session import run_concurrently
from sendworth.sources.files import list_names
from sendworth.sources.partitions import (
    Partitioning,
    partition_by_day,
    partition_by_range,
)
from sendworth.sources.published import EVERYTHING, WORK_FOLDER, PublishedFolder
from sendworth.sources.scratch import materialize, new_scratch_path


class MissingTableError(LookupError):
    """Raised when a table has no committed writes."""


@dataclass(frozen=True)
class TableState:
    """Table metadata, including the number of committed writes and the id of the last applied `batch`."""

    writes: int = 0
    schema: StructType = field(default_factory=StructType)
    partitioning: Partitioning | None = None
    batch: int | None = None
    note: dict[str, Any] = field(default_factory=dict)

    def holds(self, batch: int | None) -> bool:
        """Return whether this batch, or a later one, has been applied to the table."""
        return batch is not None and self.batch is not None and self.batch >= batch


class Warehouse:
    """The tables stored under `root`. Writes are atomic, and each table supports one writer at a time.

    Incremental writes accept a monotonically increasing batch id as `batch`. Batches that have already been applied
    are skipped, which makes replay after a failure idempotent.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the warehouse at `root`, or a new one in the session's scratch directory."""
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def tables(self) -> list[str]:
        """Return the names of all tables."""
        return [name for name in self._published() if self.exists(name)]

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one committed write."""
        return self.state(table).writes > 0

    def state(self, table: str) -> TableState:
        """Return the table's committed metadata."""
        record = self._folder(table).record()
        if not record:
            return TableState()
        partitioning = record["partitioning"] and Partitioning(*record["partitioning"])
        return TableState(
            **record
            | {
                "schema": StructType.fromJson(record["schema"]),
                "partitioning": partitioning,
            }
        )

    def path(self, table: str) -> str:
        """Return the table's directory, which is stable across writes."""
        return self._folder(table).path

    def read(self, table: str, partition_filter: Column | None = None) -> DataFrame:
        """Read the table, optionally pruned by `partition_filter`. Use the result before the table is rewritten."""
        state = self.state(table)
        if not state.writes:
            raise MissingTableError(f"there is no table {table} in {self.root}")
        df = self.spark.read.schema(state.schema).parquet(self.path(table))
        spec = state.partitioning
        derived_column = spec.name if spec and spec.name != spec.source else None
        filtered_df = df if partition_filter is None else df.filter(partition_filter)
        return filtered_df.select(
            *(name for name in state.schema.names if name != derived_column)
        )

    def read_matching(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching `keys_df`, a materialized DataFrame of distinct values for a subset of the columns.

        If the keys include the column that the table is partitioned by, only the matching partitions are scanned.
        """
        spec = self.state(table).partitioning
        partition_filter = (
            spec.among(spec.values_in(keys_df))
            if spec and spec.source in keys_df.columns
            else None
        )
        return lookup_join(
            self.read(table, partition_filter),
            keys_df,
            keys_df.columns,
            "left_semi",
            null_safe=True,
        )

    def replace(
        self, table: str, df: DataFrame, *, note: dict[str, Any] | None = None
    ) -> DataFrame:
        """Create or overwrite a table, committing `note` as metadata along with it, and return the stored table."""
        return self.replace_all({table: df}, note=note)[table]

    def replace_all(
        self, tables: Mapping[str, DataFrame], *, note: dict | None = None
    ) -> dict[str, DataFrame]:
        """Like `replace`, but stage all tables before committing any. They may be derived from their old contents."""
        staged = run_concurrently(
            self.spark,
            *(partial(self._stage, table, df) for table, df in tables.items()),
        )
        for (table, df), staging_dir in zip(tables.items(), staged):
            state = TableState(
                self.state(table).writes, df.schema.toNullable(), note=note or {}
            )
            self._publish(table, staging_dir, [EVERYTHING], state)
        return {table: self.read(table) for table in tables}

    def append(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        batch: int | None = None,
    ) -> None:
        """Append rows to a table. A new table is range-partitioned on `partition_by`, if given."""
        state = self.state(table)
        if partition_by and not state.writes:
            state = TableState(partitioning=partition_by_range(df, partition_by))
        self._change(table, state, df, [], batch)

    def upsert(
        self, table: str, df: DataFrame, keys_df: DataFrame, *, batch: int | None = None
    ) -> None:
        """Atomically delete the existing rows whose key is in `keys_df` and insert the rows of `df`.

        The table is range-partitioned on the first key column. Only partitions with keys to delete are read and
        rewritten; inserts into other partitions are appended as new files.
        """
        state = self.state(table)
        if not state.writes:
            self.append(
                table, materialize(df), partition_by=keys_df.columns[0], batch=batch
            )
        elif not state.holds(batch):
            spec = _get_partitioning(table, state, keys_df.columns[0])
            affected = spec.values_in(keys_df)
            retained_df = lookup_join(
                self.read(table, spec.among(affected)),
                keys_df,
                keys_df.columns,
                "left_anti",
                True,
            )
            self._change(table, state, retained_df.unionByName(df), affected, batch)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        days: Iterable[date | None],
        *,
        batch: int | None = None,
    ) -> None:
        """Overwrite the given daily partitions of a date-partitioned table, creating the table if needed.

        A listed day with no rows in `df` is left empty. Existing files in all other partitions are untouched.
        """
        state = self.state(table)
        spec = (
            _get_partitioning(table, state, partition_by)
            if state.writes
            else partition_by_day(partition_by)
        )
        self._change(table, replace(state, partitioning=spec), df, list(days), batch)

    def unused_folders(self) -> list[str]:
        """List the directories of replaced files and aborted writes left by earlier runs. They are safe to delete."""
        return [
            folder
            for name in self._published()
            for folder in self._folder(name).leftovers()
        ]

    def _change(
        self,
        table: str,
        state: TableState,
        df: DataFrame,
        overwrite_values: list,
        batch: int | None,
    ) -> None:
        if state.holds(batch):
            return
        spec = state.partitioning
        if spec:
            df = df.withColumn(spec.name, F.expr(spec.expression))
        schema = state.schema if state.writes else df.schema.toNullable()
        new_state = replace(
            state, schema=schema, batch=state.batch if batch is None else batch
        )
        staged = self._stage(table, df.to(schema), spec)
        self._publish(
            table, staged, [spec.folder(value) for value in overwrite_values], new_state
        )

    def _stage(
        self, table: str, df: DataFrame, spec: Partitioning | None = None
    ) -> str:
        if spec:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df = df.hint("rebalance", spec.name).sortWithinPartitions(
                spec.name, spec.source
            )
        return self._folder(table).stage(
            partial(df.write.parquet, partitionBy=spec and spec.name)
        )

    def _publish(
        self, table: str, staged: str, overwrite_dirs: Sequence[str], state: TableState
    ) -> None:
        record = vars(state) | {
            "writes": state.writes + 1,
            "schema": state.schema.jsonValue(),
        }
        self._folder(table).publish(staged, overwrite_dirs, record)

    def _published(self) -> list[str]:
        return list_names(self.spark, f"{self.root}/{WORK_FOLDER}")

    def _folder(self, table: str) -> PublishedFolder:
        return PublishedFolder(self.spark, f"{self.root}/{table}")


def publish_views(warehouse: Warehouse, database: str, tables: Sequence[str]) -> None:
    """Register a catalog view per table for SQL and dashboard tools. The views reflect later rebuilds."""
    spark = warehouse.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    for table in tables:
        view = f"{quoted(database)}.{quoted(table)}"
        columns = ", ".join(map(quoted, warehouse.read(table).columns))
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.{quoted(warehouse.path(table))}"
        )


def _get_partitioning(table: str, state: TableState, partition_by: str) -> Partitioning:
    if not state.partitioning or state.partitioning.source != partition_by:
        raise ValueError(f"{table} is not partitioned by {partition_by}")
    return state.partitioning
