"""Merge a batch into a large warehouse table, processing only the affected rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import materialize
from sendworth.sources.warehouse import Warehouse


def read_matching_rows(
    warehouse: Warehouse, table: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Read rows whose key appears in `df`, projected to its columns. Return no rows if the table does not exist."""
    if not warehouse.exists(table):
        return df.limit(0)
    keys = materialize(df.select(*key_columns).distinct())
    return materialize(warehouse.read_matching(table, keys).select(*df.columns))


def merge_partial_aggregates(
    warehouse: Warehouse,
    table: str,
    partial_aggregates: DataFrame,
    key_columns: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Idempotently merge a batch's partial aggregates into a table with one row per key.

    `combine` reduces the partial aggregates and existing rows, which share a schema, to at most one row per key.
    """
    if warehouse.state(table).holds(batch_id):
        return
    if warehouse.exists(table):
        partial_aggregates = materialize(partial_aggregates)
    existing = read_matching_rows(warehouse, table, partial_aggregates, key_columns)
    warehouse.upsert(
        table,
        combine(partial_aggregates.unionByName(existing)),
        existing.select(*key_columns),
        batch=batch_id,
    )


def deduplicate_deliveries(
    warehouse: Warehouse, table: str, deliveries: DataFrame
) -> DataFrame:
    """Drop duplicate deliveries and those whose feed_id is already in the table, however late they arrive."""
    existing_ids = read_matching_rows(
        warehouse, table, deliveries.select("feed_id"), ["feed_id"]
    )
    return lookup_join(deliveries.distinct(), existing_ids, ["feed_id"], "left_anti")


def append_new_deliveries(
    warehouse: Warehouse, table: str, deliveries: DataFrame, batch_id: int | None = None
) -> None:
    """Append only new deliveries, so each feed_id appears once in the table."""
    warehouse.append(
        table,
        deduplicate_deliveries(warehouse, table, deliveries),
        partition_by="feed_id",
        batch=batch_id,
    )
