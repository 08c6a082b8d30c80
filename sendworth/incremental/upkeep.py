"""Merge feed batches into the ledger and refresh its existing aggregate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.incremental.ledger import (
    LEDGER_TABLE,
    ChangeSet,
    apply_change,
    record_change,
)
from sendworth.incremental.merging import append_new_deliveries
from sendworth.incremental.summaries import REFRESH_FUNCTIONS
from sendworth.quality.feed import invalid_deliveries
from sendworth.session import run_concurrently
from sendworth.sources.scratch import scratch_scope
from sendworth.sources.warehouse import Warehouse

INVALID_TABLE = "ledger_invalid_deliveries"


def merge_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Idempotently merge a batch of deliveries and quarantine the invalid ones.

    The change set is logged before any table is updated, and each table tracks the last change applied to it.
    If a merge is interrupted at any point, the next one first replays the logged change on the stale tables.
    """
    with scratch_scope(warehouse.spark):
        apply_pending_change(warehouse)
        run_concurrently(
            warehouse.spark,
            lambda: record_change(warehouse, feed),
            lambda: append_new_deliveries(
                warehouse, INVALID_TABLE, invalid_deliveries(feed)
            ),
        )
        apply_pending_change(warehouse)


def apply_pending_change(warehouse: Warehouse) -> None:
    """Apply the last recorded change set to any stale tables, starting with the ledger."""
    change = ChangeSet.last(warehouse)
    if change is None:
        return
    handlers = {LEDGER_TABLE: apply_change, **REFRESH_FUNCTIONS}
    existing_tables = [table for table in handlers if warehouse.exists(table)]
    stale_tables = [
        table
        for table in existing_tables
        if not warehouse.state(table).holds(change.number)
    ]
    if stale_tables and not change.rows.isEmpty():
        for table in stale_tables:
            handlers[table](warehouse, change)


def split_feed(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into batches of contiguous `feed_id` ranges that cover the whole backlog."""
    min_id, max_id = feed.agg(F.min("feed_id"), F.max("feed_id")).first()
    if min_id is None:
        return []
    width = (max_id - min_id) // num_batches + 1
    starts = range(min_id, max_id + 1, width)
    return [
        feed.filter(F.col("feed_id").between(start, min(start + width - 1, max_id)))
        for start in starts
    ]
