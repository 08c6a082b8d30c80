"""Entry points that run incremental merges on the tables in a data directory.

Rerunning a merge with the same `warehouse_dir` reuses the existing tables and applies only new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.analytics.snapshots import (
    REPORTED_QUARTERS,
    SNAPSHOTS_TABLE,
    write_snapshots,
)
from sendworth.incremental import dimensions, ledger, summaries, upkeep
from sendworth.models.staging import read_staged
from sendworth.sources.tables import read_table
from sendworth.sources.warehouse import Warehouse


def upsert_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize `transfer_ledger` from staged transfers and upsert new and corrected transfers from the feed."""
    warehouse = _init_warehouse_with_ledger(spark, data_dir, warehouse_dir)
    upkeep.merge_feed(warehouse, read_table(spark, data_dir, "transfer_feed"))
    return warehouse.read(ledger.LEDGER_TABLE).drop("feed_id")


def incremental_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Initialize customer metrics from landed transfers, then update them incrementally from feed batches."""
    warehouse = _init_warehouse_with_ledger(spark, data_dir, warehouse_dir)
    summaries.init_customer_metrics(warehouse)
    for batch in upkeep.split_feed(
        read_table(spark, data_dir, "transfer_feed"), batches
    ):
        upkeep.merge_feed(warehouse, batch)
    return summaries.current_customer_metrics(warehouse)


def refresh_daily_corridor_volume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize daily volume per corridor, then rewrite only the dates affected by late or corrected transfers."""
    warehouse = _init_warehouse_with_ledger(spark, data_dir, warehouse_dir)
    summaries.init_daily_volume(warehouse)
    upkeep.merge_feed(warehouse, read_table(spark, data_dir, "transfer_feed"))
    return warehouse.read(summaries.DAILY_TABLE)


def merge_new_corridors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert missing corridors referenced by transfers or the feed into `corridor_register`."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = (
        read_table(spark, data_dir, name)
        for name in ("corridors", "transfers", "transfer_feed")
    )
    dimensions.merge_corridors(warehouse, *tables)
    return warehouse.read(dimensions.CORRIDORS_TABLE)


def segment_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = REPORTED_QUARTERS,
) -> DataFrame:
    """Merge quarter-end segment snapshots in date order into `segment_history`, an SCD Type 2 table."""
    warehouse = Warehouse(spark, warehouse_dir)
    if pending_days := sorted(
        day for day in days if not dimensions.history_covers(warehouse, day)
    ):
        write_snapshots(warehouse, read_staged(spark, data_dir), pending_days)
        snapshots = warehouse.read(SNAPSHOTS_TABLE)
        for day in pending_days:
            dimensions.merge_segments(
                warehouse, snapshots.filter(F.col("as_of") == day), day
            )
    return warehouse.read(dimensions.HISTORY_TABLE)


def _init_warehouse_with_ledger(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    ledger.init_ledger(warehouse, read_table(spark, data_dir, "transfers"))
    return warehouse
