"""Incrementally maintained aggregate tables derived from the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.incremental.ledger import ADDED, LEDGER_TABLE, REMOVED, ChangeSet
from sendworth.incremental.merging import read_matching_rows
from sendworth.models.customers import (
    MIN_MAX_AGGREGATES,
    activity_merge_aggregates,
    customer_activity,
    derive_customer_metrics,
)
from sendworth.models.demand import demand_measures
from sendworth.models.staging import filter_dated_transfers
from sendworth.session import get_shuffle_partitions
from sendworth.sources.scratch import materialize
from sendworth.sources.warehouse import Warehouse

CUSTOMERS_TABLE = "ledger_customer_activity"
DAILY_TABLE = "ledger_daily_corridor_volume"


def init_customer_metrics(warehouse: Warehouse) -> None:
    """Create the customer activity table from the ledger if it does not exist."""
    if not warehouse.exists(CUSTOMERS_TABLE):
        activity = materialize(customer_activity(warehouse.read(LEDGER_TABLE)))
        batch = warehouse.state(LEDGER_TABLE).batch
        warehouse.append(
            CUSTOMERS_TABLE, activity, partition_by="customer_id", batch=batch
        )


def refresh_customer_metrics(warehouse: Warehouse, change: ChangeSet) -> None:
    """Apply a change set's deltas to the customer activity table and delete customers with no transfers left.

    Min/max aggregates (first date, last date, max currency) cannot be updated by subtraction. Only customers whose
    min or max row was removed are recomputed from the ledger, so high-volume senders are not rescanned every batch.
    """
    key_cols = ["customer_id"]
    deltas = materialize(customer_activity(change.rows, by=["sign"]))
    existing = read_matching_rows(
        warehouse, CUSTOMERS_TABLE, deltas.drop("sign"), key_cols
    )
    merged = materialize(
        deltas.unionByName(existing, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            *activity_merge_aggregates(F.coalesce("sign", F.lit(ADDED))),
            _needs_min_max_recompute().alias("in_doubt"),
        )
        .filter(F.col("frequency") > 0)
    )
    updates = merged.filter(~F.col("in_doubt")).drop("in_doubt")
    recompute_keys = merged.filter("in_doubt").select(*key_cols)
    if not recompute_keys.isEmpty():
        updates = updates.unionByName(
            customer_activity(
                materialize(warehouse.read_matching(LEDGER_TABLE, recompute_keys))
            )
        )
    warehouse.upsert(
        CUSTOMERS_TABLE, updates, existing.select(*key_cols), batch=change.number
    )


def current_customer_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the customer metrics as of the last merged batch."""
    return derive_customer_metrics(warehouse.read(CUSTOMERS_TABLE))


def init_daily_volume(warehouse: Warehouse) -> None:
    """Create the daily corridor volume table from the ledger, partitioned by date, if it does not exist."""
    if not warehouse.exists(DAILY_TABLE):
        daily_volume = _aggregate_daily_volume(
            warehouse.read(LEDGER_TABLE), rewritten=False
        )
        batch = warehouse.state(LEDGER_TABLE).batch
        warehouse.replace_partitions(
            DAILY_TABLE, daily_volume, "transfer_date", [], batch=batch
        )


def refresh_daily_volume(warehouse: Warehouse, change: ChangeSet) -> None:
    """Overwrite the date partitions affected by a change set, dropping aggregates with no transfers left.

    Dates have low cardinality, so they are collected to the driver and used to filter the ledger scan.
    """
    affected_dates = sorted(
        day
        for (day,) in filter_dated_transfers(change.rows)
        .select("transfer_date")
        .distinct()
        .collect()
    )
    daily_volume = _aggregate_daily_volume(
        warehouse.read(LEDGER_TABLE).filter(
            F.col("transfer_date").isin(affected_dates)
        ),
        rewritten=True,
    )
    warehouse.replace_partitions(
        DAILY_TABLE, daily_volume, "transfer_date", affected_dates, batch=change.number
    )


REFRESH_FUNCTIONS = {
    CUSTOMERS_TABLE: refresh_customer_metrics,
    DAILY_TABLE: refresh_daily_volume,
}


def _needs_min_max_recompute() -> Column:
    """Return an aggregate that is true if a removed row holds a customer's min or max and no added row matches it."""
    conditions = []
    for name, agg_func in MIN_MAX_AGGREGATES.items():
        removed, added = (
            agg_func(F.when(F.col("sign") == sign, F.col(name)))
            for sign in (REMOVED, ADDED)
        )
        conditions.append(
            (removed == agg_func(name)) & ~added.eqNullSafe(agg_func(name))
        )
    return F.greatest(F.lit(False), *conditions)


def _aggregate_daily_volume(transfers: DataFrame, rewritten: bool) -> DataFrame:
    daily_volume = (
        filter_dated_transfers(transfers)
        .groupBy("transfer_date", "corridor")
        .agg(*demand_measures())
    )
    one_file_per_day = daily_volume.repartition(
        get_shuffle_partitions(transfers.sparkSession), "transfer_date"
    )
    return one_file_per_day.withColumn("rewritten", F.lit(rewritten))
