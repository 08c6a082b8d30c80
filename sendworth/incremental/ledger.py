"""Upsert new and corrected transfers from the feed into the ledger, the persisted staging table.

Each row tracks its source feed_id and is replaced only by a higher one. The result is therefore
unaffected by redeliveries, batch order and batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.models.staging import stage
from sendworth.operators.joins import lookup_join
from sendworth.quality.feed import is_valid, get_latest_versions
from sendworth.sources.scratch import materialize
from sendworth.sources.warehouse import Warehouse

LEDGER_TABLE = "transfer_ledger"
CHANGE_TABLE = "ledger_change"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
ADDED, REMOVED = 1, -1


@dataclass(frozen=True)
class ChangeSet:
    """The ledger rows added and removed by one batch, distinguished by the `sign` column."""

    number: int
    rows: DataFrame

    @classmethod
    def last(cls, warehouse: Warehouse) -> ChangeSet | None:
        """Return the most recently recorded change set, or None if there is none."""
        version = warehouse.state(CHANGE_TABLE).writes
        return cls(version, warehouse.read(CHANGE_TABLE)) if version else None

    def side(self, sign: int) -> DataFrame:
        """Return the added or removed rows, depending on `sign`."""
        return self.rows.filter(F.col("sign") == sign).drop("sign")


def init_ledger(warehouse: Warehouse, transfers: DataFrame) -> None:
    """Initialize the ledger from landed transfers, including duplicates, unless it already exists."""
    staged = stage(transfers).withColumns(
        {"feed_id": F.lit(None).cast("bigint"), "outcome": F.lit(KEPT)}
    )
    warehouse.append(LEDGER_TABLE, staged, partition_by="transfer_id", batch=0)


def record_change(warehouse: Warehouse, feed: DataFrame) -> None:
    """Compare a batch's valid feed records with the ledger and persist the result as the next change set."""
    key_columns = ["transfer_id"]
    incoming = materialize(
        get_latest_versions(stage(feed.filter(is_valid()), "feed_id"))
    )
    existing = materialize(
        warehouse.read_matching(LEDGER_TABLE, incoming.select(*key_columns))
    )
    existing_versions = existing.groupBy(*key_columns).agg(
        F.max("feed_id").alias("stored_feed_id"),
        F.max(F.col("outcome") != INSERTED).alias("was_landed"),
    )
    added = (
        incoming.join(existing_versions, key_columns, "left")
        .filter(
            F.col("stored_feed_id").isNull()
            | (F.col("stored_feed_id") < F.col("feed_id"))
        )
        .withColumn("outcome", F.when(F.col("was_landed"), UPDATED).otherwise(INSERTED))
    )
    removed = lookup_join(
        existing,
        incoming.select(*key_columns, F.col("feed_id").alias("offered_feed_id")),
        key_columns,
    ).filter(F.col("feed_id").isNull() | (F.col("feed_id") < F.col("offered_feed_id")))
    added = added.withColumn("sign", F.lit(ADDED))
    removed = removed.withColumn("sign", F.lit(REMOVED))
    columns = [*existing.columns, "sign"]
    warehouse.replace(
        CHANGE_TABLE, added.select(*columns).union(removed.select(*columns))
    )


def apply_change(warehouse: Warehouse, change: ChangeSet) -> None:
    """Apply a recorded change set to the ledger idempotently."""
    replaced_keys = change.side(REMOVED).select("transfer_id").distinct()
    warehouse.upsert(
        LEDGER_TABLE, change.side(ADDED), replaced_keys, batch=change.number
    )
