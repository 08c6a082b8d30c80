"""Validation, late-arrival and deduplication rules for transfer feed records (deliveries)."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.quality.suites import REQUIRED_TRANSFER_COLUMNS
from sendworth.session import run_concurrently
from sendworth.sources.scratch import materialize, release
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CORRECTION_PERIOD = timedelta(hours=168)
ACCEPTED_TABLE = "feed_accepted"
QUARANTINE_TABLE = "feed_quarantine"


def failed_columns() -> Column:
    """Return the comma-separated names of required columns that are null, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_TRANSFER_COLUMNS)
    )


def is_valid() -> Column:
    """Return whether a delivery passes the not-null source tests."""
    valid = F.lit(True)
    for name in REQUIRED_TRANSFER_COLUMNS:
        valid &= F.col(name).isNotNull()
    return valid


def is_late() -> Column:
    """Return whether a delivery arrived after the correction period, or null if `transfer_ts` is null."""
    return F.col("arrived_at") > F.col("transfer_ts") + F.lit(CORRECTION_PERIOD)


def invalid_deliveries(feed: DataFrame) -> DataFrame:
    """Return the rows that fail the source tests, with a `failed_columns` column added."""
    return feed.filter(~is_valid()).withColumn("failed_columns", failed_columns())


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Keep each transfer's row with the highest feed_id. Unlike ranking, `max_by` aggregates before the shuffle."""
    value_columns = [name for name in deliveries.columns if name != "transfer_id"]
    return (
        deliveries.groupBy("transfer_id")
        .agg(F.max_by(F.struct(*value_columns), "feed_id").alias("latest"))
        .select("transfer_id", "latest.*")
    )


def quarantine_invalid_deliveries(
    warehouse: Warehouse, feed: DataFrame
) -> dict[str, int]:
    """Deduplicate the feed, split it into the accepted and quarantine tables, and return their row counts."""
    deliveries = materialize(
        feed.groupBy(*feed.columns).agg(F.count("*").alias("n_copies"))
    )
    n_passed, n_failed = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            ACCEPTED_TABLE, deliveries.filter(is_valid())
        ).count(),
        lambda: warehouse.replace(
            QUARANTINE_TABLE, invalid_deliveries(deliveries)
        ).count(),
    )
    release(deliveries)
    log.info("deliveries passed: %d, failed: %d", n_passed, n_failed)
    return {"passed": n_passed, "failed": n_failed}
