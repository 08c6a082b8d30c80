"""Point-in-time RFM snapshots and customer migration between segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, percent, to_pounds
from sendworth.models.customers import with_recency
from sendworth.models.rfm import SCORES, with_rfm_scores
from sendworth.sources.scratch import materialize, scratch_scope
from sendworth.sources.warehouse import Warehouse

SNAPSHOTS_TABLE = "rfm_snapshots"
NEW_CUSTOMER = "New"


def quarter_ends(first_year: int, last_year: int) -> list[date]:
    """Return the quarter-end dates from `first_year` to `last_year` inclusive, in order."""
    month_days = ((3, 31), (6, 30), (9, 30), (12, 31))
    return [
        date(year, month, day)
        for year in range(first_year, last_year + 1)
        for month, day in month_days
    ]


REPORTED_QUARTERS = tuple(quarter_ends(2023, 2024))


def rfm_snapshots(staged: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Score customers for each `as_of` date, using transfers dated on or before it.

    Transfers are not reprocessed for each date: each transfer is aggregated into the first snapshot
    that includes it, and only these per-customer increments are carried forward to later snapshots.
    """
    snapshot_dates = sorted(set(snapshot_dates))
    transfers = staged.filter(F.col("transfer_date") <= snapshot_dates[-1]).withColumn(
        "period",
        sum((F.col("transfer_date") > as_of).cast("int") for as_of in snapshot_dates),
    )
    volumes = transfers.select(
        "customer_id",
        "period",
        "transfer_date",
        to_pennies("send_amount_gbp").alias("volume"),
    )
    first_seen = transfers.groupBy("customer_id", "transfer_id").agg(
        F.min("period").alias("period")
    )
    increments = (
        volumes.unionByName(first_seen, allowMissingColumns=True)
        .groupBy("customer_id", "period")
        .agg(
            F.max("transfer_date").alias("last"),
            F.count("transfer_id").alias("ids"),
            F.sum("volume").alias("volume"),
        )
    )
    activity = materialize(
        increments.repartition("customer_id")
        .withColumn(
            "as_of",
            F.explode(
                F.slice(F.lit(snapshot_dates), F.col("period") + 1, len(snapshot_dates))
            ),
        )
        .groupBy("customer_id", "as_of")
        .agg(
            F.max("last").alias("last_transfer_date"),
            F.sum("ids").alias("frequency"),
            to_pounds(F.sum("volume")).alias("monetary_gbp"),
        )
    )
    return with_rfm_scores(with_recency(activity, by=["as_of"]), by=["as_of"]).select(
        "as_of",
        "customer_id",
        "recency_days",
        "frequency",
        "monetary_gbp",
        *SCORES,
        "rfm_segment",
    )


def write_snapshots(
    warehouse: Warehouse, staged: DataFrame, snapshot_dates: Sequence[date]
) -> None:
    """Write snapshots for the given dates, overwriting only their `as_of` partitions."""
    with scratch_scope(warehouse.spark):
        warehouse.replace_partitions(
            SNAPSHOTS_TABLE,
            rfm_snapshots(staged, snapshot_dates),
            "as_of",
            snapshot_dates,
        )


def segment_migration(staged: DataFrame, start: date, end: date) -> DataFrame:
    """Compute customer count and volume sent for each segment transition between `start` and `end`."""
    is_start = F.col("as_of") == start
    is_end = F.col("as_of") == end
    volume = to_pennies("monetary_gbp")
    transitions = (
        rfm_snapshots(staged, [start, end])
        .groupBy("customer_id")
        .agg(
            F.coalesce(
                F.max(F.when(is_start, F.col("rfm_segment"))), F.lit(NEW_CUSTOMER)
            ).alias("from_segment"),
            F.max(F.when(is_end, F.col("rfm_segment"))).alias("to_segment"),
            F.sum(F.when(is_end, volume).otherwise(-volume)).alias("volume"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("n_customers"), F.sum("volume").alias("volume"))
    )
    share = percent(
        "n_customers", F.sum("n_customers").over(Window.partitionBy("from_segment"))
    )
    return transitions.select(
        "from_segment",
        "to_segment",
        "n_customers",
        share.alias("from_share_pct"),
        to_pounds("volume").alias("volume_gbp"),
    )
