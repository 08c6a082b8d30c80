"""Per-customer recency, frequency and monetary (RFM) metrics, the basis for all segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, to_pounds, sum_pounds
from sendworth.functions.times import days_between
from sendworth.operators.joins import with_summary
from sendworth.sources.scratch import materialize

METRICS_VIEW = "int_customer_metrics"
# Stored alongside `monetary_gbp` because a double loses penny precision at tens of trillions of pounds.
MONETARY_PENNIES_COLUMN = "monetary_pennies"

# Maps each min/max column of customer activity to the aggregate function used to merge it.
MIN_MAX_AGGREGATES = {
    "first_transfer_date": F.min,
    "last_transfer_date": F.max,
    "dest_currency": F.max,
}


def activity_measures() -> list[Column]:
    """Return aggregate expressions for the three RFM measures over staged transfers.

    A duplicated transfer counts twice in `monetary_gbp` but once in `frequency`. Spark computes the distinct count
    in two stages, the first keyed by customer and transfer, so a skewed customer is distributed across all tasks.
    """
    return [
        F.max("transfer_date").alias("last_transfer_date"),
        F.count_distinct("transfer_id").alias("frequency"),
        sum_pounds("send_amount_gbp").alias("monetary_gbp"),
    ]


def materialize_rfm_measures(staged: DataFrame) -> DataFrame:
    """Materialize only the three RFM measures per customer, for jobs that read them repeatedly."""
    return materialize(staged.groupBy("customer_id").agg(*activity_measures()))


def customer_activity(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each customer's own transfers into measures that can be merged incrementally."""
    return staged.groupBy("customer_id", *by).agg(
        F.min("transfer_date").alias("first_transfer_date"),
        *activity_measures(),
        F.count("send_amount_gbp").alias("n_amounts"),
        F.max("dest_currency").alias("dest_currency"),
        F.sum(to_pennies("send_amount_gbp")).alias(MONETARY_PENNIES_COLUMN),
    )


def activity_merge_aggregates(sign: Column | int = 1) -> list[Column]:
    """Return aggregates that merge `customer_activity` rows. A `sign` of -1 subtracts a row from the sums."""
    return [
        *(agg_func(name).alias(name) for name, agg_func in MIN_MAX_AGGREGATES.items()),
        F.sum(F.col("frequency") * sign).alias("frequency"),
        to_pounds(F.sum(F.col(MONETARY_PENNIES_COLUMN) * sign)).alias("monetary_gbp"),
        F.sum(F.col(MONETARY_PENNIES_COLUMN) * sign).alias(MONETARY_PENNIES_COLUMN),
        F.sum(F.col("n_amounts") * sign).alias("n_amounts"),
    ]


def customer_metrics(staged: DataFrame) -> DataFrame:
    """Return per-customer metrics as a lazy plan over staged transfers, suitable for a view."""
    return _select_metrics(
        _add_recency_days(
            staged.agg(F.max("transfer_date").alias("_latest")),
            customer_activity(staged),
        )
    )


def derive_customer_metrics(activity: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive customer metrics from materialized `customer_activity`, passing through `extra_cols`.

    Recency changes for every customer with each new day, so it is computed on read and never stored.
    """
    return _select_metrics(with_recency(activity), *extra_cols)


def with_recency(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `recency_days` to materialized activity: days from a customer's last transfer to the latest within `by`."""
    latest_dates = activity.groupBy(*by).agg(
        F.max("last_transfer_date").alias("_latest")
    )
    return _add_recency_days(latest_dates, activity, by)


def compute_customer_volumes(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each customer's `volume` in pennies within each `by` group."""
    return staged.groupBy("customer_id", *by).agg(
        F.sum(to_pennies("send_amount_gbp")).alias("volume")
    )


def _add_recency_days(
    latest_dates: DataFrame, activity: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    recency = days_between("last_transfer_date", "_latest")
    return (
        with_summary(activity, latest_dates, by)
        .withColumn("recency_days", recency)
        .drop("_latest")
    )


def _select_metrics(activity: DataFrame, *extra_cols: str) -> DataFrame:
    return activity.select(
        "customer_id",
        "first_transfer_date",
        "last_transfer_date",
        "frequency",
        "monetary_gbp",
        F.try_divide("monetary_gbp", "n_amounts").alias("avg_send_gbp"),
        "dest_currency",
        "recency_days",
        *extra_cols,
    )
