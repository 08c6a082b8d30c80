"""Demand per calendar day, with zero filled in for days that have no transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pounds
from sendworth.functions.times import day_of_month
from sendworth.models.seasonality import daily_totals
from sendworth.models.staging import filter_dated_transfers
from sendworth.operators.calendars import fill_missing_days
from sendworth.sources.scratch import materialize

HIGH_DEMAND_QUANTILE = 0.95


def funding_requirements(staged: DataFrame) -> DataFrame:
    """Return the mean, 95th percentile and peak daily payout per destination currency, in that currency.

    `staged` must include `recipient_amount`. Payouts are summed as decimals because currencies with thousands of
    units to the pound can overflow 64 bits.
    """
    daily = materialize(
        staged.dropna(subset=["transfer_date", "dest_currency", "recipient_amount"])
        .groupBy("dest_currency", "transfer_date")
        .agg(F.sum(F.col("recipient_amount").cast("decimal(38,2)")).alias("payout"))
    )
    payout = F.col("payout").cast("double")
    return (
        fill_missing_days(daily, "transfer_date", ["payout"], by=["dest_currency"])
        .groupBy("dest_currency")
        .agg(
            F.count("*").alias("n_days"),
            (F.sum("payout").cast("double") / F.count("*")).alias("mean_payout"),
            F.percentile(payout, HIGH_DEMAND_QUANTILE).alias("p95_payout"),
            F.max(payout).alias("peak_payout"),
            F.min_by(
                "transfer_date", F.struct(-F.col("payout"), "transfer_date")
            ).alias("peak_date"),
        )
    )


def average_demand_by_day_of_month(staged: DataFrame) -> DataFrame:
    """Return demand by day of month, normalized by how often each day occurs to avoid bias from short months."""
    daily = materialize(daily_totals(filter_dated_transfers(staged)))
    demand_by_day = (
        fill_missing_days(daily, "transfer_date", ["n", "volume"])
        .groupBy(day_of_month("transfer_date").alias("day_of_month"))
        .agg(
            F.count("*").alias("n_days"),
            F.sum("n").alias("n_transfers"),
            (F.sum("n") / F.count("*")).alias("transfers_per_day"),
            (to_pounds(F.sum("volume")) / F.count("*")).alias("volume_per_day_gbp"),
        )
    )
    global_window = Window.partitionBy()
    avg_daily_transfers = F.sum("n_transfers").over(global_window) / F.sum(
        "n_days"
    ).over(global_window)
    return demand_by_day.withColumn(
        "demand_index", F.col("transfers_per_day") / avg_daily_transfers
    )
