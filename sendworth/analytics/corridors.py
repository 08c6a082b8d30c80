"""Corridor-level reports on revenue, velocity and sender concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import (
    ceil_div,
    to_pennies,
    percent,
    to_pounds,
    to_wide_decimal,
)
from sendworth.functions.times import days_between, month_index, month_start
from sendworth.models.customers import compute_customer_volumes
from sendworth.models.staging import filter_dated_transfers
from sendworth.operators.distribution import value_distribution
from sendworth.sources.scratch import materialize

DAYS_PER_WEEK = 7


def sender_concentration(staged: DataFrame) -> DataFrame:
    """Return each corridor's top sender, Herfindahl index and minimum number of senders covering half its volume.

    Only senders with a positive volume in the corridor are included.
    """
    volume_counts = materialize(
        compute_customer_volumes(staged, by=["corridor"])
        .filter(F.col("volume") > 0)
        .groupBy("corridor", "volume")
        .agg(F.count("*").alias("senders"), F.min("customer_id").alias("customer_id"))
    )
    top_senders = volume_counts.groupBy("corridor").agg(
        F.max_by("customer_id", "volume").alias("top_customer_id")
    )
    total = F.col("sum_total")
    doubled_shortfall = total - F.col("sum_before") * 2
    senders_for_half = F.col("n_before") + ceil_div(
        doubled_shortfall, F.col("value") * 2
    )
    reaches_half = (doubled_shortfall > 0) & (doubled_shortfall <= F.col("sum") * 2)
    metrics = (
        value_distribution(
            volume_counts, "volume", by=["corridor"], weight="senders", descending=True
        )
        .groupBy("corridor")
        .agg(
            F.sum("n").alias("n_senders"),
            to_pounds(F.max(total)).alias("total_volume_gbp"),
            F.max(percent("value", total)).alias("top_sender_share_pct"),
            (
                F.sum(to_wide_decimal("sum") * F.col("value")).cast("double")
                / F.max(total)
                / F.max(total)
            ).alias("hhi"),
            F.max(F.when(reaches_half, senders_for_half)).alias("senders_for_half"),
        )
    )
    summary_cols = ["corridor", "n_senders", "total_volume_gbp"]
    top_sender_cols = ["top_customer_id", "top_sender_share_pct"]
    return metrics.join(top_senders, "corridor").select(
        *summary_cols, *top_sender_cols, "hhi", "senders_for_half"
    )


def monthly_revenue(staged: DataFrame) -> DataFrame:
    """Aggregate fees and FX margin by corridor and month, with the take rate and month-over-month revenue change.

    `staged` must include `fx_margin_gbp`. Null fees and margins are treated as zero.
    """

    def sum_pennies(col_name: str) -> Column:
        return F.coalesce(F.sum(to_pennies(col_name)), F.lit(0))

    monthly = (
        filter_dated_transfers(staged)
        .groupBy("corridor", month_start("transfer_date").alias("month_start"))
        .agg(
            F.count("*").alias("n_transfers"),
            sum_pennies("send_amount_gbp").alias("volume"),
            sum_pennies("fee_gbp").alias("fees"),
            sum_pennies("fx_margin_gbp").alias("margin"),
        )
        .withColumn("revenue", F.col("fees") + F.col("margin"))
    )
    prev_month_window = (
        Window.partitionBy("corridor")
        .orderBy(month_index("month_start"))
        .rangeBetween(-1, -1)
    )
    return monthly.select(
        "corridor",
        "month_start",
        "n_transfers",
        to_pounds("volume").alias("total_volume_gbp"),
        to_pounds("fees").alias("fees_gbp"),
        to_pounds("margin").alias("margin_gbp"),
        to_pounds("revenue").alias("revenue_gbp"),
        to_pounds(F.col("revenue") - F.sum("revenue").over(prev_month_window)).alias(
            "revenue_change_gbp"
        ),
        percent("revenue", "volume").alias("take_rate_pct"),
    )


def weekly_velocity(staged: DataFrame) -> DataFrame:
    """Compare the trailing 7 days with the previous 7 days for each date on which a corridor was active.

    The rolling distinct sender count is computed as a sum: each active day counts its sender for seven days, or
    until that sender's next active day if sooner. Only daily aggregates are then exploded over the 14-day window.
    """
    sender_window = Window.partitionBy("corridor", "customer_id").orderBy(
        "transfer_date"
    )
    coverage_days = F.least(
        days_between("transfer_date", F.lead("transfer_date").over(sender_window)),
        F.lit(DAYS_PER_WEEK),
    )
    daily = (
        filter_dated_transfers(staged)
        .groupBy("corridor", "customer_id", "transfer_date")
        .agg(
            F.count("*").alias("n"),
            F.sum(to_pennies("send_amount_gbp")).alias("volume"),
        )
        .withColumn("stands_for", coverage_days)
        .groupBy("corridor", "transfer_date", "stands_for")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("senders"),
            F.sum("volume").alias("volume"),
        )
    )
    age = F.col("age")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)).otherwise(0))

    current_volume = sum_if("volume", age < DAYS_PER_WEEK)
    prev_volume = sum_if("volume", age >= DAYS_PER_WEEK)
    return (
        daily.withColumn("age", F.explode(F.lit(list(range(2 * DAYS_PER_WEEK)))))
        .groupBy("corridor", F.date_add("transfer_date", "age").alias("transfer_date"))
        .agg(
            sum_if("n", age < DAYS_PER_WEEK).alias("transfers_7d"),
            sum_if("senders", age < F.col("stands_for")).alias("senders_7d"),
            to_pounds(current_volume).alias("volume_7d_gbp"),
            to_pounds(prev_volume).alias("previous_7d_gbp"),
            F.when(prev_volume > 0, current_volume / prev_volume).alias("velocity"),
            (F.min(age) == 0).alias("used"),
        )
        .filter("used")
        .drop("used")
    )
