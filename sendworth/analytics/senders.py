"""Sender behaviour reports: transfer frequency, retention, inactivity and payday patterns.

Each report first aggregates to at most one row per sender and day, so subsequent per-sender work is bounded
by the number of days rather than the number of transfers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, percent, to_pounds
from sendworth.functions.times import (
    day_of_month,
    days_between,
    month_index,
    month_start,
)
from sendworth.models.customers import (
    activity_measures,
    compute_customer_volumes,
    with_recency,
)
from sendworth.models.rfm import top_decile_spec
from sendworth.models.staging import filter_dated_transfers
from sendworth.operators.bands import magnitude_band, with_running_totals
from sendworth.operators.joins import lookup_join
from sendworth.operators.ranking import with_ntiles
from sendworth.sources.scratch import materialize

OVERDUE_MIN_DAYS = 4
OVERDUE_GAP_MULTIPLIER = 3

PAYDAY_MIN_DAYS = 6
PAYDAY_MIN_PERCENT = 60
PAYDAY_WINDOW = 3
MAX_DAYS_IN_MONTH = 31


def transfer_frequency_distribution(staged: DataFrame) -> DataFrame:
    """Compute sender count, volume and their cumulative shares for each transfer frequency."""
    frequencies = (
        staged.groupBy("customer_id")
        .agg(*activity_measures())
        .groupBy("frequency")
        .agg(
            F.count("*").alias("n_senders"),
            F.sum(to_pennies("monetary_gbp")).alias("volume"),
        )
    )

    def cumulative_pct(col_name: str) -> Column:
        return percent(
            F.col(f"{col_name}_before") + F.col(col_name), f"{col_name}_total"
        )

    order = F.col("frequency")
    return with_running_totals(
        frequencies, ["n_senders", "volume"], order=order, band=magnitude_band(order)
    ).select(
        "frequency",
        "n_senders",
        to_pounds("volume").alias("total_volume_gbp"),
        cumulative_pct("n_senders").alias("cumulative_sender_pct"),
        cumulative_pct("volume").alias("cumulative_volume_pct"),
    )


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Compute active senders, retention and volume per monthly cohort and months since the first transfer."""
    volumes = compute_customer_volumes(
        filter_dated_transfers(staged).withColumn(
            "month", month_start("transfer_date")
        ),
        by=["month"],
    )
    cohort_activity = (
        volumes.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("n_active"), F.sum("volume").alias("volume"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
    )
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_active",
        percent("n_active", "cohort_size").alias("retention_pct"),
        to_pounds("volume").alias("total_volume_gbp"),
    )


def overdue_senders(
    staged: DataFrame,
    min_days: int = OVERDUE_MIN_DAYS,
    gap_multiplier: float = OVERDUE_GAP_MULTIPLIER,
) -> DataFrame:
    """Find top-decile senders inactive for more than `gap_multiplier` times their median gap between active days."""
    customers = materialize(
        staged.groupBy("customer_id").agg(
            F.sum(to_pennies("send_amount_gbp")).alias("volume"),
            F.max("transfer_date").alias("last_transfer_date"),
        )
    )
    top_decile = (
        with_ntiles(
            with_recency(customers),
            {"decile": top_decile_spec("volume")},
            "customer_id",
        )
        .filter(F.col("decile") == 1)
        .select(
            "customer_id", to_pounds("volume").alias("monetary_gbp"), "recency_days"
        )
    )
    transfers = lookup_join(
        filter_dated_transfers(staged).select("customer_id", "transfer_date"),
        top_decile,
        ["customer_id"],
        "inner",
    )
    previous_date = F.lag("transfer_date").over(
        Window.partitionBy("customer_id").orderBy("transfer_date")
    )
    return (
        transfers.distinct()
        .withColumn("gap", days_between(previous_date, "transfer_date"))
        .groupBy("customer_id", "monetary_gbp", "recency_days")
        .agg(
            F.count("*").alias("n_active_days"),
            F.median("gap").alias("median_gap_days"),
        )
        .filter(
            (F.col("n_active_days") >= min_days)
            & (F.col("recency_days") > F.col("median_gap_days") * gap_multiplier)
        )
        .select(
            "customer_id",
            "monetary_gbp",
            "n_active_days",
            "median_gap_days",
            "recency_days",
        )
    )


def payday_senders(
    staged: DataFrame,
    min_days: int = PAYDAY_MIN_DAYS,
    min_percent: int = PAYDAY_MIN_PERCENT,
) -> DataFrame:
    """Find senders whose active days cluster in a three-day window of the month, taking its first day as payday.

    The window wraps from 31 to 1. Ties between windows are broken by the most activity on the first day,
    then by the earliest start.
    """
    active_days = (
        filter_dated_transfers(staged)
        .select("customer_id", "transfer_date")
        .distinct()
        .withColumn(
            "n_active_days", F.count("*").over(Window.partitionBy("customer_id"))
        )
        .filter(F.col("n_active_days") >= min_days)
    )
    payday = (
        F.pmod(
            day_of_month("transfer_date") - F.col("delay") - 1, F.lit(MAX_DAYS_IN_MONTH)
        )
        + 1
    )
    window_counts = (
        active_days.withColumn("delay", F.explode(F.lit(list(range(PAYDAY_WINDOW)))))
        .groupBy("customer_id", "n_active_days", payday.alias("payday"))
        .agg(
            F.count("*").alias("n_in_window"),
            F.count_if(F.col("delay") == 0).alias("n_on_day"),
        )
    )
    return (
        window_counts.groupBy("customer_id")
        .agg(
            F.max_by(
                "payday", F.struct("n_in_window", "n_on_day", -F.col("payday"))
            ).alias("payday"),
            F.max("n_active_days").alias("n_active_days"),
            F.max("n_in_window").alias("n_in_window"),
        )
        .filter(F.col("n_in_window") * 100 >= F.col("n_active_days") * min_percent)
    )
