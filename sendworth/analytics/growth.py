"""Growth reports: time to second transfer and a breakdown of month-over-month volume change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pounds
from sendworth.functions.times import days_between, month_start
from sendworth.models.customers import compute_customer_volumes
from sendworth.models.staging import filter_dated_transfers


def time_to_second_transfer(staged: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of senders who make a second transfer, by days elapsed.

    Senders with one transfer are right-censored at the latest date in the data. Rows are aggregated per sender and
    day, then per pair of first and second dates, so the date range bounds the size of every array and window.
    """
    transfer_date = F.col("transfer_date")
    sender_days = (
        filter_dated_transfers(staged)
        .groupBy("customer_id", "transfer_id")
        .agg(F.min(transfer_date).alias("day"), F.max(transfer_date).alias("latest"))
        .groupBy("customer_id", "day")
        .agg(F.count("*").alias("n"), F.max("latest").alias("latest"))
    )
    dates = F.sort_array(
        F.flatten(
            F.collect_list(F.array_repeat("day", F.least("n", F.lit(2)).cast("int")))
        )
    )
    date_pair_counts = (
        sender_days.groupBy("customer_id")
        .agg(
            F.get(dates, 0).alias("first"),
            F.get(dates, 1).alias("second"),
            F.max("latest").alias("latest"),
        )
        .groupBy("first", "second")
        .agg(
            F.count("*").alias("n"),
            F.count("second").alias("returned"),
            F.max("latest").alias("latest"),
        )
    )
    wait_days = days_between(
        "first", F.coalesce("second", F.max("latest").over(Window.partitionBy()))
    )
    risk_table = (
        date_pair_counts.withColumn("wait_days", wait_days)
        .groupBy("wait_days")
        .agg(F.sum("n").alias("n"), F.sum("returned").alias("n_returned"))
        .withColumn("n_at_risk", F.sum("n").over(Window.orderBy(F.desc("wait_days"))))
    )
    survival_prob = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(
        Window.orderBy("wait_days")
    )
    n_censored = (F.col("n") - F.col("n_returned")).alias("n_still_waiting")
    return risk_table.select(
        "wait_days",
        "n_at_risk",
        "n_returned",
        n_censored,
        (100 * (1 - survival_prob)).alias("returned_pct"),
    )


def volume_bridge(staged: DataFrame) -> DataFrame:
    """Break down each month's change from opening to closing volume, including months with no transfers.

    Each sender's window has one row per active month. A churned sender's volume counts as lost in the next month.
    """
    month = F.col("month_start")
    volume = F.col("volume")
    sender_window = Window.partitionBy("customer_id").orderBy(month)
    prev_active_month = F.lag(month).over(sender_window)
    volume_change = volume - F.lag(volume).over(sender_window)
    is_retained = prev_active_month == F.add_months(month, -1)
    is_active_next_month = F.lead(month).over(sender_window) == F.add_months(month, 1)
    measures = {
        "new": F.when(prev_active_month.isNull(), volume),
        "returned": F.when(~is_retained, volume),
        "growth": F.when(is_retained & (volume_change > 0), volume_change),
        "shrinkage": F.when(is_retained & (volume_change < 0), -volume_change),
        "leaving": F.when(is_active_next_month, 0).otherwise(volume),
        "closing": volume,
    }
    sender_months = compute_customer_volumes(
        filter_dated_transfers(staged).withColumn(
            "month_start", month_start("transfer_date")
        ),
        ["month_start"],
    )
    active_months = (
        sender_months.withColumns(measures)
        .groupBy(month.alias("active"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )

    fill_end_month = F.coalesce(
        F.add_months(F.lead("active").over(Window.orderBy("active")), -1), "active"
    )
    all_months = (
        active_months.withColumn("until", fill_end_month)
        .withColumn(
            "month_start",
            F.explode(F.sequence("active", "until", F.expr("interval 1 month"))),
        )
        .withColumns(
            {
                name: F.coalesce(
                    F.when(month == F.col("active"), F.col(name)), F.lit(0)
                )
                for name in measures
            }
        )
    )
    lag_cols = {"opening": "closing", "lost": "leaving"}
    bridge = all_months.withColumns(
        {
            name: F.lag(source_col, 1, 0).over(Window.orderBy(month))
            for name, source_col in lag_cols.items()
        }
    )
    output_cols = (
        "opening",
        "new",
        "returned",
        "growth",
        "shrinkage",
        "lost",
        "closing",
    )
    return bridge.select(
        month, *(to_pounds(name).alias(f"{name}_gbp") for name in output_cols)
    )
