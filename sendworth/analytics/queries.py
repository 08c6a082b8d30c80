"""Report entry points that run on the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendworth.analytics import (
    bootstrap,
    cancellations,
    corridors,
    daily_demand,
    estimates,
    growth,
    linking,
    segments,
    senders,
    snapshots,
    tariff_effects,
    value,
)
from sendworth.functions.times import month_start
from sendworth.models.concentration import volume_concentration
from sendworth.models.customers import (
    customer_activity,
    compute_customer_volumes,
    materialize_rfm_measures,
    with_recency,
)
from sendworth.models.rfm import customer_rfm, with_rfm_scores
from sendworth.models.staging import filter_dated_transfers, read_staged
from sendworth.sources.scratch import materialize
from sendworth.sources.tables import read_table
from sendworth.sources.warehouse import Warehouse


def segment_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count and volume per RFM segment."""
    return segments.segment_summary(
        with_rfm_scores(materialize_rfm_measures(read_staged(spark, data_dir)))
    )


def high_value_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top decile of senders by volume, flagging those with only one transfer."""
    return segments.high_value_senders(
        customer_rfm(materialize(customer_activity(read_staged(spark, data_dir))))
    )


def single_transfer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers of one-time senders in the top decile, to review for data entry errors."""
    staged = read_staged(spark, data_dir)
    return segments.single_transfer_outliers(staged, materialize_rfm_measures(staged))


def split_score_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tied values that span a quintile boundary and count the customers on each side."""
    return segments.find_split_ties(
        with_rfm_scores(
            with_recency(materialize_rfm_measures(read_staged(spark, data_dir)))
        )
    )


def repricing_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fees each segment paid with the fees for the same transfers at current tariffs."""
    staged = read_staged(spark, data_dir)
    tariffs = read_table(spark, data_dir, "corridors")
    return tariff_effects.repricing_by_segment(
        staged, tariffs, with_rfm_scores(materialize_rfm_measures(staged))
    )


def least_fee_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count minimum-fee transfers per corridor, with their revenue uplift and effective fee rate."""
    return tariff_effects.least_fee_effect(
        read_staged(spark, data_dir), read_table(spark, data_dir, "corridors")
    )


def segment_currency_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfers, senders and volume by segment, currency and month, with all subtotals."""
    staged = read_staged(spark, data_dir)
    return segments.segment_cube(
        staged, with_rfm_scores(materialize_rfm_measures(staged))
    )


def rfm_tie_safe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores that, unlike positional quintiles, give tied values the same score."""
    return segments.tie_safe_scores(
        materialize_rfm_measures(read_staged(spark, data_dir))
    )


def rfm_by_source_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM segments within each home country instead of across all customers."""
    return segments.scores_by_home_country(read_staged(spark, data_dir, "transfer_ts"))


def rfm_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Sequence[date] = snapshots.REPORTED_QUARTERS,
) -> DataFrame:
    """Write an RFM snapshot for each date (quarter ends by default) to `rfm_snapshots`."""
    warehouse = Warehouse(spark, warehouse_dir)
    snapshots.write_snapshots(warehouse, read_staged(spark, data_dir), days)
    return warehouse.read(snapshots.SNAPSHOTS_TABLE)


def segment_migration(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Summarize customer count and volume for each segment transition over a year."""
    transitions = snapshots.segment_migration(
        read_staged(spark, data_dir), date(year - 1, 12, 31), date(year, 12, 31)
    )
    return transitions.withColumnRenamed("volume_gbp", f"volume_{year}_gbp")


def customer_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by volume, with percent rank, decile and cumulative share."""
    return value.volume_ranking(compute_customer_volumes(read_staged(spark, data_dir)))


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lorenz curve of customer volume by percentile, with the Gini coefficient."""
    return value.lorenz_curve(compute_customer_volumes(read_staged(spark, data_dir)))


def monthly_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volume shares of the top 1, 5 and 10 percent of each month's customers."""
    transfers = filter_dated_transfers(read_staged(spark, data_dir)).withColumn(
        "month_start", month_start("transfer_date")
    )
    return volume_concentration(
        compute_customer_volumes(transfers, by=["month_start"]), by=["month_start"]
    )


def concentration_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95 percent confidence interval for the top-decile share to show its sensitivity to a few senders."""
    return bootstrap.bootstrap_top_decile_share(
        compute_customer_volumes(read_staged(spark, data_dir))
    )


def transfers_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate senders and volume by transfer count to show whether frequency is worth scoring."""
    return senders.transfer_frequency_distribution(read_staged(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and volume for each monthly sender cohort."""
    return senders.cohort_retention(read_staged(spark, data_dir))


def time_to_second_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to a second transfer, accounting for right-censoring of recent senders."""
    return growth.time_to_second_transfer(read_staged(spark, data_dir))


def volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly volume change by new, returning, growing, shrinking and inactive senders."""
    return growth.volume_bridge(read_staged(spark, data_dir))


def overdue_high_value_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find top-decile senders inactive for far longer than usual; the segment rule never marks them as at risk."""
    return senders.overdue_senders(read_staged(spark, data_dir))


def payday_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose transfers cluster on a few days of the month and infer their payday."""
    return senders.payday_senders(read_staged(spark, data_dir))


def corridor_sender_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each corridor's volume is among its largest senders."""
    return corridors.sender_concentration(read_staged(spark, data_dir))


def corridor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue from fees and FX margin per corridor."""
    return corridors.monthly_revenue(read_staged(spark, data_dir, "fx_margin_gbp"))


def corridor_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling seven-day transfers, senders and volume per corridor with the previous seven days."""
    return corridors.weekly_velocity(read_staged(spark, data_dir))


def currency_funding_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funding needed per currency to cover typical, high and peak daily payouts."""
    return daily_demand.funding_requirements(
        read_staged(spark, data_dir, "recipient_amount")
    )


def seasonality_per_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average demand by day of the month, adjusted for short months."""
    return daily_demand.average_demand_by_day_of_month(read_staged(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancellation to the sale it reverses."""
    return cancellations.match_to_sales(read_table(spark, data_dir, "invoice_lines"))


def net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer value net of cancellations, showing who is in the top decile only on gross value."""
    return cancellations.net_value(read_table(spark, data_dir, "invoice_lines"))


def linked_sender_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared invoices, directly or transitively."""
    return linking.linked_groups(read_table(spark, data_dir, "invoice_lines"))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments from approximate quintile boundaries."""
    return estimates.approximate_scores(
        materialize_rfm_measures(read_staged(spark, data_dir))
    )


def approx_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume thresholds and shares of the top 1, 5 and 10 percent of customers."""
    return estimates.approximate_concentration(
        compute_customer_volumes(read_staged(spark, data_dir))
    )


def approx_distinct_senders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a sender sketch per corridor and month to `sender_sketches` and compute all rollups from that table."""
    sketches = estimates.sender_sketches(read_staged(spark, data_dir))
    return estimates.roll_up_sketches(
        Warehouse(spark, warehouse_dir).replace("sender_sketches", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the send amount per corridor."""
    return estimates.approximate_amount_quantiles(read_staged(spark, data_dir))
