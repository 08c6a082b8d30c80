"""Entry points that run individual models against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendworth.models import concentration, customers, demand, marts, seasonality
from sendworth.models.staging import STAGING_VIEW, read_staged
from sendworth.sources.scratch import scratch_scope
from sendworth.sources.warehouse import Warehouse


def stage_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transfers that every model reads and register them as the temp view `stg_transfers`."""
    staged = read_staged(spark, data_dir)
    staged.createOrReplaceTempView(STAGING_VIEW)
    return staged


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and money per customer, also offered as the view `int_customer_metrics`."""
    metrics = customers.customer_metrics(read_staged(spark, data_dir))
    metrics.createOrReplaceTempView(customers.METRICS_VIEW)
    return metrics


def customer_rfm(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each customer's RFM scores, segment and top-decile flag to `dim_customer_rfm`."""
    with scratch_scope(spark):
        staged = read_staged(spark, data_dir)
        write_table = Warehouse(spark, warehouse_dir).replace
        (rfm_df,) = marts.compute_marts(
            staged, [marts.CUSTOMER_RFM], write_table
        ).values()
    return rfm_df.drop(customers.MONETARY_PENNIES_COLUMN)


def volume_concentration(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the volume shares of the top 1, 5 and 10 percent of customers to `fct_volume_concentration`."""
    shares = concentration.volume_concentration(
        customers.compute_customer_volumes(read_staged(spark, data_dir))
    )
    return Warehouse(spark, warehouse_dir).replace(
        marts.VOLUME_CONCENTRATION.table, shares
    )


def corridor_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write demand per corridor to `fct_corridor_summary` and return it sorted by descending volume."""
    return _write_and_present(
        marts.CORRIDOR_SUMMARY,
        demand.corridor_summary(read_staged(spark, data_dir)),
        warehouse_dir,
    )


def seasonality_day_of_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write demand by day of month to `fct_seasonality_day_of_month` and return it sorted by day."""
    daily = seasonality.daily_totals(read_staged(spark, data_dir))
    return _write_and_present(
        marts.DAY_OF_MONTH, seasonality.by_day_of_month(daily), warehouse_dir
    )


def seasonality_weekday(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write demand by weekday to `fct_seasonality_weekday` and return it sorted from Monday to Sunday."""
    daily = seasonality.daily_totals(read_staged(spark, data_dir))
    return _write_and_present(
        marts.WEEKDAY, seasonality.by_weekday(daily), warehouse_dir
    )


def top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight corridors by transfer count, with their median amounts."""
    return demand.get_top_corridors(
        demand.count_by_corridor_and_amount(read_staged(spark, data_dir))
    )


def currency_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer, sender and corridor counts and volume per destination currency."""
    return demand.currency_demand(read_staged(spark, data_dir))


def _write_and_present(
    mart: marts.Mart, rows: DataFrame, warehouse_dir: str | None
) -> DataFrame:
    return mart.present(
        Warehouse(rows.sparkSession, warehouse_dir).replace(mart.table, rows)
    )
