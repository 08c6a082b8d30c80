"""Streaming jobs that process all available input in a data directory and then stop.

Rerunning a job with the same `warehouse_dir` processes only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendworth.sources.tables import read_table, table_path
from sendworth.sources.warehouse import Warehouse
from sendworth.streaming import feed, invoices, senders
from sendworth.streaming.runner import read_table_stream


def stream_ingest_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate, parse and clean incoming invoice files, and return the per-file ingestion ledger."""
    warehouse = Warehouse(spark, warehouse_dir)
    invoices.start_ingest(
        _read_input_stream(spark, data_dir, "invoice_files"), warehouse
    ).awaitTermination()
    return warehouse.read(invoices.FILE_LEDGER_TABLE).drop(
        "file_name", "missing_columns"
    )


def stream_regrain_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate invoice lines into one stored transfer per invoice."""
    warehouse = Warehouse(spark, warehouse_dir)
    invoices.start_regrain(
        _read_input_stream(spark, data_dir, "invoice_lines"), warehouse
    ).awaitTermination()
    return invoices.read_current_transfers(warehouse)


def stream_price_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Price each feed delivery once, using the current tariffs and FX rates."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = _read_input_stream(spark, data_dir, "transfer_feed")
    feed.start_pricing(
        deliveries, _make_dimension_loader(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(feed.PRICED_TABLE)


def stream_corridor_daily_volume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain daily volume per corridor, applying corrections up to a week late and quarantining later ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed.start_daily_volume(
        _read_input_stream(spark, data_dir, "transfer_feed"), warehouse
    ).awaitTermination()
    return warehouse.read(feed.DAILY_TABLE)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate the feed's source test results and integrity counters by arrival hour."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = _read_input_stream(spark, data_dir, "transfer_feed")
    feed.start_quality_monitor(
        deliveries, _make_dimension_loader(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read(feed.QUALITY_TABLE)


def stream_customer_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain recency, frequency and monetary (RFM) metrics per customer from a stream of transfers."""
    warehouse = Warehouse(spark, warehouse_dir)
    senders.start_customer_metrics(
        _read_input_stream(spark, data_dir, "transfers"), warehouse
    ).awaitTermination()
    return senders.read_current_metrics(warehouse)


def stream_sender_bursts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect bursts of transfers in quick succession, which inflate a sender's frequency without indicating loyalty."""
    warehouse = Warehouse(spark, warehouse_dir)
    senders.start_bursts(
        _read_input_stream(spark, data_dir, "transfers"), warehouse
    ).awaitTermination()
    return senders.read_current_bursts(warehouse)


def stream_high_value_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain one alert per sender, recording when their lifetime volume first reached 10,000 GBP."""
    warehouse = Warehouse(spark, warehouse_dir)
    senders.start_alerts(
        _read_input_stream(spark, data_dir, "transfers"), warehouse
    ).awaitTermination()
    return warehouse.read(senders.ALERTS_TABLE)


def _read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table_stream(spark, table_path(data_dir, table), table)


def _make_dimension_loader(spark: SparkSession, data_dir: str) -> feed.DimensionLoader:
    return lambda: (
        read_table(spark, data_dir, "corridors"),
        read_table(spark, data_dir, "fx_rates"),
    )
