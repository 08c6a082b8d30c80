"""Entry points that run individual enrichment steps on the tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sendworth.enrichment import cleaning, pricing, regrain, routing, tariffs
from sendworth.sources import invoice_files
from sendworth.sources.scratch import materialize, scratch_scope
from sendworth.sources.tables import read_table
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each invoice file for the required columns and list any that are missing."""
    return invoice_files.check_headers(read_table(spark, data_dir, "invoice_files"))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid invoice lines and log how many were read, kept and dropped."""
    lines = read_table(spark, data_dir, "invoice_lines")
    log.info(
        "lines read: %(read)d, kept: %(kept)d, dropped: %(dropped)d",
        cleaning.count_lines(lines),
    )
    header_columns = ["row_no", "invoice", "customer_id", "invoice_ts", "country"]
    return cleaning.filter_valid_lines(lines).select(
        *header_columns, "stock_code", "quantity", "price", "line_amount_gbp"
    )


def clean_accounting(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count lines by cleaning outcome and write the rejected ones to `dropped_lines` for inspection."""
    lines = read_table(spark, data_dir, "invoice_lines")
    dropped = Warehouse(spark, warehouse_dir).replace(
        "dropped_lines", cleaning.dropped_lines(lines)
    )
    return cleaning.count_outcomes(dropped, lines.count())


def regrain_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one transfer per invoice to `invoice_transfers` and log the transfer and sender counts."""
    transfers = Warehouse(spark, warehouse_dir).replace(
        "invoice_transfers", _build_transfers(spark, data_dir)
    )
    log.info(
        "transfers: %(transfers)d, senders: %(senders)d",
        regrain.count_transfers(transfers),
    )
    return transfers


def assign_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample one destination for each sender in the invoice lines."""
    return _assign_sender_destinations(_build_transfers(spark, data_dir), data_dir)


def build_corridor_dim(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive corridors and their tariffs from the invoice lines and write them to `dim_corridor`."""
    with scratch_scope(spark):
        transfers = materialize(
            _build_transfers(spark, data_dir).drop("send_amount_gbp", "n_line_items")
        )
        routed = routing.route(
            transfers, _assign_sender_destinations(transfers, data_dir)
        )
        return Warehouse(spark, warehouse_dir).replace(
            "dim_corridor", tariffs.build_corridor_dimension(routed)
        )


def price_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice all landed transfers at current tariffs and rates, keeping the original fee as `old_fee_gbp`."""
    transfers = read_table(spark, data_dir, "transfers").withColumnRenamed(
        "fee_gbp", "old_fee_gbp"
    )
    priced = pricing.price(
        transfers,
        read_table(spark, data_dir, "corridors"),
        read_table(spark, data_dir, "fx_rates"),
    )
    return priced.select(
        "transfer_id",
        "corridor",
        "send_amount_gbp",
        "old_fee_gbp",
        "fx_mid_rate",
        "fx_spread",
        *pricing.PRICE_COLUMNS,
    )


def _build_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return regrain.roll_up_invoices(read_table(spark, data_dir, "invoice_lines"))


def _assign_sender_destinations(transfers: DataFrame, data_dir: str) -> DataFrame:
    spark = transfers.sparkSession
    return routing.sample_destinations(
        transfers,
        read_table(spark, data_dir, "dest_weights"),
        read_table(spark, data_dir, "country_currency"),
    )
