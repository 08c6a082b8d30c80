"""Streaming jobs over invoice files and invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sendworth.enrichment.cleaning import filter_valid_lines
from sendworth.enrichment.regrain import (
    ORDER_COLUMNS,
    combine_transfers,
    partial_transfers,
)
from sendworth.functions.money import sum_pounds
from sendworth.incremental.merging import merge_partial_aggregates
from sendworth.session import run_concurrently
from sendworth.sources import invoice_files
from sendworth.sources.scratch import materialize
from sendworth.sources.warehouse import Warehouse
from sendworth.streaming.runner import start

LINES_TABLE = "live_clean_lines"
REJECTED_TABLE = "live_rejected_files"
FILE_LEDGER_TABLE = "live_file_ledger"
TRANSFERS_TABLE = "live_invoice_transfers"


def start_ingest(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Parse and clean files as they arrive: append valid lines, quarantine rejected files, and log every file."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(invoice_files.parse_lines(batch_df).drop("description"))
        valid_df = filter_valid_lines(parsed_df)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(LINES_TABLE, valid_df, batch=batch_id),
            lambda: warehouse.append(
                REJECTED_TABLE, invoice_files.rejected_files(batch_df), batch=batch_id
            ),
        )
        # Write the ledger last, so that it only lists files that have been fully ingested.
        warehouse.append(
            FILE_LEDGER_TABLE,
            _build_ledger_entries(batch_df, parsed_df, valid_df),
            batch=batch_id,
        )

    return start("ingest", files, warehouse, process_batch, every)


def start_regrain(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate lines into one transfer per invoice, rewriting only partitions with updated invoices."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_partial_aggregates(
            warehouse,
            TRANSFERS_TABLE,
            partial_transfers(batch_df),
            ["transfer_id"],
            combine_transfers,
            batch_id,
        )

    return start(
        "regrain",
        lines.drop("stock_code", "description"),
        warehouse,
        process_batch,
        every,
    )


def read_current_transfers(warehouse: Warehouse) -> DataFrame:
    """Read the transfers aggregated from all lines streamed so far."""
    return warehouse.read(TRANSFERS_TABLE).drop(*ORDER_COLUMNS)


def _build_ledger_entries(
    files: DataFrame, parsed_df: DataFrame, valid_df: DataFrame
) -> DataFrame:
    parsed_stats = parsed_df.groupBy("file_id").agg(F.count("*").alias("n_records"))
    valid_stats = valid_df.groupBy("file_id").agg(
        F.count("*").alias("n_kept"), sum_pounds("line_amount_gbp").alias("kept_gbp")
    )
    return (
        invoice_files.check_headers(files)
        .join(parsed_stats, "file_id", "left")
        .join(valid_stats, "file_id", "left")
        .fillna(0)
    )
