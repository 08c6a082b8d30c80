"""Enrichment job: transform raw invoice lines or files into priced transfers and their dimension tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.enrichment.lookups import Lookups
from sendworth.enrichment.pricing import SEND_CURRENCY, price
from sendworth.enrichment.regrain import count_transfers, roll_up_invoices
from sendworth.enrichment.routing import sample_destinations, route
from sendworth.enrichment.tariffs import build_corridor_dimension
from sendworth.plans.landing import WAREHOUSE_TABLE_NAMES, LandedTables
from sendworth.quality.profile import write_profile
from sendworth.session import run_concurrently
from sendworth.sources import invoice_files
from sendworth.sources.scratch import materialize, scratch_scope
from sendworth.sources.tables import column_names, require_columns
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW_LINES_TABLE = "raw_invoice_lines"
REJECTED_FILES_TABLE = "rejected_files"
MAX_LOGGED_REJECTIONS = 10


@dataclass(frozen=True)
class EnrichmentResult:
    """Output tables and record counts of an enrichment run."""

    landed: LandedTables
    lines_read: int
    lines_kept: int
    transfers: int
    senders: int

    @property
    def lines_dropped(self) -> int:
        """The number of lines that failed a cleaning rule."""
        return self.lines_read - self.lines_kept

    def __str__(self) -> str:
        return (
            f"lines read: {self.lines_read}, kept: {self.lines_kept}, dropped: {self.lines_dropped}; "
            f"transfers: {self.transfers}, senders: {self.senders}"
        )


def ingest_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load all valid files into one table and return it. Record invalid files in `rejected_files`."""
    lines, rejected = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(RAW_LINES_TABLE, invoice_files.parse_lines(files)),
        lambda: warehouse.replace(
            REJECTED_FILES_TABLE, invoice_files.rejected_files(files)
        ),
    )
    for file in rejected.drop("file_bytes").take(MAX_LOGGED_REJECTIONS):
        log.warning(
            "rejected %s, which lacks: %s (see %s)",
            file.file_name,
            file.missing_columns,
            REJECTED_FILES_TABLE,
        )
    return lines


def enrich_lines(
    warehouse: Warehouse, lines: DataFrame, lookups: Lookups
) -> EnrichmentResult:
    """Transform raw invoice lines into `fct_transfers`, `dim_corridor` and `dim_fx`.

    Lines are aggregated map-side, and all later steps run at transfer grain. Every step is deterministic,
    so rerunning an interrupted job writes the same tables.
    """
    require_columns(
        lines.columns,
        ["row_no", *invoice_files.REQUIRED_COLUMNS],
        "the table of invoice lines",
    )
    with scratch_scope(warehouse.spark):
        transfers, fx_rates, lines_read = run_concurrently(
            warehouse.spark,
            lambda: materialize(roll_up_invoices(lines)),
            lambda: warehouse.replace(
                WAREHOUSE_TABLE_NAMES["fx_rates"], lookups.fx_rates
            ),
            lines.count,
        )
        destinations = materialize(
            sample_destinations(
                transfers, lookups.dest_weights, lookups.country_currency
            )
        )
        routed = route(transfers, destinations)
        corridors = warehouse.replace(
            WAREHOUSE_TABLE_NAMES["corridors"], build_corridor_dimension(routed)
        )
        priced = price(routed, corridors, fx_rates).withColumn(
            "send_currency", F.lit(SEND_CURRENCY)
        )
        facts, counts = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                WAREHOUSE_TABLE_NAMES["transfers"],
                priced.select(*column_names("transfers")),
            ),
            lambda: count_transfers(transfers),
        )
    result = EnrichmentResult(
        LandedTables(facts, corridors, fx_rates), lines_read, **counts
    )
    log.info("%s", result)
    return result


def enrich_and_export(
    lines: DataFrame,
    lookups: Lookups,
    output_dir: str,
    warehouse: Warehouse | None = None,
) -> EnrichmentResult:
    """Enrich raw lines, profile the result and export the three tables to `output_dir` as CSV files.

    If `warehouse` is given, the tables and the validation profile are created or replaced there.
    """
    warehouse = warehouse or Warehouse(lines.sparkSession)
    result = enrich_lines(warehouse, lines, lookups)
    run_concurrently(
        warehouse.spark,
        lambda: write_profile(
            warehouse, result.landed.transfers, result.landed.corridors
        ),
        lambda: result.landed.export(output_dir),
    )
    return result


def enrich_files(
    files: DataFrame,
    lookups: Lookups,
    output_dir: str,
    warehouse: Warehouse | None = None,
) -> EnrichmentResult:
    """Ingest invoice files and run `enrich_and_export`. Files missing a required column are quarantined."""
    warehouse = warehouse or Warehouse(files.sparkSession)
    lines = invoice_files.assign_row_numbers(ingest_files(warehouse, files))
    return enrich_and_export(lines, lookups, output_dir, warehouse)
