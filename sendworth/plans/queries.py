"""Entry points that run the end-to-end pipelines on the tables in a data directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.enrichment.lookups import Lookups
from sendworth.enrichment.regrain import partial_transfers
from sendworth.models.customers import MONETARY_PENNIES_COLUMN
from sendworth.models.marts import CUSTOMER_RFM
from sendworth.models.staging import read_staged
from sendworth.operators.joins import lookup_join
from sendworth.plans.build import (
    PREVIEW_ROWS,
    build,
    build_summary,
    mart_inventory,
    preview,
    preview_model_rows,
)
from sendworth.plans.dashboard import refresh_dashboard
from sendworth.plans.enrich import enrich_files, enrich_lines, ingest_files
from sendworth.plans.landing import LandedTables
from sendworth.plans.refresh import publish, read_output_totals, refresh
from sendworth.sources.invoice_files import REQUIRED_COLUMNS
from sendworth.sources.tables import read_table
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXPORTS_FOLDER = "exports"


def ingest_invoice_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse invoice files in either header format into a single typed table, `raw_invoice_lines`."""
    return ingest_files(
        Warehouse(spark, warehouse_dir), read_table(spark, data_dir, "invoice_files")
    )


def enrich_invoice_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Transform invoice files into priced transfers, write the warehouse tables and export them as CSV files."""
    warehouse = Warehouse(spark, warehouse_dir)
    files = read_table(spark, data_dir, "invoice_files")
    lookups = Lookups.read(spark, data_dir)
    return enrich_files(
        files, lookups, f"{warehouse.root}/{EXPORTS_FOLDER}", warehouse
    ).landed.transfers


def enrich_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Transform the invoice lines table into `fct_transfers`, `dim_corridor` and `dim_fx`."""
    warehouse = Warehouse(spark, warehouse_dir)
    return enrich_lines(
        warehouse, _read_validated_lines(spark, data_dir), Lookups.read(spark, data_dir)
    ).landed.transfers


def export_and_load_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the landed tables as CSV, load them into a warehouse and return the facts joined to their dimensions."""
    warehouse = Warehouse(spark, warehouse_dir)
    export_dir = f"{warehouse.root}/{EXPORTS_FOLDER}"
    LandedTables.from_folder(spark, data_dir).export(export_dir)
    LandedTables.from_delivery(spark, export_dir).load(warehouse)
    loaded = LandedTables.from_warehouse(warehouse)
    tariffs = loaded.corridors.select("corridor", "fee_pct", "min_fee_gbp")
    rate_labels = loaded.fx_rates.select(
        F.col("currency").alias("dest_currency"), "as_of"
    )
    return lookup_join(
        lookup_join(loaded.transfers, tariffs, ["corridor"]),
        rate_labels,
        ["dest_currency"],
    )


def build_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    models: Sequence[str] | None = None,
    model: str | None = None,
) -> DataFrame:
    """Run the full model build and return each mart's row count, volume and failed test count.

    Logs the first five rows of `model`, which defaults to the first mart built.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    model = model or (models[0] if models else CUSTOMER_RFM.table)
    build(warehouse, LandedTables.from_folder(spark, data_dir), models)
    for row in preview(warehouse, model).collect():
        log.info("preview of %s: %s", model, row.asDict())
    return build_summary(warehouse)


def finish_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted build, including tests and reconciliation, and report which run wrote each mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    build(warehouse, LandedTables.from_folder(spark, data_dir), resume=True)
    return mart_inventory(warehouse)


def preview_model(
    spark: SparkSession,
    data_dir: str,
    model: str = CUSTOMER_RFM.table,
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Preview the first rows of a view or mart before it is built, without accessing a warehouse."""
    return preview_model_rows(read_staged(spark, data_dir), model, rows)


def refresh_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish tables, exports and marts, republish with the feed merged in, and return output totals for both runs."""
    warehouse = Warehouse(spark, warehouse_dir)
    export_dir = f"{warehouse.root}/{EXPORTS_FOLDER}"

    def snapshot_totals(publication: int) -> DataFrame:
        publication_col = F.lit(publication).cast("bigint").alias("publication")
        return read_output_totals(spark, warehouse.root, export_dir).select(
            publication_col, "*"
        )

    publish(warehouse, LandedTables.from_folder(spark, data_dir), export_dir)
    initial_totals = snapshot_totals(1)
    refresh(warehouse, read_table(spark, data_dir, "transfer_feed"), export_dir)
    return initial_totals.union(snapshot_totals(2))


def segment_customers_end_to_end(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run enrichment and the model build end to end, from invoice lines to stored customer segments."""
    warehouse = Warehouse(spark, warehouse_dir)
    lines = _read_validated_lines(spark, data_dir)
    landed = enrich_lines(warehouse, lines, Lookups.read(spark, data_dir)).landed
    build(
        warehouse,
        landed,
        upstream={"lines_v": partial_transfers(lines).select("send_amount_gbp")},
    )
    return warehouse.read(CUSTOMER_RFM.table).drop(MONETARY_PENNIES_COLUMN)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the tables behind the value dashboard and return its headline metrics."""
    return refresh_dashboard(
        Warehouse(spark, warehouse_dir), read_staged(spark, data_dir)
    )


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, data_dir, "invoice_lines", required=["row_no", *REQUIRED_COLUMNS]
    )
