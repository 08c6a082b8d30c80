"""The three landed tables, produced by enrichment and consumed by the model build."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sendworth.sources.delimited import export_csv_tables, read_exported_table
from sendworth.sources.tables import SCHEMAS, column_names, read_table
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each landed table's source name in a data directory to its name in a warehouse or export.
WAREHOUSE_TABLE_NAMES = {
    "transfers": "fct_transfers",
    "corridors": "dim_corridor",
    "fx_rates": "dim_fx",
}


@dataclass(frozen=True)
class LandedTables:
    """The transfer fact table with its corridor and FX rate dimensions."""

    transfers: DataFrame
    corridors: DataFrame
    fx_rates: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> LandedTables:
        """Read the tables from a data directory. Each must contain all columns in its declared schema."""
        return cls(
            **{
                name: read_table(spark, data_dir, name, column_names(name))
                for name in WAREHOUSE_TABLE_NAMES
            }
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> LandedTables:
        """Read the tables written to a warehouse by enrichment or `load`."""
        return cls(
            **{
                name: warehouse.read(table)
                for name, table in WAREHOUSE_TABLE_NAMES.items()
            }
        )

    @classmethod
    def from_delivery(cls, spark: SparkSession, export_dir: str) -> LandedTables:
        """Read the tables from a CSV export using the declared schemas."""
        return cls(
            *(
                read_exported_table(spark, export_dir, table, SCHEMAS[name])
                for name, table in WAREHOUSE_TABLE_NAMES.items()
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables, keyed by source name."""
        return {name: getattr(self, name) for name in WAREHOUSE_TABLE_NAMES}

    def export(self, output_dir: str) -> None:
        """Export the three tables as CSV files, overwriting any previous export."""
        export_csv_tables(self.transfers.sparkSession, output_dir, self._as_stored())
        log.info(
            "delivered %s to %s", ", ".join(WAREHOUSE_TABLE_NAMES.values()), output_dir
        )

    def load(self, warehouse: Warehouse) -> dict[str, int]:
        """Create or replace the three warehouse tables, and return the row count of each."""
        row_counts = {
            name: df.count()
            for name, df in warehouse.replace_all(self._as_stored()).items()
        }
        log.info("rows loaded: %s", row_counts)
        return row_counts

    def _as_stored(self) -> dict[str, DataFrame]:
        return {WAREHOUSE_TABLE_NAMES[name]: df for name, df in self.tables().items()}
