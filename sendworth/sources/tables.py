"""Input tables and their declared schemas. Each is stored in the data directory as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "invoice_lines": """
        row_no bigint, invoice string, stock_code string, description string, quantity bigint,
        invoice_date string, price double, customer_id double, country string""",
    "invoice_files": "file_id bigint, file_name string, file_bytes binary",
    "transfers": """
        transfer_id string, customer_id string, transfer_ts timestamp_ntz, source_country string,
        dest_country string, corridor string, send_currency string, dest_currency string,
        send_amount_gbp double, fee_gbp double, total_cost_gbp double, fx_mid_rate double, fx_spread double,
        customer_rate double, recipient_amount double, fx_margin_gbp double, n_line_items bigint""",
    "transfer_feed": """
        feed_id bigint, arrived_at timestamp_ntz, transfer_id string, customer_id string,
        transfer_ts timestamp_ntz, source_country string, dest_country string, corridor string,
        dest_currency string, send_amount_gbp double, fee_gbp double""",
    "corridors": """
        corridor string, source_country string, dest_country string, dest_currency string,
        fee_pct double, min_fee_gbp double, fx_spread double""",
    "fx_rates": "currency string, gbp_mid_rate double, as_of string",
    "dest_weights": "source_country string, dest_country string, weight bigint",
    "country_currency": "country string, currency string",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def column_names(table: str) -> list[str]:
    """Return a table's declared column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Fail fast if any required columns are missing, listing all of them in the error."""
    missing = sorted(set(required) - set(available))
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read an input table with its declared schema.

    Declared columns missing from the Parquet files are read as null; missing `required` columns raise an error.
    """
    path = table_path(data_dir, table)
    if required:
        require_columns(spark.read.parquet(path).columns, required, path)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, using Arrow so the planner knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).coalesce(1)
