"""The typed staging view over raw transfers that every model reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.sources.tables import read_table

STAGING_VIEW = "stg_transfers"


def stage(transfers: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast the columns the models use and truncate the timestamp to a date. No rows are filtered or deduplicated.

    `extra_cols` are passed through after the staged columns.
    """

    def cast_columns(dtype: str, *names: str) -> list:
        return [F.col(name).cast(dtype) for name in names]

    return transfers.select(
        *cast_columns("string", "transfer_id", "customer_id"),
        F.col("transfer_ts").cast("date").alias("transfer_date"),
        *cast_columns(
            "string", "source_country", "dest_country", "corridor", "dest_currency"
        ),
        *cast_columns("double", "send_amount_gbp", "fee_gbp"),
        *extra_cols,
    )


def read_staged(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read and stage the transfers in `data_dir`."""
    return stage(read_table(spark, data_dir, "transfers"), *extra_cols)


def filter_dated_transfers(staged: DataFrame) -> DataFrame:
    """Return the staged transfers with a non-null `transfer_date`."""
    return staged.filter(F.col("transfer_date").isNotNull())
