"""Roll invoice lines up to one transfer per invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.enrichment.cleaning import invoice_subtotals, is_cancellation
from sendworth.functions.money import sum_pounds

# Row numbers of the first non-null customer and country in a partial transfer aggregate.
ORDER_COLUMNS = ("customer_row_no", "country_row_no")


def roll_up_invoices(lines: DataFrame) -> DataFrame:
    """Aggregate valid lines into one transfer per invoice, with the earliest timestamp and the total amount.

    If lines conflict, use the first non-null customer and country in export order.
    """
    return combine_transfers(partial_transfers(lines)).drop(*ORDER_COLUMNS)


def partial_transfers(lines: DataFrame) -> DataFrame:
    """Build partial transfer aggregates from the valid raw lines, usually one row per invoice."""
    return invoice_subtotals(lines.filter(~is_cancellation())).select(
        F.col("invoice").alias("transfer_id"),
        "customer_id",
        F.col("invoice_ts").alias("transfer_ts"),
        F.col("country").alias("source_country"),
        F.col("amount_gbp").alias("send_amount_gbp"),
        F.col("n_lines").alias("n_line_items"),
        F.col("row_no").alias("customer_row_no"),
        F.when(F.col("country").isNotNull(), F.col("row_no")).alias("country_row_no"),
    )


def combine_transfers(pieces: DataFrame) -> DataFrame:
    """Merge partial aggregates by transfer ID, preserving the schema so late-arriving lines can be merged in."""
    return pieces.groupBy("transfer_id").agg(
        F.min_by("customer_id", "customer_row_no").alias("customer_id"),
        F.min("transfer_ts").alias("transfer_ts"),
        F.min_by("source_country", "country_row_no").alias("source_country"),
        sum_pounds("send_amount_gbp").alias("send_amount_gbp"),
        F.sum("n_line_items").alias("n_line_items"),
        *(F.min(name).alias(name) for name in ORDER_COLUMNS),
    )


def count_transfers(transfers: DataFrame) -> dict[str, int]:
    """Count the valid lines, transfers and distinct senders in the aggregated transfers."""
    counts = transfers.agg(
        F.coalesce(F.sum("n_line_items"), F.lit(0)).alias("lines_kept"),
        F.count("*").alias("transfers"),
        F.count_distinct("customer_id").alias("senders"),
    )
    return counts.first().asDict()
