"""Cancellation reports. Cleaning drops cancellations but keeps the sales, which overstates some customers' value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.enrichment.cleaning import (
    normalized_customer_id,
    invoice_subtotals,
    is_cancellation,
    filter_valid_lines,
)
from sendworth.functions.money import to_pennies, to_pounds, to_wide_decimal
from sendworth.functions.times import parse_invoice_timestamp, seconds_between
from sendworth.models.rfm import top_decile_spec
from sendworth.operators.asof import asof_join
from sendworth.operators.joins import lookup_join
from sendworth.operators.ranking import with_ntiles
from sendworth.sources.scratch import materialize


def match_to_sales(lines: DataFrame) -> DataFrame:
    """As-of join each cancellation to the latest sale at or before it with the same customer, product and price."""
    lines = lines.withColumn("customer", normalized_customer_id())
    join_keys = ["customer", "stock_code", "price"]
    invoice_ts = parse_invoice_timestamp("invoice_date").alias("invoice_ts")
    cancellations = materialize(
        lines.filter(is_cancellation()).select(
            "row_no", "invoice", "quantity", *join_keys, invoice_ts
        )
    )
    # Few items are ever cancelled, so semi-join first to avoid cleaning and sorting unrelated sales.
    sales = filter_valid_lines(
        lookup_join(
            lines, cancellations.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    )
    matched = asof_join(
        cancellations, sales, join_keys, "invoice_ts", ["row_no", "quantity"]
    )
    is_full_cancellation = F.coalesce(
        F.abs(to_wide_decimal("quantity")) >= F.col("match.quantity"), F.lit(False)
    )
    return matched.select(
        "row_no",
        "invoice",
        F.col("match.row_no").alias("sale_row_no"),
        seconds_between("match.invoice_ts", "invoice_ts").alias("seconds_after"),
        F.when(F.col("match").isNotNull(), is_full_cancellation).alias("is_full"),
    )


def net_value(lines: DataFrame) -> DataFrame:
    """Return each customer's gross value and value net of cancellations, with a top-decile flag for each."""
    quantity = F.col("quantity").cast("double")
    amount = to_pennies("amount_gbp")
    unsigned_lines = lines.withColumn(
        "quantity", F.when(is_cancellation(), F.abs(quantity)).otherwise(quantity)
    )
    customers = materialize(
        invoice_subtotals(unsigned_lines)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(~is_cancellation(), amount)).alias("gross"),
            F.sum(F.when(is_cancellation(), amount).otherwise(0)).alias("cancelled"),
        )
        .filter(F.col("gross").isNotNull())
        .withColumn("net", F.col("gross") - F.col("cancelled"))
    )
    decile_specs = {
        f"{name}_decile": top_decile_spec(name) for name in ("gross", "net")
    }
    return with_ntiles(customers, decile_specs, "customer_id").select(
        "customer_id",
        *(
            to_pounds(name).alias(f"{name}_gbp")
            for name in ("gross", "cancelled", "net")
        ),
        *(
            (F.col(f"{name}_decile") == 1).alias(f"{name}_top_decile")
            for name in ("gross", "net")
        ),
    )
