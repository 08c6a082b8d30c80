"""Validate and clean invoice lines, and report why invalid lines are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import is_finite, percent, round_scaled, sum_pounds
from sendworth.functions.times import parse_invoice_timestamp

# Placeholder for a null invoice number or country when it is used as part of a key.
MISSING_TEXT = "nan"

KEPT = "kept"
OUTCOMES = ("no_customer", "cancellation", "not_positive", "bad_date", KEPT)


def has_customer() -> Column:
    """Return whether the line has a customer ID. IDs are stored as floats, so NaN also counts as missing."""
    return F.col("customer_id").isNotNull() & ~F.isnan("customer_id")


def is_cancellation() -> Column:
    """Return whether the invoice number starts with C or c. False for a null invoice number."""
    invoice = F.col("invoice")
    return invoice.isNotNull() & (invoice.startswith("C") | invoice.startswith("c"))


def has_positive_amount() -> Column:
    """Return whether quantity and price are both non-null, finite and positive."""
    valid_qty, valid_price = (
        F.col(name).isNotNull() & (F.col(name) > 0) & is_finite(name)
        for name in ("quantity", "price")
    )
    return valid_qty & valid_price


def normalized_customer_id() -> Column:
    """Format the customer ID as an integer string so that 12346.0 and 12346 match. Null if the ID is missing."""
    raw_id = F.col("customer_id")
    formatted_id = F.coalesce(
        raw_id.try_cast("bigint").cast("string"), F.format_string("%.0f", raw_id)
    )
    return F.when(has_customer(), formatted_id)


def line_amount() -> Column:
    """Return quantity times price, rounded to the penny."""
    return round_scaled(F.col("quantity") * F.col("price"), 2)


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Keep non-cancellation lines that have a customer ID, a positive amount and a parseable timestamp.

    Duplicate lines are retained. Adds `line_amount_gbp` and replaces the `invoice_date` string with `invoice_ts`.
    """
    return _normalize_invoice_fields(lines.filter(_is_valid_send())).withColumn(
        "line_amount_gbp", line_amount()
    )


def invoice_subtotals(lines: DataFrame) -> DataFrame:
    """Compute the minimum `row_no`, `n_lines` and `amount_gbp` per invoice, customer, country and timestamp.

    All cleaning rules apply except the cancellation filter. These four fields repeat on every line of an invoice,
    so aggregating first leaves far fewer rows to shuffle and timestamps to parse.
    """
    return _normalize_invoice_fields(
        lines.filter(has_customer() & has_positive_amount())
        .groupBy("invoice", "customer_id", "country", "invoice_date")
        .agg(
            F.min("row_no").alias("row_no"),
            F.count("*").alias("n_lines"),
            sum_pounds(line_amount()).alias("amount_gbp"),
        )
    )


def label_outcomes(lines: DataFrame) -> DataFrame:
    """Add `outcome`: the first cleaning rule that drops the line, or "kept"."""
    outcome = (
        F.when(~has_customer(), "no_customer")
        .when(is_cancellation(), "cancellation")
        .when(~has_positive_amount(), "not_positive")
        .when(parse_invoice_timestamp("invoice_date").isNull(), "bad_date")
        .otherwise(KEPT)
    )
    return lines.withColumn("outcome", outcome)


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the lines dropped by cleaning, with all original columns and their `outcome`."""
    return label_outcomes(lines).filter(F.col("outcome") != KEPT)


def count_lines(lines: DataFrame) -> dict[str, int]:
    """Count the lines read, kept and dropped. Each distinct timestamp is parsed only once."""
    timestamp_counts = lines.groupBy(
        F.when(_is_valid_send(), F.col("invoice_date")).alias("text")
    ).count()
    valid_count = F.when(parse_invoice_timestamp("text").isNotNull(), F.col("count"))
    n_read, n_valid = (
        total or 0
        for total in timestamp_counts.agg(F.sum("count"), F.sum(valid_count)).first()
    )
    return {"read": n_read, "kept": n_valid, "dropped": n_read - n_valid}


def count_outcomes(dropped: DataFrame, n_read: int) -> DataFrame:
    """Count lines per outcome from the dropped lines and the total read. Always returns all five outcomes."""
    counts = {
        outcome: F.count_if(F.col("outcome") == outcome) for outcome in OUTCOMES
    } | {KEPT: n_read - F.count("*")}
    return (
        dropped.agg(*(count.alias(outcome) for outcome, count in counts.items()))
        .unpivot([], list(OUTCOMES), "outcome", "n_lines")
        .withColumn("line_pct", percent("n_lines", F.lit(n_read)))
    )


def _is_valid_send() -> Column:
    """Return whether the line passes all cleaning rules that do not require timestamp parsing."""
    return has_customer() & ~is_cancellation() & has_positive_amount()


def _normalize_invoice_fields(df: DataFrame) -> DataFrame:
    """Normalize the invoice number, customer ID and timestamp, dropping rows with an unparseable timestamp."""
    # Wrapping the timestamp in a generator (explode) ensures it is parsed once. As a plain column it would be
    # parsed again for the filter, which would also be pushed down below any aggregation.
    invoice_ts = F.explode(F.array(parse_invoice_timestamp("invoice_date")))
    return (
        df.withColumn("invoice_ts", invoice_ts)
        .filter(F.col("invoice_ts").isNotNull())
        .withColumns(
            {
                "invoice": F.coalesce("invoice", F.lit(MISSING_TEXT)),
                "customer_id": normalized_customer_id(),
            }
        )
        .drop("invoice_date")
    )
