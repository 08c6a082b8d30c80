"""Entry points that run data quality tests and audits on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendworth.models.marts import MARTS, compute_marts
from sendworth.models.queries import customer_rfm
from sendworth.models.staging import read_staged
from sendworth.quality import (
    assignment,
    drift,
    feed,
    line_audits,
    profile,
    reconciliation,
    suites,
    transfer_audits,
)
from sendworth.sources.scratch import materialize, scratch_scope
from sendworth.sources.tables import read_table
from sendworth.sources.warehouse import Warehouse


def source_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Run the not-null and uniqueness tests on the landed tables and the feed, and write `source_test_results`.

    If `must_pass` is set, any failure raises `FailedTestsError`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    report = suites.check_sources(
        warehouse,
        {name: read_table(spark, data_dir, name) for name in suites.SOURCE_TESTS},
    )
    if must_pass:
        report.require(*suites.SOURCE_TESTS)
    return warehouse.read(suites.SOURCE_RESULTS_TABLE)


def mart_tests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    must_pass: bool = False,
) -> DataFrame:
    """Compute and test the five marts without publishing them, and write `mart_test_results`.

    If `must_pass` is set, any failure raises `FailedTestsError`.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope(spark):
        marts = compute_marts(
            read_staged(spark, data_dir),
            list(MARTS.values()),
            lambda _, df: materialize(df),
        )
        report = suites.check_marts(warehouse, marts)
    if must_pass:
        report.require(*MARTS)
    return (
        warehouse.read(suites.MART_RESULTS_TABLE)
        .withColumnRenamed("table_name", "mart")
        .drop("n_rows")
    )


def reconcile_volume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the customer mart, reconcile its total volume against staging, and write `reconciliation`."""
    warehouse = Warehouse(spark, warehouse_dir)
    customer_rfm(spark, data_dir, warehouse.root)
    reconciliation.reconcile_customer_mart(warehouse, read_staged(spark, data_dir))
    return warehouse.read(reconciliation.RECONCILIATION_TABLE)


def profile_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile the landed transfers and write `profile_summary` and `profile_top_corridors`."""
    transfers = read_table(spark, data_dir, "transfers")
    corridors = read_table(spark, data_dir, "corridors")
    return profile.write_profile(Warehouse(spark, warehouse_dir), transfers, corridors)


def quarantine_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split the feed into `feed_accepted` and `feed_quarantine`, and return quarantined rows with failure reasons."""
    warehouse = Warehouse(spark, warehouse_dir)
    feed.quarantine_invalid_deliveries(
        warehouse, read_table(spark, data_dir, "transfer_feed")
    )
    return warehouse.read(feed.QUARANTINE_TABLE).select(
        "feed_id", "arrived_at", "transfer_id", "failed_columns", "n_copies"
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in corridor mix and amount distribution between the landed transfers and the feed."""
    return drift.feed_drift(
        read_table(spark, data_dir, "transfers"),
        read_table(spark, data_dir, "transfer_feed"),
    )


def duplicate_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transfer ids and the excess volume they add to the marts."""
    return transfer_audits.duplicate_transfers(read_table(spark, data_dir, "transfers"))


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw invoice lines, caused by repeated data entry or overlapping sheets."""
    return line_audits.find_duplicate_lines(
        read_table(spark, data_dir, "invoice_lines")
    )


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines have conflicting customers or countries."""
    return line_audits.invoice_conflicts(read_table(spark, data_dir, "invoice_lines"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridors and currencies that are missing from their dimension table or unused by any transfer."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("transfers", "corridors", "fx_rates")
    )
    return transfer_audits.orphan_references(*tables)


def pricing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices that violate the pricing formulas or the minimum fee."""
    transfers = read_table(spark, data_dir, "transfers")
    corridors = read_table(spark, data_dir, "corridors")
    return transfer_audits.find_pricing_violations(transfers, corridors)


def sender_destination_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with multiple destinations or currencies, whose currency in the customer mart may be misleading."""
    return transfer_audits.destination_conflicts(
        read_table(spark, data_dir, "transfers")
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose amounts are high outliers for their corridor."""
    return transfer_audits.amount_outliers(read_table(spark, data_dir, "transfers"))


def destination_mix_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed distribution of sender destinations with the configured weights."""
    transfers = read_table(spark, data_dir, "transfers")
    weights = read_table(spark, data_dir, "dest_weights")
    return assignment.compare_destination_mix(transfers, weights)


def corridor_amount_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between corridor and transfer amount, which should be negligible by design."""
    return assignment.compute_amount_independence(
        read_table(spark, data_dir, "transfers")
    )
