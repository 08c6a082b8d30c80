"""Data quality test suites for the landed tables, the feed and the marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from sendworth.models import marts
from sendworth.models.concentration import SHARE_COLUMNS
from sendworth.models.rfm import QUINTILES, SCORES, SEGMENTS
from sendworth.quality.checks import (
    AcceptedRange,
    AcceptedValues,
    CheckReport,
    NotNull,
    Unique,
    run_checks,
)
from sendworth.sources.warehouse import Warehouse

SOURCE_RESULTS_TABLE = "source_test_results"
MART_RESULTS_TABLE = "mart_test_results"

# Columns that must be non-null for a transfer to be counted.
REQUIRED_TRANSFER_COLUMNS = (
    "corridor",
    "customer_id",
    "send_amount_gbp",
    "transfer_id",
)

_TRANSFER_CHECKS = [NotNull(name) for name in REQUIRED_TRANSFER_COLUMNS]
_CORRIDOR_CHECKS = [NotNull("corridor"), Unique("corridor")]

SOURCE_TESTS = {
    "transfers": _TRANSFER_CHECKS,
    "transfer_feed": _TRANSFER_CHECKS,
    "corridors": _CORRIDOR_CHECKS,
    "fx_rates": [NotNull("currency"), Unique("currency")],
}

MART_TESTS = {
    marts.CUSTOMER_RFM.table: [
        NotNull("customer_id"),
        Unique("customer_id"),
        *(AcceptedValues(score, range(1, QUINTILES + 1)) for score in SCORES),
        NotNull("rfm_segment"),
        AcceptedValues("rfm_segment", SEGMENTS),
        NotNull("top_currency"),
        AcceptedRange("monetary_gbp", at_least=0),
    ],
    marts.VOLUME_CONCENTRATION.table: [
        AcceptedRange(share, 0, 100) for share in SHARE_COLUMNS
    ],
    marts.CORRIDOR_SUMMARY.table: [
        *_CORRIDOR_CHECKS,
        AcceptedRange("n_transfers", at_least=1),
        AcceptedRange("total_volume_gbp", at_least=0),
    ],
    marts.DAY_OF_MONTH.table: [
        NotNull("day_of_month"),
        AcceptedRange("day_of_month", 1, 31),
    ],
    marts.WEEKDAY.table: [
        NotNull("iso_dow"),
        AcceptedRange("iso_dow", 1, 7),
        NotNull("day_name"),
    ],
}


def check_sources(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> CheckReport:
    """Run the source tests on `tables`, keyed by table name, and write the results to `source_test_results`."""
    return CheckReport.of(
        warehouse.replace(SOURCE_RESULTS_TABLE, run_checks(tables, SOURCE_TESTS))
    )


def check_marts(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> CheckReport:
    """Run the mart tests on `tables`, keyed by table name, and write the results to `mart_test_results`."""
    return CheckReport.of(
        warehouse.replace(MART_RESULTS_TABLE, run_checks(tables, MART_TESTS))
    )
