"""Declarative data quality tests. All tests on a table run in at most two scans."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NotNull:
    """Counts rows where the column is null. All other tests ignore nulls."""

    test: ClassVar[str] = "not_null"
    column: str

    def row_fails(self) -> Column:
        """Return a predicate that matches failing rows."""
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange:
    """Counts rows outside the inclusive bounds."""

    test: ClassVar[str] = "accepted_range"
    column: str
    at_least: float | None = None
    at_most: float | None = None

    def row_fails(self) -> Column:
        """Return a predicate that matches failing rows. An omitted bound compares as null, so it is ignored."""
        return (F.col(self.column) < F.lit(self.at_least)) | (
            F.col(self.column) > F.lit(self.at_most)
        )


@dataclass(frozen=True)
class Unique:
    """Counts distinct values that occur more than once."""

    test: ClassVar[str] = "unique"
    allowed_occurrences: ClassVar[int] = 1
    column: str

    def suspect(self) -> Column:
        """Return the value to check for duplicates."""
        return F.col(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Counts distinct values that are not in the accepted list."""

    test: ClassVar[str] = "accepted_values"
    allowed_occurrences: ClassVar[int] = 0
    column: str
    values: Sequence

    def suspect(self) -> Column:
        """Return the value if it is not in the accepted list, otherwise null."""
        return F.when(~F.col(self.column).isin(*self.values), F.col(self.column))


RowCheck = NotNull | AcceptedRange
ValueCheck = Unique | AcceptedValues
Check = RowCheck | ValueCheck


class FailedTestsError(RuntimeError):
    """Raised when data tests required by a job fail."""


@dataclass(frozen=True)
class CheckReport:
    """Results of a test run, one row per test."""

    results: list[Row]

    @classmethod
    def of(cls, results_df: DataFrame) -> CheckReport:
        """Collect and log the results of `run_checks`."""
        report = cls(sorted(results_df.collect()))
        for result in report.results:
            log.log(
                logging.INFO if result.passed else logging.WARNING,
                _format_result(result),
            )
        log.info(
            "%d of %d tests passed",
            sum(result.passed for result in report.results),
            len(report.results),
        )
        return report

    @property
    def passed(self) -> bool:
        """Whether every test passed."""
        return all(result.passed for result in self.results)

    def require(self, *tables: str) -> None:
        """Raise `FailedTestsError` if any test on the given tables failed."""
        failed = [
            _format_result(result)
            for result in self.results
            if result.table_name in tables and not result.passed
        ]
        if failed:
            raise FailedTestsError("; ".join(failed))


def run_checks(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Run each table's test suite and return (table_name, column_name, test, n_rows, failures, passed)."""
    results = []
    for name, rows in tables.items():
        for check_type, count_failures in (
            (RowCheck, _count_row_failures),
            (ValueCheck, _count_value_failures),
        ):
            checks = [check for check in suites[name] if isinstance(check, check_type)]
            if checks:
                results.append(
                    _explode_check_results(name, checks, count_failures(rows, checks))
                )
    return reduce(DataFrame.union, results).withColumn("passed", F.col("failures") == 0)


def _count_row_failures(rows: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    failure_counts = (F.count_if(check.row_fails()) for check in checks)
    return rows.agg(
        F.count("*").alias("n_rows"), F.array(*failure_counts).alias("failures")
    )


def _count_value_failures(rows: DataFrame, checks: Sequence[ValueCheck]) -> DataFrame:
    candidate_values = F.array(*(check.suspect().cast("string") for check in checks))
    value_counts = (
        rows.select(F.posexplode(candidate_values).alias("check", "value"))
        .groupBy("check", "value")
        .agg(F.count("*").alias("n_rows"), F.count("value").alias("n_filled"))
    )
    failure_counts = (
        F.count_if(
            (F.col("check") == index) & (F.col("n_filled") > check.allowed_occurrences)
        )
        for index, check in enumerate(checks)
    )
    n_rows = F.coalesce(F.sum(F.when(F.col("check") == 0, F.col("n_rows"))), F.lit(0))
    return value_counts.agg(
        n_rows.alias("n_rows"), F.array(*failure_counts).alias("failures")
    )


def _explode_check_results(
    table_name: str, checks: Sequence[Check], counts: DataFrame
) -> DataFrame:
    result_structs = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.test).alias("test"),
            "n_rows",
            F.col("failures")[index].alias("failures"),
        )
        for index, check in enumerate(checks)
    )
    return counts.select(F.inline(F.array(*result_structs)))


def _format_result(result: Row) -> str:
    status = "passed" if result.passed else f"failed ({result.failures})"
    return f"{result.test} on {result.table_name}.{result.column_name} {status}"
