"""Model build: test the landed tables, then write and test the marts and reconcile their volume."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import sum_pounds
from sendworth.models.customers import METRICS_VIEW, customer_metrics
from sendworth.models.marts import CUSTOMER_RFM, MARTS, Mart, compute_marts
from sendworth.models.staging import STAGING_VIEW, stage
from sendworth.plans.landing import LandedTables
from sendworth.quality.checks import CheckReport
from sendworth.quality.reconciliation import reconcile_customer_mart
from sendworth.quality.suites import MART_RESULTS_TABLE, check_marts, check_sources
from sendworth.session import run_concurrently
from sendworth.sources.files import compute_fingerprint, read_json_file, write_text
from sendworth.sources.scratch import scratch_scope
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VIEWS = (STAGING_VIEW, METRICS_VIEW)
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class BuildResult:
    """Test and reconciliation results of a build. `reconciled` is None if the customer mart was not selected."""

    source_tests: CheckReport
    mart_tests: CheckReport
    reconciled: bool | None

    @property
    def passed(self) -> bool:
        """Whether all tests passed and reconciliation, if run, succeeded."""
        return (
            self.source_tests.passed
            and self.mart_tests.passed
            and self.reconciled is not False
        )


def build(
    warehouse: Warehouse,
    landed: LandedTables,
    models: Iterable[str] | None = None,
    *,
    resume: bool = False,
    upstream: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Build the selected marts (all five by default) in a warehouse.

    A failed source test on the transfers raises `FailedTestsError` before any mart is written. Failed mart tests
    are reported without a rollback. `upstream` names additional amount columns that must reconcile with staging.
    """
    marts = select_marts(models)
    source_tests = check_sources(warehouse, landed.tables())
    source_tests.require("transfers")
    return build_models(
        warehouse, landed, source_tests, marts, resume=resume, upstream=upstream
    )


def build_models(
    warehouse: Warehouse,
    landed: LandedTables,
    source_tests: CheckReport,
    marts: Sequence[Mart] = tuple(MARTS.values()),
    *,
    resume: bool = False,
    upstream: Mapping[str, DataFrame] | None = None,
) -> BuildResult:
    """Run the steps of `build` after the source tests: stage transfers, then write, test and reconcile the marts."""
    staged = stage(landed.transfers)
    run_concurrently(
        warehouse.spark,
        partial(store_marts, warehouse, staged, marts, resume=resume),
        partial(offer_views, staged),
    )

    mart_tables = {mart.table: warehouse.read(mart.table) for mart in marts}
    mart_tests, reconciled = run_concurrently(
        warehouse.spark,
        lambda: check_marts(warehouse, mart_tables),
        lambda: (
            reconcile_customer_mart(warehouse, staged, upstream)
            if CUSTOMER_RFM in marts
            else None
        ),
    )
    return BuildResult(source_tests, mart_tests, reconciled)


def select_marts(models: Iterable[str] | None = None) -> list[Mart]:
    """Return the named marts, or all marts if none are specified."""
    selected = set(models or MARTS)
    if unknown := sorted(selected - set(MARTS)):
        raise ValueError(
            f"no such mart: {', '.join(unknown)}; choose from {', '.join(MARTS)}"
        )
    return [mart for name, mart in MARTS.items() if name in selected]


def offer_views(staged: DataFrame) -> None:
    """Register the staged transfers and the customer metrics as temporary views."""
    staged.createOrReplaceTempView(STAGING_VIEW)
    customer_metrics(staged).createOrReplaceTempView(METRICS_VIEW)


def store_marts(
    warehouse: Warehouse,
    staged: DataFrame,
    marts: Sequence[Mart],
    *,
    resume: bool = False,
) -> None:
    """Create or replace the marts. With `resume`, continue the last build and skip its completed marts.

    Each mart is committed together with its build ID and run number, so the recorded progress is always
    consistent with the tables. If the input files have changed since the interruption, a new build starts:
    marts built from different inputs must never be mixed.
    """
    state_path = f"{warehouse.root}/_last_build.json"
    last_run = read_json_file(warehouse.spark, state_path)
    fingerprint = compute_fingerprint(staged)
    if resume and last_run and last_run["source"] == fingerprint:
        current_run = {"build": last_run["build"], "run": last_run["run"] + 1}
    else:
        current_run = {"build": uuid.uuid4().hex, "run": 1}
    write_text(
        warehouse.spark, state_path, json.dumps({**current_run, "source": fingerprint})
    )

    pending_marts = [
        mart
        for mart in marts
        if warehouse.state(mart.table).note.get("build") != current_run["build"]
    ]
    with scratch_scope(warehouse.spark):
        written = compute_marts(
            staged, pending_marts, partial(warehouse.replace, note=current_run)
        )
    log.info(
        "run %d of the build stored: %s",
        current_run["run"],
        ", ".join(written) or "nothing",
    )


def mart_inventory(warehouse: Warehouse) -> DataFrame:
    """Return each stored mart's row count, total volume and the number of the build run that wrote it."""
    mart_stats = (
        warehouse.read(name).select(
            F.lit(name).alias("mart"),
            F.count("*").alias("n_rows"),
            sum_pounds(mart.volume_column).alias("total_volume_gbp"),
            F.lit(warehouse.state(name).note.get("run"))
            .cast("bigint")
            .alias("stored_by_run"),
        )
        for name, mart in MARTS.items()
        if warehouse.exists(name)
    )
    return reduce(DataFrame.union, mart_stats)


def build_summary(warehouse: Warehouse) -> DataFrame:
    """Return the row count, total volume and failed test count for each mart in the last build."""
    failure_counts = (
        warehouse.read(MART_RESULTS_TABLE)
        .groupBy(F.col("table_name").alias("mart"))
        .agg(F.count_if(~F.col("passed")).alias("n_failed_tests"))
    )
    return mart_inventory(warehouse).drop("stored_by_run").join(failure_counts, "mart")


def preview(warehouse: Warehouse, model: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of a mart (in display order), a view registered by `offer_views`, or any stored table."""
    if model in VIEWS:
        return warehouse.spark.table(model).limit(rows)
    df = warehouse.read(model)
    return (MARTS[model].present(df) if model in MARTS else df).limit(rows)


def preview_model_rows(
    staged: DataFrame, model: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Compute a view or mart from all transfers and return its first rows without writing a table."""
    if model == STAGING_VIEW:
        return staged.orderBy(*staged.columns).limit(rows)
    if model == METRICS_VIEW:
        return customer_metrics(staged).orderBy("customer_id").limit(rows)
    (mart,) = select_marts([model])
    return compute_marts(staged, [mart], lambda _, df: mart.present(df).limit(rows))[
        model
    ]
