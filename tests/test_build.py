"""Tests for warehouse state after failed, interrupted and repeated builds and refreshes."""

from __future__ import annotations

from pathlib import Path

import pytest

from sendworth.models import duckdb_sql, marts
from sendworth.models.customers import MONETARY_PENNIES_COLUMN
from sendworth.models.queries import customer_metrics
from sendworth.models.staging import read_staged, stage
from sendworth.plans import dashboard
from sendworth.plans.build import VIEWS, build, preview, store_marts
from sendworth.plans.duckdb_sql import ENRICH_TRANSFERS, REFRESH_WAREHOUSE
from sendworth.plans.landing import LandedTables
from sendworth.plans.queries import (
    enrich_transfers,
    finish_build,
    preview_model,
    refresh_warehouse,
)
from sendworth.quality.checks import FailedTestsError
from sendworth.quality.queries import reconcile_volume
from sendworth.quality.reconciliation import reconcile_customer_mart
from tests.compare import assert_tables_equal, run_sql
from tests.helpers import (
    SimulatedCrashError,
    CrashingWarehouse,
    sorted_rows,
    create_input_df,
)
from tests.odd_tables import LOOKUPS, TABLES, make_transfer, write_tables

CALENDAR_MARTS = [marts.DAY_OF_MONTH, marts.WEEKDAY]


def test_source_test_failure_aborts_build_before_writing_marts(
    spark, warehouse, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        {"transfers": [make_transfer("1", None, None, 1.0)], **LOOKUPS},
    )
    with pytest.raises(FailedTestsError, match="transfers.customer_id"):
        build(warehouse, LandedTables.from_folder(spark, data_dir))
    assert warehouse.tables() == ["source_test_results"]


def test_selective_build_reports_test_failures_and_keeps_marts(
    spark, warehouse, odd_dir
):
    landed = LandedTables.from_folder(spark, odd_dir)
    result = build(warehouse, landed, [marts.WEEKDAY.table])
    assert (
        result.source_tests.passed,
        result.mart_tests.passed,
        result.reconciled,
    ) == (True, False, None)
    assert set(warehouse.tables()) & set(marts.MARTS) == {marts.WEEKDAY.table}
    assert [
        row.iso_dow for row in preview(warehouse, marts.WEEKDAY.table).collect()
    ] == [1, 2, 3, 4, 5]
    assert [preview(warehouse, view).count() for view in VIEWS] == [5, 5]
    with pytest.raises(ValueError, match="no such mart: weekday"):
        build(warehouse, landed, ["weekday"])


def test_resumed_build_skips_completed_marts(spark, warehouse, odd_dir):
    failing_table = marts.VOLUME_CONCENTRATION.table
    with pytest.raises(SimulatedCrashError):
        build(
            CrashingWarehouse(spark, warehouse.root, failing_table),
            LandedTables.from_folder(spark, odd_dir),
        )
    assert not warehouse.exists(failing_table)

    runs_df = finish_build(spark, odd_dir, warehouse.root).select(
        "mart", "stored_by_run"
    )
    assert sorted_rows(runs_df) == sorted_rows(
        [(name, 2 if name == failing_table else 1) for name in marts.MARTS]
    )
    for name, sql in duckdb_sql.MARTS.items():
        assert warehouse.state(name).writes == 1
        assert_tables_equal(
            warehouse.read(name).drop(MONETARY_PENNIES_COLUMN), run_sql(odd_dir, sql)
        )
    assert (
        warehouse.read("reconciliation").first().passed
        and warehouse.read("mart_test_results").count() == 21
    )


@pytest.mark.parametrize("from_files", [True, False])
def test_build_does_not_resume_when_input_changes(
    spark, warehouse, tmp_path, from_files
):
    for transfers in (TABLES["transfers"][:10], TABLES["transfers"][:20]):
        data_dir = write_tables(tmp_path / "data", {"transfers": transfers})
        staged_df = (
            read_staged(spark, data_dir)
            if from_files
            else stage(create_input_df(spark, "transfers", transfers))
        )
        store_marts(warehouse, staged_df, CALENDAR_MARTS, resume=True)
        assert sum(
            row.n_transfers for row in warehouse.read(marts.WEEKDAY.table).collect()
        ) == len(transfers)


def test_reconciliation_mismatch_logs_both_totals(spark, warehouse, odd_dir, caplog):
    warehouse.replace(
        marts.CUSTOMER_RFM.table,
        spark.sql(f"select 1250L as {MONETARY_PENNIES_COLUMN}"),
    )
    assert not reconcile_customer_mart(warehouse, read_staged(spark, odd_dir))
    assert "staging_v" in caplog.text and "'mart_v': 12.5" in caplog.text


def test_mart_reconciles_when_customer_totals_exceed_double_precision(spark, tmp_path):
    rows = [
        make_transfer(str(n), name, None, amount)
        for name in "ab"
        for n, amount in enumerate([1e15, 0.03, 0.02])
    ]
    assert sorted_rows(
        reconcile_volume(spark, write_tables(tmp_path, {"transfers": rows}))
    ) == [(2e15, 2e15, True)]


def test_refreshed_view_includes_new_currency(spark_at_scale, tmp_path):
    def append_transfer(customer: str, currency: str) -> None:
        df = create_input_df(
            spark_at_scale,
            "transfers",
            [make_transfer("1", customer, None, 1.0, dest_currency=currency)],
        )
        df.write.mode("append").parquet(str(tmp_path / "transfers.parquet"))

    append_transfer("a", "KSH")
    customer_metrics(spark_at_scale, str(tmp_path))
    append_transfer("b", "QQQ")
    spark_at_scale.sql("refresh table int_customer_metrics")
    currencies_df = spark_at_scale.table("int_customer_metrics").select(
        "customer_id", "dest_currency"
    )
    assert sorted_rows(currencies_df) == [("a", "KSH"), ("b", "QQQ")]


@pytest.mark.parametrize("model", [*VIEWS, marts.CORRIDOR_SUMMARY.table])
def test_model_preview_does_not_require_build(spark, odd_dir, model):
    assert preview_model(spark, odd_dir, model, rows=3).count() == 3


def test_retried_load_leaves_no_duplicate_outputs(spark, warehouse, odd_dir):
    with pytest.raises(SimulatedCrashError):
        LandedTables.from_folder(spark, odd_dir).load(
            CrashingWarehouse(spark, warehouse.root, "dim_corridor")
        )
    assert_tables_equal(
        refresh_warehouse(spark, odd_dir, warehouse.root),
        run_sql(odd_dir, REFRESH_WAREHOUSE),
    )
    exported_files = sorted(
        path.name for path in Path(warehouse.root, "exports").iterdir()
    )
    assert exported_files == ["dim_corridor.csv", "dim_fx.csv", "fct_transfers.csv"]
    assert warehouse.unused_folders() == []


def test_interrupted_refresh_preserves_previous_dashboard(spark, warehouse, odd_dir):
    def collect_dashboard():
        return {
            table: sorted_rows(df)
            for table, df in dashboard.read_dashboard(warehouse).items()
        }

    staged_df = read_staged(spark, odd_dir)
    headline = dashboard.refresh_dashboard(warehouse, staged_df).first()
    before = collect_dashboard()
    assert len(before[dashboard.SENDERS_TABLE]) == headline.n_high_value
    with pytest.raises(SimulatedCrashError):
        crashing_warehouse = CrashingWarehouse(
            spark, warehouse.root, dashboard.HEADLINE_TABLE
        )
        dashboard.refresh_dashboard(
            crashing_warehouse, staged_df.filter("send_amount_gbp > 100")
        )
    assert collect_dashboard() == before


def test_enrich_transfers_is_idempotent(spark, warehouse, odd_dir):
    for _ in range(2):
        enrich_transfers(spark, odd_dir, warehouse.root)
    landed = LandedTables.from_warehouse(warehouse)
    assert_tables_equal(landed.transfers, run_sql(odd_dir, ENRICH_TRANSFERS))
    assert sorted_rows(landed.corridors.select("corridor")) == sorted_rows(
        landed.transfers.select("corridor").distinct()
    )
    assert sorted_rows(landed.fx_rates) == sorted_rows(LOOKUPS["fx_rates"])
