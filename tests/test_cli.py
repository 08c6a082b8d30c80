from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from sendworth.cli import main
from sendworth.models.duckdb_sql import CURRENCY_DEMAND
from sendworth.plans.duckdb_sql import ENRICH_INVOICE_FILES
from sendworth.plans.landing import LandedTables
from sendworth.sources import published
from sendworth.streaming.invoices import FILE_LEDGER_TABLE
from tests.compare import assert_tables_equal, run_sql
from tests.helpers import sorted_rows
from tests.odd_tables import TABLES

# Synthetic test data.
SHEET = """InvoiceNo,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1,6,12/1/2023 8:26,2.55,17.0,United Kingdom
1,2,12/1/2023 8:26,1.00,17.0,United Kingdom
C2,-1,12/2/2023 9:00,2.55,17.0,United Kingdom
3,1,12/5/2023 9:00,400,18,France
"""


@pytest.fixture
def sendworth(warehouse):
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


@pytest.fixture
def inbox(tmp_path) -> Path:
    folder = tmp_path / "inbox"
    folder.mkdir()
    for index, (_, _, content) in enumerate(TABLES["invoice_files"]):
        (folder / f"{index:03d}.csv").write_bytes(content)
    return folder


def test_end_to_end_from_sheet_to_published_marts(spark, sendworth, tmp_path, capsys):
    (tmp_path / "sheet.csv").write_text(SHEET)
    assert (
        sendworth(
            "enrich", "--sheets", tmp_path / "sheet.csv", "--output", tmp_path / "out"
        )
        == 0
    )
    assert sendworth("build") == 0
    assert sendworth("dashboard") == 0
    assert sendworth("preview", "fct_seasonality_weekday") == 0
    assert "5-Friday" in capsys.readouterr().out
    assert sendworth("publish", "dim_customer_rfm", "--database", "marts") == 0
    customers_df = spark.table("marts.dim_customer_rfm").select(
        "customer_id", "monetary_gbp", "recency_days"
    )
    assert sorted_rows(customers_df) == [("17", 17.3, 4), ("18", 400.0, 0)]


def test_invoice_files_are_enriched_exported_and_loaded(
    sendworth, warehouse, inbox, odd_dir, tmp_path, capsys, monkeypatch
):
    assert (
        main(
            [
                "enrich",
                "--files",
                str(inbox),
                "--lookups",
                odd_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    for _ in range(2):
        monkeypatch.setattr(published, "_own_paths", set())
        assert sendworth("load", "--input", tmp_path / "out") == 0
    assert_tables_equal(
        LandedTables.from_warehouse(warehouse).transfers,
        run_sql(odd_dir, ENRICH_INVOICE_FILES),
    )
    assert sendworth("unused") == 0
    assert len(capsys.readouterr().out.split()) == 3


def test_watch_rerun_ingests_only_new_files(sendworth, warehouse, inbox):
    assert sendworth("watch", "--input", inbox) == 0
    before_df = warehouse.read(FILE_LEDGER_TABLE)
    (inbox / "late.csv").write_text(SHEET)
    assert sendworth("watch", "--input", inbox) == 0
    added_df = warehouse.read(FILE_LEDGER_TABLE).exceptAll(before_df)
    assert sorted_rows(added_df.select("n_records", "n_kept", "kept_gbp")) == [
        (4, 3, 417.3)
    ]


def test_run_executes_named_job_and_exits_nonzero_on_test_failures(
    sendworth, warehouse, odd_dir
):
    assert (
        sendworth("run", "currency_demand", "--data", odd_dir, "--save-as", "demand")
        == 0
    )
    assert_tables_equal(warehouse.read("demand"), run_sql(odd_dir, CURRENCY_DEMAND))
    assert sendworth("run", "source_tests", "--data", odd_dir) == 1


def test_job_accepts_only_supported_options(sendworth, warehouse, odd_dir):
    assert (
        sendworth(
            "run",
            "currency_demand_forecast",
            "--data",
            odd_dir,
            "--cutoff",
            "2024-06-01",
        )
        == 0
    )
    assert min(
        sorted_rows(warehouse.read("currency_forecast").select("forecast_date"))
    ) == (
        date(2024, 6, 1),
    )
    with pytest.raises(SystemExit, match="does not take: cutoff"):
        sendworth("run", "currency_demand", "--data", odd_dir, "--cutoff", "2024-06-01")


def test_missing_table_or_input_is_reported_without_traceback(
    sendworth, tmp_path, caplog
):
    assert sendworth("preview", "nothing") == 1
    assert sendworth("build", "--data", tmp_path) == 1
    assert (
        "there is no table nothing" in caplog.text
        and "transfers.parquet" in caplog.text
    )
