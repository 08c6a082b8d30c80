"""Verify that streaming results match batch results with out-of-order input and one simulated crash per table."""

from __future__ import annotations

import random
import shutil
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sendworth.incremental.duckdb_sql import VALID
from sendworth.jobs import JOBS
from sendworth.sources.tables import read_table, table_path
from sendworth.sources.warehouse import Warehouse
from sendworth.streaming import feed, invoices, senders
from sendworth.streaming.runner import read_table_stream
from tests.compare import assert_tables_equal, run_sql, get_reference_sql
from tests.helpers import CrashingWarehouse
from tests.odd_tables import LOOKUPS, TABLES, to_arrow_table, write_tables


class StreamCase(NamedTuple):
    source: str
    start: Callable
    tables: tuple[str, ...]
    needs_dimensions: bool = False


STREAM_CASES = {
    "stream_ingest_files": StreamCase(
        "invoice_files",
        invoices.start_ingest,
        (invoices.LINES_TABLE, invoices.FILE_LEDGER_TABLE),
    ),
    "stream_regrain_transfers": StreamCase(
        "invoice_lines", invoices.start_regrain, (invoices.TRANSFERS_TABLE,)
    ),
    "stream_price_feed": StreamCase(
        "transfer_feed",
        feed.start_pricing,
        (feed.PRICED_TABLE, feed.UNPRICED_TABLE),
        True,
    ),
    "stream_corridor_daily_volume": StreamCase(
        "transfer_feed", feed.start_daily_volume, (feed.DAILY_TABLE, feed.COUNTED_TABLE)
    ),
    "stream_quality_monitor": StreamCase(
        "transfer_feed",
        feed.start_quality_monitor,
        (feed.QUALITY_TABLE, feed.MONITORED_TABLE),
        True,
    ),
    "stream_customer_metrics": StreamCase(
        "transfers",
        senders.start_customer_metrics,
        (senders.ACTIVITY_TABLE, senders.SEEN_TRANSFERS_TABLE),
    ),
    "stream_sender_bursts": StreamCase(
        "transfers", senders.start_bursts, (senders.SESSIONS_TABLE,)
    ),
    "stream_high_value_alerts": StreamCase(
        "transfers",
        senders.start_alerts,
        (senders.TIMELINE_TABLE, senders.TOTALS_TABLE, senders.ALERTS_TABLE),
    ),
}


def run_with_stops(spark, folder: Path, job: str):
    """Stream shuffled rows as four files, crashing each table's write in a separate micro-batch and restarting."""
    case = STREAM_CASES[job]
    data_dir = write_tables(folder / "data", LOOKUPS)
    root = str(folder / "warehouse")
    source_dir = Path(table_path(data_dir, case.source))
    source_dir.mkdir()
    start_query = case.start
    if case.needs_dimensions:
        start_query = partial(
            start_query,
            dimensions=lambda: [
                read_table(spark, data_dir, name) for name in list(LOOKUPS)[:2]
            ],
        )
    rows = random.Random(6).sample(TABLES[case.source], len(TABLES[case.source]))
    crash_table_by_batch = dict(enumerate(case.tables, start=1))
    for batch_id in range(4):
        pq.write_table(
            to_arrow_table(case.source, rows[batch_id::4]),
            source_dir / f"{batch_id}.parquet",
        )
        if batch_id in crash_table_by_batch:
            crashing_warehouse = CrashingWarehouse(
                spark, root, crash_table_by_batch[batch_id]
            )
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query(
                    read_table_stream(spark, str(source_dir), case.source),
                    warehouse=crashing_warehouse,
                ).awaitTermination()
        result_df = JOBS[job](spark, data_dir, root)
    return result_df.toArrow(), Warehouse(spark, root)


@pytest.fixture(scope="module", params=["spark", "spark_at_scale"])
def finished(request, pool, tmp_path_factory):
    session = request.getfixturevalue(request.param)
    return {
        job: pool.submit(run_with_stops, session, tmp_path_factory.mktemp(job), job)
        for job in STREAM_CASES
    }


@pytest.mark.parametrize("job", STREAM_CASES)
def test_stream_matches_batch_result(finished, odd_dir, job):
    result, warehouse = finished[job].result()
    assert_tables_equal(result, run_sql(odd_dir, get_reference_sql(job)))
    assert {warehouse.state(table).writes for table in STREAM_CASES[job].tables} == {4}


def test_invalid_and_late_records_are_quarantined_exactly_once(finished, odd_dir):
    def get_failing_records(condition: str):
        return run_sql(
            odd_dir,
            f"select distinct * from transfer_feed where ({condition}) is not true",
        )

    (_, pricing), (_, daily) = (
        finished[job].result()
        for job in ("stream_price_feed", "stream_corridor_daily_volume")
    )
    assert_tables_equal(
        pricing.read(feed.UNPRICED_TABLE).drop("failed_columns"),
        get_failing_records(VALID),
    )
    is_on_time = "arrived_at <= transfer_ts + interval 7 day"
    assert_tables_equal(
        daily.read(feed.UNCOUNTED_TABLE).drop("reason"),
        get_failing_records(f"{VALID} and {is_on_time}"),
    )


def test_file_ledger_reconciles_with_stored_lines_and_rejected_files(finished):
    ledger, warehouse = finished["stream_ingest_files"].result()
    assert warehouse.read(invoices.LINES_TABLE).count() == sum(
        ledger["n_kept"].to_pylist()
    )
    assert (
        warehouse.read(invoices.REJECTED_TABLE).count()
        == ledger["accepted"].to_pylist().count(False)
        == 3
    )


def test_stream_restart_fails_when_checkpoint_is_missing(
    spark, warehouse, odd_dir, tmp_path
):
    JOBS["stream_regrain_transfers"](spark, odd_dir, warehouse.root)
    without_checkpoint = shutil.copytree(
        warehouse.root, tmp_path / "copy", ignore=shutil.ignore_patterns("regrain")
    )
    with pytest.raises(RuntimeError, match="checkpoint .* is gone"):
        JOBS["stream_regrain_transfers"](spark, odd_dir, str(without_checkpoint))
