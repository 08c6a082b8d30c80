"""Tests that incremental merges match a full rebuild regardless of batching, ordering, replays or crashes."""

from __future__ import annotations

import random

import pytest

from sendworth.analytics import duckdb_sql as analytics_sql
from sendworth.analytics.queries import rfm_snapshots
from sendworth.analytics.snapshots import REPORTED_QUARTERS
from sendworth.incremental import (
    dimensions,
    duckdb_sql,
    ledger,
    queries,
    summaries,
    upkeep,
)
from sendworth.sources.tables import read_table
from sendworth.sources.warehouse import Warehouse
from tests.compare import assert_tables_equal, run_sql
from tests.helpers import (
    SimulatedCrashError,
    CrashingWarehouse,
    sorted_rows,
    create_input_df,
)
from tests.odd_tables import DST_GAP_TIME, TABLES, make_transfer

INCREMENTAL_TABLES = (
    ledger.LEDGER_TABLE,
    summaries.CUSTOMERS_TABLE,
    summaries.DAILY_TABLE,
)


def merge_with_stops(warehouse: Warehouse, odd_dir: str) -> Warehouse:
    """Merge the randomly ordered feed in four batches, simulating one crash per incremental table."""
    spark = warehouse.spark
    ledger.init_ledger(warehouse, read_table(spark, odd_dir, "transfers"))
    summaries.init_customer_metrics(warehouse)
    summaries.init_daily_volume(warehouse)
    feed_rows = random.Random(5).sample(
        TABLES["transfer_feed"], len(TABLES["transfer_feed"])
    )
    *interrupted_batches, last_batch = (
        create_input_df(spark, "transfer_feed", feed_rows[start::4])
        for start in range(4)
    )
    for batch, table in zip(interrupted_batches, INCREMENTAL_TABLES):
        upkeep.apply_pending_change(warehouse)
        with pytest.raises(SimulatedCrashError):
            upkeep.merge_feed(CrashingWarehouse(spark, warehouse.root, table), batch)
    upkeep.merge_feed(warehouse, last_batch)
    return warehouse


@pytest.fixture(scope="module")
def merged(spark, spark_at_scale, pool, tmp_path_factory, odd_dir):
    warehouses = (
        Warehouse(session, str(tmp_path_factory.mktemp("merged")))
        for session in (spark, spark_at_scale)
    )
    return {
        warehouse.spark: pool.submit(merge_with_stops, warehouse, odd_dir)
        for warehouse in warehouses
    }


def test_out_of_order_and_interrupted_batches_match_full_rebuild(
    merged, session, odd_dir
):
    spark = session
    warehouse = merged[session].result()
    versions = [warehouse.state(table).writes for table in INCREMENTAL_TABLES]
    assert_tables_equal(
        queries.upsert_transfers(spark, odd_dir, warehouse.root),
        run_sql(odd_dir, duckdb_sql.UPSERT_TRANSFERS),
    )
    assert [warehouse.state(table).writes for table in INCREMENTAL_TABLES] == versions
    metrics_df = summaries.current_customer_metrics(warehouse)
    assert_tables_equal(
        metrics_df, run_sql(odd_dir, duckdb_sql.INCREMENTAL_CUSTOMER_METRICS)
    )
    expected_daily = run_sql(
        odd_dir, duckdb_sql.REFRESH_DAILY_CORRIDOR_VOLUME
    ).drop_columns("rewritten")
    assert_tables_equal(
        warehouse.read(summaries.DAILY_TABLE).drop("rewritten"), expected_daily
    )
    expected_invalid = run_sql(
        odd_dir, f"select distinct * from transfer_feed where not {duckdb_sql.VALID}"
    )
    assert_tables_equal(
        warehouse.read(upkeep.INVALID_TABLE).drop("failed_columns"), expected_invalid
    )


def test_merge_rewrites_only_affected_customers(spark, warehouse):
    initial_rows = [
        make_transfer(name, name, DST_GAP_TIME, 1.0)
        for name in ("idle", "giver", "taker")
    ]
    ledger.init_ledger(warehouse, create_input_df(spark, "transfers", initial_rows))
    summaries.init_customer_metrics(warehouse)
    files_before = set(warehouse.read(summaries.CUSTOMERS_TABLE).inputFiles())

    upkeep.merge_feed(
        warehouse,
        create_input_df(
            spark,
            "transfer_feed",
            [make_transfer("giver", "taker", None, 2.0, feed_id=1)],
        ),
    )
    customers_df = warehouse.read(summaries.CUSTOMERS_TABLE)
    assert sorted_rows(
        customers_df.select("customer_id", "frequency", "monetary_gbp")
    ) == [("idle", 1, 1.0), ("taker", 2, 3.0)]
    written_df = spark.read.schema("customer_id string").parquet(
        *set(customers_df.inputFiles()) - files_before
    )
    assert sorted_rows(written_df.distinct()) == [("taker",)]


def test_merge_new_corridors_is_idempotent(spark, warehouse, odd_dir):
    for _ in range(2):
        merged_df = queries.merge_new_corridors(spark, odd_dir, warehouse.root)
        assert_tables_equal(merged_df, run_sql(odd_dir, duckdb_sql.MERGE_NEW_CORRIDORS))


def test_history_and_snapshots_can_be_built_incrementally(spark, warehouse, odd_dir):
    for snapshot_dates in (REPORTED_QUARTERS[:3], REPORTED_QUARTERS):
        queries.segment_history(spark, odd_dir, warehouse.root, snapshot_dates)
    new_customer_df = spark.sql(
        "select 'newcomer' as customer_id, 'Loyal' as rfm_segment"
    )
    dimensions.merge_segments(warehouse, new_customer_df, REPORTED_QUARTERS[-1])
    assert_tables_equal(
        warehouse.read(dimensions.HISTORY_TABLE),
        run_sql(odd_dir, duckdb_sql.SEGMENT_HISTORY),
    )

    snapshots_after_rerun_df = rfm_snapshots(
        spark, odd_dir, warehouse.root, [REPORTED_QUARTERS[4]]
    )
    assert_tables_equal(
        snapshots_after_rerun_df, run_sql(odd_dir, analytics_sql.RFM_SNAPSHOTS)
    )
