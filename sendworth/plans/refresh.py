"""Recurring load: upsert the feed into the landed tables, rebuild the marts and publish outputs at stable paths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.enrichment.pricing import SEND_CURRENCY
from sendworth.functions.money import sum_pounds
from sendworth.incremental.dimensions import find_missing_corridors
from sendworth.incremental.merging import append_new_deliveries
from sendworth.models.marts import MARTS
from sendworth.operators.joins import lookup_join
from sendworth.plans.build import BuildResult, build_models
from sendworth.plans.landing import WAREHOUSE_TABLE_NAMES, LandedTables
from sendworth.quality.feed import invalid_deliveries, is_valid, get_latest_versions
from sendworth.quality.suites import check_sources
from sendworth.session import run_concurrently
from sendworth.sources.scratch import materialize, scratch_scope
from sendworth.sources.warehouse import Warehouse

INVALID_TABLE = "invalid_deliveries"


def publish(warehouse: Warehouse, landed: LandedTables, output_dir: str) -> BuildResult:
    """Replace the three landed tables, their CSV exports and the five marts.

    If a source test on the transfers fails, `FailedTestsError` is raised and the published outputs are unchanged.
    """
    source_tests = check_sources(warehouse, landed.tables())
    source_tests.require("transfers")
    landed.load(warehouse)
    loaded = LandedTables.from_warehouse(warehouse)
    build_result, _ = run_concurrently(
        warehouse.spark,
        lambda: build_models(warehouse, loaded, source_tests),
        lambda: loaded.export(output_dir),
    )
    return build_result


def refresh(warehouse: Warehouse, feed: DataFrame, output_dir: str) -> BuildResult:
    """Quarantine invalid deliveries, upsert the feed and republish. This operation is idempotent."""
    with scratch_scope(warehouse.spark):
        append_new_deliveries(warehouse, INVALID_TABLE, invalid_deliveries(feed))
        return publish(
            warehouse,
            upsert_feed(LandedTables.from_warehouse(warehouse), feed),
            output_dir,
        )


def upsert_feed(landed: LandedTables, feed: DataFrame) -> LandedTables:
    """Upsert the latest valid version of each transfer, and add new corridors and their tariffs to the dimension.

    The feed has no rates or payouts, so these are null in upserted rows. Updated transfers are identified from
    the IDs alone, so full landed rows are not shuffled because of inserts, however many there are.
    """
    join_key = ["transfer_id"]
    latest = materialize(
        get_latest_versions(feed.filter(is_valid())).drop("feed_id", "arrived_at")
    )
    updated_ids = materialize(
        lookup_join(
            landed.transfers.select(*join_key),
            latest.select(*join_key),
            join_key,
            "left_semi",
        ).distinct()
    )
    unchanged = lookup_join(landed.transfers, updated_ids, join_key, "left_anti")
    transfers = unchanged.unionByName(
        latest.withColumn("send_currency", F.lit(SEND_CURRENCY)),
        allowMissingColumns=True,
    )
    corridors = landed.corridors.unionByName(
        find_missing_corridors(landed.corridors, landed.transfers, feed)
    )
    return LandedTables(transfers, corridors, landed.fx_rates)


def read_output_totals(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> DataFrame:
    """Return the row count and volume of every output, reading directly by path as a downstream consumer would."""
    volume_cols = {name: mart.volume_column for name, mart in MARTS.items()}
    volume_cols[WAREHOUSE_TABLE_NAMES["transfers"]] = "send_amount_gbp"
    table_names = [*WAREHOUSE_TABLE_NAMES.values(), *MARTS]
    outputs = [
        (name, "table", spark.read.parquet(f"{warehouse_dir}/{name}"))
        for name in table_names
    ]
    exported = LandedTables.from_delivery(spark, output_dir).tables()
    outputs += [
        (WAREHOUSE_TABLE_NAMES[name], "files", df) for name, df in exported.items()
    ]
    totals = (
        df.select(
            F.lit(name).alias("output_name"),
            F.lit(output_type).alias("form"),
            F.count("*").alias("n_rows"),
            (
                sum_pounds(volume_cols[name])
                if name in volume_cols
                else F.lit(None).cast("double")
            ).alias("total_volume_gbp"),
        )
        for name, output_type, df in outputs
    )
    return materialize(reduce(DataFrame.union, totals))
