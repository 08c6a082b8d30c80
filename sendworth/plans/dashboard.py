"""Refresh the tables behind the value dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.analytics.segments import high_value_senders, segment_summary
from sendworth.models.marts import CUSTOMER_RFM, VOLUME_CONCENTRATION, compute_marts
from sendworth.models.rfm import CHAMPIONS
from sendworth.operators.joins import with_summary
from sendworth.session import run_concurrently
from sendworth.sources.scratch import materialize, scratch_scope
from sendworth.sources.warehouse import Warehouse

HEADLINE_TABLE = "dashboard_headline"
SEGMENTS_TABLE = "dashboard_segments"
SENDERS_TABLE = "dashboard_high_value_senders"


def refresh_dashboard(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Replace the segment, top-decile sender and headline tables, and return the headline metrics.

    All three derive from one aggregation of the transfers, and none is replaced until all are written.
    """
    with scratch_scope(warehouse.spark):
        marts = compute_marts(
            staged, [CUSTOMER_RFM, VOLUME_CONCENTRATION], lambda _, df: df
        )
        customers = marts[CUSTOMER_RFM.table]
        segments, top_decile = run_concurrently(
            warehouse.spark,
            lambda: materialize(segment_summary(customers)),
            lambda: materialize(customers.filter("is_high_value_top_decile")),
        )
        tables = {
            HEADLINE_TABLE: _build_headline(
                marts[VOLUME_CONCENTRATION.table], top_decile, segments
            ),
            SEGMENTS_TABLE: segments,
            SENDERS_TABLE: high_value_senders(top_decile),
        }
        return warehouse.replace_all(tables)[HEADLINE_TABLE]


def read_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the three dashboard tables, keyed by name."""
    return {
        table: warehouse.read(table)
        for table in (HEADLINE_TABLE, SEGMENTS_TABLE, SENDERS_TABLE)
    }


def _build_headline(
    concentration: DataFrame, customers: DataFrame, segments: DataFrame
) -> DataFrame:
    top_decile_counts = customers.filter("is_high_value_top_decile").agg(
        F.count("*").alias("n_high_value"),
        F.count_if(F.col("frequency") == 1).alias("n_single_transfer_outliers"),
    )
    is_champions = (F.col("rfm_segment") == CHAMPIONS).cast("int")
    champions_shares = segments.agg(
        F.sum(is_champions * F.col("customer_share_pct")).alias(
            "champions_customer_pct"
        ),
        F.sum(is_champions * F.col("volume_share_pct")).alias("champions_volume_pct"),
    )
    totals = concentration.select(
        "n_customers", "total_volume_gbp", "top_10pct_volume_share"
    )
    return with_summary(with_summary(totals, top_decile_counts), champions_shares)
