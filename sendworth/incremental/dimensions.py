"""Incremental merges for the corridor dimension and the customer segment history (SCD Type 2)."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.enrichment.tariffs import ROUTE_COLUMNS, build_corridor_dimension
from sendworth.operators.joins import lookup_join
from sendworth.sources.warehouse import Warehouse

CORRIDORS_TABLE = "corridor_register"
HISTORY_TABLE = "segment_history"


def merge_corridors(
    warehouse: Warehouse, corridors: DataFrame, *sources: DataFrame
) -> None:
    """Insert corridors from `sources` that are missing from the dimension. Existing tariffs are never updated.

    The dimension is initialized from `corridors`; rows inserted afterwards have `is_new` set to true.
    """
    if not warehouse.exists(CORRIDORS_TABLE):
        warehouse.replace(CORRIDORS_TABLE, corridors.withColumn("is_new", F.lit(False)))
    new_corridors = find_missing_corridors(warehouse.read(CORRIDORS_TABLE), *sources)
    warehouse.append(CORRIDORS_TABLE, new_corridors.withColumn("is_new", F.lit(True)))


def find_missing_corridors(corridors: DataFrame, *sources: DataFrame) -> DataFrame:
    """Build dimension rows for corridors referenced in `sources` but missing from `corridors`."""
    referenced = reduce(
        DataFrame.union, (df.select("corridor", *ROUTE_COLUMNS) for df in sources)
    )
    return build_corridor_dimension(
        lookup_join(referenced, corridors.select("corridor"), ["corridor"], "left_anti")
    )


def history_covers(warehouse: Warehouse, as_of: date) -> bool:
    """Return whether a snapshot dated `as_of` or later has been merged into the segment history."""
    return warehouse.state(HISTORY_TABLE).holds(as_of.toordinal())


def merge_segments(warehouse: Warehouse, segments: DataFrame, as_of: date) -> None:
    """Merge a (customer_id, rfm_segment) snapshot into the history, closing superseded periods and opening new ones.

    The table is partitioned by `valid_to`, so a merge reads and replaces only the open periods and never
    touches closed ones. Snapshots must be merged in date order; an already covered date is a no-op.
    """
    effective_date = F.lit(as_of)
    open_end = F.lit(None)
    if warehouse.exists(HISTORY_TABLE):
        current = warehouse.read(HISTORY_TABLE).filter(F.col("valid_to").isNull())
        current = current.select(
            "customer_id",
            F.col("valid_from").alias("since"),
            F.col("rfm_segment").alias("was"),
        )
        valid_from = F.col("since")
        old_segment = F.col("was")
        new_segment = F.col("rfm_segment")
        changed = F.array(
            _validity_period(valid_from, effective_date, old_segment),
            _validity_period(effective_date, open_end, new_segment),
        )
        unchanged_or_new = F.array(
            _validity_period(
                F.coalesce(valid_from, effective_date),
                open_end,
                F.coalesce(old_segment, new_segment),
            )
        )
        periods = segments.join(current, "customer_id", "full").select(
            "customer_id",
            F.inline(
                F.when(old_segment != new_segment, changed).otherwise(unchanged_or_new)
            ),
        )
    else:
        periods = segments.select(
            "customer_id",
            F.inline(
                F.array(
                    _validity_period(effective_date, open_end, F.col("rfm_segment"))
                )
            ),
        )
    warehouse.replace_partitions(
        HISTORY_TABLE, periods, "valid_to", [None], batch=as_of.toordinal()
    )


def _validity_period(valid_from: Column, valid_to: Column, segment: Column) -> Column:
    return F.struct(
        valid_from.alias("valid_from"),
        valid_to.cast("date").alias("valid_to"),
        segment.alias("rfm_segment"),
        valid_to.isNull().alias("is_current"),
    )
