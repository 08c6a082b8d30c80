"""Streaming jobs over the transfer feed: pricing, daily volume and data quality metrics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sendworth.enrichment.pricing import PRICE_COLUMNS, price
from sendworth.functions.money import sum_pounds
from sendworth.functions.times import truncate_to_hour
from sendworth.incremental.merging import (
    append_new_deliveries,
    merge_partial_aggregates,
    deduplicate_deliveries,
    read_matching_rows,
)
from sendworth.models.staging import stage
from sendworth.operators.joins import lookup_join
from sendworth.quality.feed import (
    invalid_deliveries,
    is_late,
    is_valid,
    get_latest_versions,
)
from sendworth.session import run_concurrently
from sendworth.sources.scratch import materialize
from sendworth.sources.warehouse import Warehouse
from sendworth.streaming.runner import start

PRICED_TABLE = "live_priced_deliveries"
UNPRICED_TABLE = "live_invalid_deliveries"
DAILY_TABLE = "live_corridor_daily_volume"
COUNTED_TABLE = "live_counted_transfers"
UNCOUNTED_TABLE = "live_uncounted_deliveries"
QUALITY_TABLE = "live_feed_quality"
MONITORED_TABLE = "live_monitored_deliveries"

# Returns the corridors and FX rates. Called for every micro-batch, so a running stream picks up dimension changes.
DimensionLoader = Callable[[], tuple[DataFrame, DataFrame]]

_DAY_KEY = ["transfer_date", "corridor"]


def start_pricing(
    feed: DataFrame,
    dimensions: DimensionLoader,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Price each valid delivery once, on first arrival, and quarantine invalid deliveries."""
    base_cols = ["feed_id", "transfer_id", "corridor", "send_amount_gbp"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_deliveries(
            warehouse,
            PRICED_TABLE,
            batch_df.filter(is_valid()).select(*base_cols, "dest_currency"),
        )
        priced_df = price(new_df, *dimensions()).select(*base_cols, *PRICE_COLUMNS)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                PRICED_TABLE, priced_df, partition_by="feed_id", batch=batch_id
            ),
            lambda: append_new_deliveries(
                warehouse, UNPRICED_TABLE, invalid_deliveries(batch_df), batch_id
            ),
        )

    return start("pricing", feed, warehouse, process_batch, every)


def start_daily_volume(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain volume per day and corridor, using the latest on-time version of each transfer.

    A correction retracts the previous version from that version's daily total. Late and invalid deliveries are
    quarantined with a reason.
    """
    reason = F.when(~is_valid() | F.col("transfer_ts").isNull(), "invalid").when(
        is_late(), "late"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantined_df = batch_df.filter(reason.isNotNull()).withColumn(
            "reason", reason
        )
        run_concurrently(
            warehouse.spark,
            lambda: _upsert_counted_transfers(
                warehouse, batch_df.filter(reason.isNull()), batch_id
            ),
            lambda: append_new_deliveries(
                warehouse, UNCOUNTED_TABLE, quarantined_df, batch_id
            ),
        )

    return start("daily_volume", feed, warehouse, process_batch, every)


def start_quality_monitor(
    feed: DataFrame,
    dimensions: DimensionLoader,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Count feed rows, distinct deliveries and deliveries failing each quality check, by arrival hour."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = read_matching_rows(
            warehouse, MONITORED_TABLE, batch_df.select("feed_id"), ["feed_id"]
        )
        deliveries_df = lookup_join(
            _validate_deliveries(batch_df, *dimensions()),
            seen_df.withColumn("known", F.lit(True)),
            ["feed_id"],
        )
        deliveries_df = materialize(deliveries_df)
        is_new = F.col("known").isNull()
        check_names = deliveries_df.schema["faults"].dataType.names
        hourly_df = deliveries_df.groupBy("arrival_hour").agg(
            F.sum("count").alias("n_rows"),
            F.count_if(is_new).alias("n_deliveries"),
            *(
                F.count_if(is_new & F.col("faults")[name]).alias(f"n_{name}")
                for name in check_names
            ),
        )
        # Write the hourly counts first: once the ids are stored, a replay would no longer treat them as new.
        merge_partial_aggregates(
            warehouse,
            QUALITY_TABLE,
            hourly_df,
            ["arrival_hour"],
            _merge_hourly_counts,
            batch_id,
        )
        new_ids_df = deliveries_df.filter(is_new).select("feed_id")
        warehouse.append(
            MONITORED_TABLE, new_ids_df, partition_by="feed_id", batch=batch_id
        )

    return start("quality_monitor", feed, warehouse, process_batch, every)


def _upsert_counted_transfers(
    warehouse: Warehouse, valid_df: DataFrame, batch_id: int
) -> None:
    incoming_df = stage(valid_df, "feed_id").select(
        "transfer_id", "feed_id", *_DAY_KEY, "send_amount_gbp"
    )
    existing_df = read_matching_rows(
        warehouse, COUNTED_TABLE, incoming_df, ["transfer_id"]
    )
    latest_df = materialize(get_latest_versions(incoming_df.unionByName(existing_df)))
    # Update the daily totals first: their deltas depend on the existing versions, which the upsert overwrites.
    merge_partial_aggregates(
        warehouse,
        DAILY_TABLE,
        _to_signed_deltas(latest_df, 1).union(_to_signed_deltas(existing_df, -1)),
        _DAY_KEY,
        _merge_daily_totals,
        batch_id,
    )
    warehouse.upsert(
        COUNTED_TABLE, latest_df, existing_df.select("transfer_id"), batch=batch_id
    )


def _to_signed_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    volume = F.col("send_amount_gbp") * sign
    return versions_df.select(
        *_DAY_KEY, F.lit(sign).alias("n_transfers"), volume.alias("total_volume_gbp")
    )


def _merge_daily_totals(pieces: DataFrame) -> DataFrame:
    return (
        pieces.groupBy(*_DAY_KEY)
        .agg(
            F.sum("n_transfers").alias("n_transfers"),
            sum_pounds("total_volume_gbp").alias("total_volume_gbp"),
        )
        .filter(F.col("n_transfers") > 0)
    )


def _validate_deliveries(
    feed: DataFrame, corridors: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Return one row per delivery with its arrival hour, quality check flags (`faults`) and occurrence `count`."""
    known_corridors_df = corridors.select("corridor", F.lit(True).alias("is_listed"))
    known_currencies_df = fx_rates.select(
        F.col("currency").alias("dest_currency"), F.lit(True).alias("is_rated")
    )
    quality_flags = F.struct(
        (~is_valid()).alias("null_required"),
        (F.col("send_amount_gbp") <= 0).alias("non_positive"),
        (F.col("corridor").isNotNull() & F.col("is_listed").isNull()).alias(
            "unknown_corridor"
        ),
        F.col("is_rated").isNull().alias("no_rate"),
        is_late().alias("late"),
    )
    return (
        lookup_join(
            lookup_join(feed, known_corridors_df, ["corridor"]),
            known_currencies_df,
            ["dest_currency"],
        )
        .groupBy(
            "feed_id",
            truncate_to_hour("arrived_at").alias("arrival_hour"),
            quality_flags.alias("faults"),
        )
        .count()
    )


def _merge_hourly_counts(pieces: DataFrame) -> DataFrame:
    count_cols = pieces.drop("arrival_hour").columns
    return pieces.groupBy("arrival_hour").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
