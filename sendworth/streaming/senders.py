"""Per-sender streaming jobs over transfers: customer metrics, burst detection and lifetime volume alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sendworth.functions.money import to_pennies, to_pounds, sum_pounds
from sendworth.functions.times import minute_index, month_start
from sendworth.incremental.merging import merge_partial_aggregates, read_matching_rows
from sendworth.models.customers import (
    activity_merge_aggregates,
    customer_activity,
    derive_customer_metrics,
)
from sendworth.models.staging import stage
from sendworth.operators.bands import with_running_totals
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import materialize
from sendworth.sources.warehouse import Warehouse
from sendworth.streaming.runner import start

ACTIVITY_TABLE = "live_customer_activity"
SEEN_TRANSFERS_TABLE = "live_customer_transfers"
SESSIONS_TABLE = "live_sender_runs"
TIMELINE_TABLE = "live_sender_timeline"
TOTALS_TABLE = "live_sender_totals"
ALERTS_TABLE = "live_high_value_alerts"

BURST_GAP_MINUTES = 30
BURST_MIN_TRANSFERS = 3
ALERT_VOLUME_GBP = 10_000

_SENDER_KEY = ["customer_id"]


def start_customer_metrics(
    transfers: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into the stored per-customer activity aggregates.

    Tracking the transfer IDs seen per customer keeps `frequency` exact when an ID reappears in a later batch.
    """
    key_columns = ["transfer_id", "customer_id"]

    def merge_activity(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*_SENDER_KEY).agg(*activity_merge_aggregates())

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        duplicates = read_matching_rows(
            warehouse, SEEN_TRANSFERS_TABLE, batch_df.select(*key_columns), key_columns
        )
        corrections = duplicates.groupBy(*_SENDER_KEY).agg(
            (-F.count_distinct("transfer_id")).alias("frequency")
        )
        partials = customer_activity(batch_df).unionByName(
            corrections, allowMissingColumns=True
        )
        # Write the activity first: once the IDs are stored, a replay would treat them all as duplicates.
        merge_partial_aggregates(
            warehouse, ACTIVITY_TABLE, partials, _SENDER_KEY, merge_activity, batch_id
        )
        warehouse.append(
            SEEN_TRANSFERS_TABLE,
            batch_df.select(*key_columns),
            partition_by="transfer_id",
            batch=batch_id,
        )

    staged = stage(transfers).select(
        *key_columns, "transfer_date", "send_amount_gbp", "dest_currency"
    )
    return start("customer_metrics", staged, warehouse, apply_batch, every)


def read_current_metrics(warehouse: Warehouse) -> DataFrame:
    """Return customer metrics for all transfers processed so far."""
    return derive_customer_metrics(warehouse.read(ACTIVITY_TABLE))


def start_bursts(
    transfers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap_minutes: int = BURST_GAP_MINUTES,
    min_transfers: int = BURST_MIN_TRANSFERS,
) -> StreamingQuery:
    """Sessionize each sender's transfers and flag sessions with at least `min_transfers` transfers as bursts.

    Consecutive transfers in a session are at most `gap_minutes` apart. A late transfer can extend a session or
    merge two. Transfers are pre-aggregated by sender into time buckets of `gap_minutes`, so the number of rows a
    task holds for one sender is bounded by the number of buckets.
    """
    gap = timedelta(minutes=gap_minutes)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials = _merge_sessions(
            batch_df.select(
                "customer_id",
                F.floor(minute_index("transfer_ts") / gap_minutes).alias("run"),
                F.col("transfer_ts").alias("burst_start"),
                F.col("transfer_ts").alias("burst_end"),
                F.lit(1).alias("n_transfers"),
                F.col("send_amount_gbp").alias("total_volume_gbp"),
            )
        )
        overlapping = (
            _read_overlapping_sessions(warehouse, batch_df, gap)
            if warehouse.exists(SESSIONS_TABLE)
            else partials.limit(0)
        )
        sender_window = Window.partitionBy(*_SENDER_KEY).orderBy(
            "burst_start", "burst_end"
        )
        max_previous_end = F.max("burst_end").over(
            sender_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = _merge_sessions(
            partials.unionByName(overlapping)
            .withColumn(
                "opens_run", F.col("burst_start") > max_previous_end + F.lit(gap)
            )
            .withColumn("run", F.count_if("opens_run").over(sender_window))
        ).withColumn("is_burst", F.col("n_transfers") >= min_transfers)
        warehouse.upsert(
            SESSIONS_TABLE,
            sessions,
            overlapping.select("burst_end", "customer_id"),
            batch=batch_id,
        )

    return start(
        "bursts", _select_timestamped_amounts(transfers), warehouse, apply_batch, every
    )


def read_current_bursts(warehouse: Warehouse) -> DataFrame:
    """Return all bursts detected so far, including those still open."""
    return warehouse.read(SESSIONS_TABLE).filter("is_burst").drop("is_burst")


def start_alerts(
    transfers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    volume_gbp: int = ALERT_VOLUME_GBP,
) -> StreamingQuery:
    """Maintain one alert per sender, recording when their lifetime volume first reached `volume_gbp`.

    A late row with an earlier timestamp can move or retract an alert. Senders whose alert predates all their
    new rows are skipped, which quickly excludes the highest-volume senders from recomputation. For the others,
    only the months from their earliest new row onward are read; earlier history comes from the stored totals.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        sends = batch_df.select(
            *_SENDER_KEY,
            "transfer_ts",
            F.lit(1).alias("n"),
            to_pennies("send_amount_gbp").alias("net"),
        )
        warehouse.append(
            TIMELINE_TABLE, sends, partition_by="transfer_ts", batch=batch_id
        )
        merge_partial_aggregates(
            warehouse,
            TOTALS_TABLE,
            _aggregate_sender_totals(sends),
            _SENDER_KEY,
            _aggregate_sender_totals,
            batch_id,
        )
        if not warehouse.exists(ALERTS_TABLE):
            alerts = materialize(
                find_first_threshold_crossings(
                    warehouse.read(TIMELINE_TABLE), volume_gbp
                )
            )
            warehouse.append(
                ALERTS_TABLE, alerts, partition_by="customer_id", batch=batch_id
            )
            return
        senders = materialize(
            batch_df.groupBy(*_SENDER_KEY).agg(F.min("transfer_ts").alias("earliest"))
        )
        affected_senders = materialize(
            senders.join(
                warehouse.read_matching(ALERTS_TABLE, senders.select(*_SENDER_KEY)),
                _SENDER_KEY,
                "left",
            )
            .filter(
                F.col("reached_at").isNull()
                | (F.col("reached_at") >= F.col("earliest"))
            )
            .select(*_SENDER_KEY, "earliest", "reached_at")
        )
        alerts = find_first_threshold_crossings(
            _read_sender_history(warehouse, affected_senders), volume_gbp
        )
        warehouse.upsert(
            ALERTS_TABLE,
            alerts,
            affected_senders.dropna(subset="reached_at").select(*_SENDER_KEY),
            batch=batch_id,
        )

    return start(
        "alerts", _select_timestamped_amounts(transfers), warehouse, apply_batch, every
    )


def find_first_threshold_crossings(sends: DataFrame, volume_gbp: int) -> DataFrame:
    """Find the earliest time at which each sender's cumulative volume is at least `volume_gbp`.

    Each row of `sends` represents `n` transfers totalling `net` pennies. Daily totals narrow the search to
    candidate days, usually just one, so only the transfers on those days need sorting.
    """
    threshold = volume_gbp * 100
    amount = F.col("net")
    event_time = F.col("transfer_ts")
    sends = sends.withColumn("day", event_time.cast("date"))
    day_key = [*_SENDER_KEY, "day"]
    cumulative_window = Window.partitionBy(*_SENDER_KEY).orderBy("day")
    candidate_days = (
        sends.groupBy(*day_key)
        .agg(
            F.sum("n").alias("n"),
            F.sum(amount).alias("net"),
            F.sum(F.greatest(amount, F.lit(0))).alias("gain"),
        )
        .withColumns(
            {
                f"{name}_at_dawn": F.sum(name).over(cumulative_window) - F.col(name)
                for name in ("n", "net")
            }
        )
        .withColumn(
            "still_below", F.max("net_at_dawn").over(cumulative_window) < threshold
        )
        .filter(
            F.col("still_below") & (F.col("net_at_dawn") + F.col("gain") >= threshold)
        )
        .select(*day_key, "n_at_dawn", "net_at_dawn")
    )
    timestamp_totals = materialize(
        lookup_join(sends, candidate_days, day_key, "inner")
        .groupBy(*candidate_days.columns, event_time)
        .agg(F.sum("n").alias("n"), F.sum(amount).alias("net"))
    )
    running_count, running_volume = (
        F.col(f"{name}_at_dawn") + F.col(f"{name}_before") + F.col(name)
        for name in ("n", "net")
    )
    return (
        with_running_totals(
            timestamp_totals,
            ["n", "net"],
            order=event_time,
            band=minute_index(event_time),
            by=day_key,
        )
        .filter(running_volume >= threshold)
        .groupBy(*_SENDER_KEY)
        .agg(
            F.min(event_time).alias("reached_at"),
            to_pounds(F.min_by(running_volume, event_time)).alias("volume_gbp"),
            F.min(running_count).alias("n_transfers"),
        )
    )


def _aggregate_sender_totals(sends: DataFrame) -> DataFrame:
    return sends.groupBy(*_SENDER_KEY).agg(
        F.sum("n").alias("n"), F.sum("net").alias("net")
    )


def _read_sender_history(
    warehouse: Warehouse, affected_senders: DataFrame
) -> DataFrame:
    """Read the senders' rows from the first affected month onward, plus one summary row each for earlier history."""
    start_month = _get_earliest_month(affected_senders)
    senders = affected_senders.select(*_SENDER_KEY)
    recent = materialize(
        lookup_join(
            warehouse.read(TIMELINE_TABLE, F.col("month") >= start_month),
            senders,
            _SENDER_KEY,
            "left_semi",
        )
    )
    negated_recent = recent.select(*_SENDER_KEY, -F.col("n"), -F.col("net"))
    prior_totals = _aggregate_sender_totals(
        warehouse.read_matching(TOTALS_TABLE, senders).union(negated_recent)
    ).filter(F.col("n") > 0)
    return recent.unionByName(
        materialize(
            prior_totals.withColumn(
                "transfer_ts", F.date_sub(start_month, 1).cast("timestamp_ntz")
            )
        )
    )


def _get_earliest_month(senders: DataFrame) -> Column:
    """Return the month of the minimum `earliest` timestamp as a literal, to enable partition pruning."""
    return F.lit(senders.agg(F.min(month_start("earliest"))).first()[0]).cast("date")


def _select_timestamped_amounts(transfers: DataFrame) -> DataFrame:
    return transfers.filter(F.col("transfer_ts").isNotNull()).select(
        "customer_id", "transfer_ts", "send_amount_gbp"
    )


def _read_overlapping_sessions(
    warehouse: Warehouse, sends: DataFrame, gap: timedelta
) -> DataFrame:
    """Read stored sessions that overlap the time range of each sender's new transfers, padded by `gap`."""
    earliest = F.min("transfer_ts") - F.lit(gap)
    latest = F.max("transfer_ts") + F.lit(gap)
    time_ranges = materialize(
        sends.groupBy(*_SENDER_KEY).agg(
            earliest.alias("earliest"), latest.alias("latest")
        )
    )
    recent_sessions = warehouse.read(
        SESSIONS_TABLE, F.col("month") >= _get_earliest_month(time_ranges)
    )
    return materialize(
        lookup_join(recent_sessions, time_ranges, _SENDER_KEY, "inner", null_safe=True)
        .filter(
            (F.col("burst_end") >= F.col("earliest"))
            & (F.col("burst_start") <= F.col("latest"))
        )
        .drop("earliest", "latest", "is_burst")
    )


def _merge_sessions(partials: DataFrame) -> DataFrame:
    return (
        partials.groupBy("customer_id", "run")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n_transfers").alias("n_transfers"),
            sum_pounds("total_volume_gbp").alias("total_volume_gbp"),
        )
        .drop("run")
    )
