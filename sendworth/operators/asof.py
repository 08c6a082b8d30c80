"""As-of join: match each event to the latest record at or before it, without a per-key Cartesian product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.times import truncate_to_hour
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import materialize


def asof_join(
    events: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `match` to each event: a struct of `time_col` and `value_cols` from the latest history row at or before it.

    Timestamp ties are broken by the greatest `value_cols`. Null keys and timestamps never match, and unmatched
    events get null. Both sides are unioned into a timeline with one row per key and timestamp. One window
    forward-fills matches within each key and hour; a second, over one row per hour, fills across hours.
    `events` is read more than once and should be materialized.
    """
    event_keys = events.select(*on, time_col).dropna()
    candidates = history.filter(F.col(time_col).isNotNull()).select(
        *on, time_col, F.struct(time_col, *value_cols).alias("match")
    )
    timeline = materialize(
        event_keys.withColumn("_asked", F.lit(True))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy(*on, time_col)
        .agg(F.max("match").alias("match"), F.max("_asked").alias("_asked"))
        .withColumn("_hour", truncate_to_hour(time_col))
    )
    hour_window = Window.partitionBy(*on, "_hour").orderBy(time_col)
    prior_hours_window = (
        Window.partitionBy(*on)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_matches = (
        timeline.groupBy(*on, "_hour")
        .agg(F.max("match").alias("match"))
        .select(*on, "_hour", F.max("match").over(prior_hours_window).alias("_carried"))
    )
    matches = (
        timeline.withColumn("match", F.max("match").over(hour_window))
        .filter("_asked")
        .join(prior_matches, [*on, "_hour"])
        .select(*on, time_col, F.coalesce("match", "_carried").alias("match"))
    )
    return lookup_join(events, matches, [*on, time_col])
