"""Distribution drift between landed transfers and the incoming feed, which row-level tests cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, percent, to_wide_decimal
from sendworth.operators.bands import magnitude_band, with_running_totals
from sendworth.quality.feed import is_valid, get_latest_versions
from sendworth.sources.scratch import materialize

SIDES = ("landed", "incoming")


def feed_drift(transfers: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare landed and incoming transfers per corridor by count, share and amount distribution.

    The overall result is the row with a null corridor. Only the latest valid feed record of each transfer is used.
    `amount_distance` is the Kolmogorov-Smirnov statistic. Rows are pre-aggregated to counts per amount, and the
    cumulative counts are then computed by magnitude band.
    """
    incoming = get_latest_versions(
        feed.filter(is_valid()).select(
            "transfer_id", "feed_id", "corridor", "send_amount_gbp"
        )
    )
    landed, incoming = (
        df.select(
            "corridor",
            to_pennies("send_amount_gbp").alias("amount"),
            F.lit(side).alias("side"),
        )
        for side, df in zip(SIDES, (transfers, incoming))
    )
    count_exprs = (F.count_if(F.col("side") == side).alias(side) for side in SIDES)
    counts = materialize(
        landed.union(incoming)
        .groupBy("corridor", "amount")
        .agg(*count_exprs)
        .groupingSets([["corridor", "amount"], ["amount"]], "corridor", "amount")
        .agg(
            F.grouping("corridor").alias("overall"),
            *(F.sum(side).alias(side) for side in SIDES),
        )
    )
    amount = F.col("amount")
    group_keys = ["overall", "corridor"]
    cumulative = [
        to_wide_decimal(F.col(f"{side}_before") + F.col(side)) for side in SIDES
    ]
    scaled_gap = F.abs(
        cumulative[0] * F.col("incoming_total") - cumulative[1] * F.col("landed_total")
    )
    corridor_stats = (
        with_running_totals(
            counts, SIDES, order=amount, band=magnitude_band(amount), by=group_keys
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(side).alias(f"n_{side}") for side in SIDES),
            F.max(scaled_gap).cast("double").alias("gap"),
        )
    )
    global_window = Window.partitionBy()
    shares = (
        percent(f"n_{side}", F.max(f"n_{side}").over(global_window)).alias(
            f"{side}_pct"
        )
        for side in SIDES
    )
    ks_distance = F.try_divide(
        "gap", (to_wide_decimal("n_landed") * F.col("n_incoming")).cast("double")
    )
    return corridor_stats.select(
        "corridor",
        "n_landed",
        "n_incoming",
        *shares,
        ks_distance.alias("amount_distance"),
    )
