"""Demand per corridor and per destination currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, percent, to_pounds, sum_pounds
from sendworth.operators.joins import lookup_join
from sendworth.operators.quantiles import exact_quantiles
from sendworth.sources.scratch import materialize

TOP_CORRIDOR_COUNT = 8


def demand_measures() -> list[Column]:
    """Return aggregates for row count, distinct senders and exact volume. Sender counts are not additive."""
    return [
        F.count("*").alias("n_transfers"),
        F.count_distinct("customer_id").alias("n_senders"),
        sum_pounds("send_amount_gbp").alias("total_volume_gbp"),
    ]


def corridor_summary(staged: DataFrame) -> DataFrame:
    """Aggregate demand per corridor. Conflicting countries or currencies within a corridor produce separate rows."""
    return staged.groupBy(
        "corridor", "source_country", "dest_country", "dest_currency"
    ).agg(*demand_measures())


def currency_demand(staged: DataFrame) -> DataFrame:
    """Aggregate demand and share of total volume per destination currency, to guide capital allocation."""
    per_sender = staged.groupBy("dest_currency", "corridor", "customer_id").agg(
        F.count("*").alias("n"), F.sum(to_pennies("send_amount_gbp")).alias("volume")
    )
    per_currency = per_sender.groupBy("dest_currency").agg(
        F.sum("n").alias("n_transfers"),
        F.count_distinct("customer_id").alias("n_senders"),
        F.count_distinct("corridor").alias("n_corridors"),
        F.sum("volume").alias("volume"),
    )
    global_window = Window.partitionBy()
    share = percent("volume", F.sum("volume").over(global_window))
    return per_currency.withColumns(
        {"total_volume_gbp": to_pounds("volume"), "volume_share_pct": share}
    ).drop("volume")


def count_by_corridor_and_amount(staged: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the transfer `count` per corridor and amount, so medians need no further scan of the transfers."""
    return materialize(
        staged.groupBy("corridor", "send_amount_gbp", *extra_cols).count()
    )


def get_top_corridors(counts: DataFrame, top_n: int = TOP_CORRIDOR_COUNT) -> DataFrame:
    """Rank the top corridors in `count_by_corridor_and_amount` by transfer count, with exact median amounts."""
    sort_order = [F.desc("n"), F.asc("corridor")]
    top_corridors = (
        counts.groupBy("corridor")
        .agg(F.sum("count").alias("n"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    top_counts = lookup_join(
        counts, materialize(top_corridors), ["corridor"], "left_semi", null_safe=True
    )
    return exact_quantiles(
        top_counts,
        to_pennies("send_amount_gbp"),
        {"median": 0.5},
        ["corridor"],
        weight="count",
    ).select(
        F.row_number()
        .over(Window.orderBy(*sort_order))
        .cast("bigint")
        .alias("count_rank"),
        "corridor",
        F.col("n").alias("n_transfers"),
        to_pounds("median").alias("median_send_gbp"),
    )
