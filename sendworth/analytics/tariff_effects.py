"""Impact of current tariffs on senders: repricing by segment and the effect of the minimum fee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.enrichment.pricing import fee
from sendworth.functions.money import to_pennies, percent, to_pounds, round_scaled
from sendworth.operators.joins import lookup_join


def repricing_by_segment(
    staged: DataFrame, corridors: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare fees charged with fees at current tariffs for each segment of the scored `customers`.

    Transfers without a recorded fee or a current tariff cannot be compared and are excluded.
    """
    sender_fees = (
        _with_tariffs(staged.filter(F.col("fee_gbp").isNotNull()), corridors)
        .groupBy("customer_id")
        .agg(
            F.sum(to_pennies("fee_gbp")).alias("charged"),
            F.sum(to_pennies(fee())).alias("repriced"),
        )
    )
    total_charged = F.sum("charged")
    total_repriced = F.sum("repriced")
    return (
        sender_fees.join(customers.select("customer_id", "rfm_segment"), "customer_id")
        .groupBy("rfm_segment")
        .agg(
            F.count("*").alias("n_senders"),
            F.count_if(F.col("repriced") > F.col("charged")).alias("n_paying_more"),
            to_pounds(total_charged).alias("charged_gbp"),
            to_pounds(total_repriced).alias("repriced_gbp"),
            percent(total_repriced - total_charged, total_charged).alias("change_pct"),
        )
    )


def least_fee_effect(staged: DataFrame, corridors: DataFrame) -> DataFrame:
    """Count the positive-amount transfers subject to the minimum fee, for each corridor in `corridors`.

    `uplift_gbp` is the extra revenue from the minimum fee over the percentage fee, and `small_fee_pct` is
    the effective fee rate on those transfers.
    """
    amount = F.col("send_amount_gbp")
    uplift = to_pennies(fee()) - to_pennies(round_scaled(F.col("fee_pct") * amount, 2))

    def sum_at_min_fee(value: Column) -> Column:
        return F.sum(F.when(uplift > 0, to_pennies(value)))

    return (
        _with_tariffs(staged.filter(amount > 0), corridors)
        .groupBy("corridor")
        .agg(
            F.max(F.try_divide("min_fee_gbp", "fee_pct")).alias("break_even_gbp"),
            F.count("*").alias("n_transfers"),
            F.count_if(uplift > 0).alias("n_at_least_fee"),
            to_pounds(F.sum(uplift)).alias("uplift_gbp"),
            percent(sum_at_min_fee(fee()), sum_at_min_fee(amount)).alias(
                "small_fee_pct"
            ),
        )
    )


def _with_tariffs(staged: DataFrame, corridors: DataFrame) -> DataFrame:
    return lookup_join(
        staged,
        corridors.select("corridor", "fee_pct", "min_fee_gbp"),
        ["corridor"],
        "inner",
    )
