"""Calculate each transfer's fee, customer rate, payout and FX margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.enrichment.tariffs import TARIFF_RANGES
from sendworth.functions.money import round_scaled
from sendworth.operators.joins import lookup_join

SEND_CURRENCY = "GBP"
PRICE_COLUMNS = (
    "customer_rate",
    "fee_gbp",
    "total_cost_gbp",
    "recipient_amount",
    "fx_margin_gbp",
)


def fee() -> Column:
    """Calculate the fee as a percentage of the send amount, subject to the tariff's minimum fee."""
    percentage_fee = F.col("fee_pct") * F.col("send_amount_gbp")
    return F.when(
        percentage_fee.isNotNull(),
        round_scaled(F.greatest("min_fee_gbp", percentage_fee), 2),
    )


def price(transfers: DataFrame, corridors: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Price each transfer using its corridor's tariff and its currency's mid rate, overwriting existing prices.

    Derived amounts use rounded intermediate values, as on a receipt. If a tariff or rate is missing,
    the row is retained and only the dependent columns are null.
    """
    rates = fx_rates.select(
        F.col("currency").alias("dest_currency"),
        F.col("gbp_mid_rate").alias("fx_mid_rate"),
    )
    unpriced = transfers.drop("fx_mid_rate", *TARIFF_RANGES, *PRICE_COLUMNS)
    with_tariff = lookup_join(
        unpriced, corridors.select("corridor", *TARIFF_RANGES), ["corridor"]
    )
    amount = F.col("send_amount_gbp")
    return (
        lookup_join(with_tariff, rates, ["dest_currency"])
        .withColumn(
            "customer_rate",
            round_scaled(F.col("fx_mid_rate") * (1 - F.col("fx_spread")), 6),
        )
        .withColumn("fee_gbp", fee())
        .withColumns(
            {
                "total_cost_gbp": round_scaled(amount + F.col("fee_gbp"), 2),
                "recipient_amount": round_scaled(amount * F.col("customer_rate"), 2),
                "fx_margin_gbp": round_scaled(amount * F.col("fx_spread"), 2),
            }
        )
    )
