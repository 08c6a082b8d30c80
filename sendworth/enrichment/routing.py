"""Assign a destination to each sender and derive each transfer's corridor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.enrichment.cleaning import MISSING_TEXT
from sendworth.functions.draws import NUM_BUCKETS, draw
from sendworth.functions.money import ceil_div, to_wide_decimal
from sendworth.operators.joins import lookup_join

# Wildcard source_country for the default weights, used when a country has none of its own.
FALLBACK_SOURCE = "*"


def with_weight_set(
    df: DataFrame, dest_weights: DataFrame, country_col: str
) -> DataFrame:
    """Add `weight_set`: the row's country if it appears in `dest_weights`, otherwise the fallback."""
    weight_sets = dest_weights.select(
        F.col("source_country").alias(country_col),
        F.col("source_country").alias("weight_set"),
    )
    return lookup_join(df, weight_sets.distinct(), [country_col]).fillna(
        {"weight_set": FALLBACK_SOURCE}
    )


def sample_destinations(
    transfers: DataFrame, dest_weights: DataFrame, country_currency: DataFrame
) -> DataFrame:
    """Sample one destination per sender using their first known source country's weights, and add its currency.

    Sampling hashes the customer ID, so it is deterministic and independent of transfer amounts.
    """
    sort_key = F.when(
        F.col("source_country").isNotNull(), F.struct("transfer_ts", "transfer_id")
    )
    anchor_countries = transfers.groupBy("customer_id").agg(
        F.min_by("source_country", sort_key).alias("anchor_country")
    )
    senders = with_weight_set(
        anchor_countries, dest_weights, "anchor_country"
    ).withColumn("draw", draw("dest", "customer_id"))
    dest_country = F.get(
        F.filter("ladder", lambda threshold: F.col("draw") < threshold["below"]), 0
    )["dest_country"]
    destinations = lookup_join(
        senders, _cumulative_weights(dest_weights), ["weight_set"]
    ).select("customer_id", "anchor_country", dest_country.alias("dest_country"))
    currencies = country_currency.select("country", "currency").toDF(
        "dest_country", "dest_currency"
    )
    return lookup_join(destinations, currencies, ["dest_country"])


def route(transfers: DataFrame, destinations: DataFrame) -> DataFrame:
    """Add the sender's destination and currency, and derive the corridor from the transfer's own source country."""
    corridor = F.concat(
        F.coalesce("source_country", F.lit(MISSING_TEXT)), F.lit(" -> "), "dest_country"
    )
    dest_lookup = destinations.select("customer_id", "dest_country", "dest_currency")
    return lookup_join(transfers, dest_lookup, ["customer_id"]).withColumn(
        "corridor", corridor
    )


def _cumulative_weights(dest_weights: DataFrame) -> DataFrame:
    """Collect each weight set's destinations, sorted by name, with exclusive upper bucket bounds in `below`."""
    source_window = Window.partitionBy("source_country")
    cumulative_weight = F.sum(to_wide_decimal("weight")).over(
        source_window.orderBy("dest_country")
    )
    upper_bound = ceil_div(
        cumulative_weight * NUM_BUCKETS,
        F.sum(to_wide_decimal("weight")).over(source_window),
    )
    return (
        dest_weights.withColumn("below", upper_bound)
        .groupBy(F.col("source_country").alias("weight_set"))
        .agg(
            F.sort_array(F.collect_list(F.struct("dest_country", "below"))).alias(
                "ladder"
            )
        )
    )
