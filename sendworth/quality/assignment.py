"""Check that corridor assignment follows the configured weights and is independent of transfer amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.enrichment.routing import with_weight_set
from sendworth.functions.money import to_pennies, percent, to_wide_decimal
from sendworth.operators.distribution import value_distribution
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import materialize


def compare_destination_mix(transfers: DataFrame, dest_weights: DataFrame) -> DataFrame:
    """Return the observed and expected share of senders for each weight set and destination.

    Each sender is counted once, using their earliest transfer with non-null source and destination countries.
    """
    country_cols = ["source_country", "dest_country"]
    earliest = F.min(
        F.struct(
            F.col("transfer_ts").isNull(), "transfer_ts", "transfer_id", *country_cols
        )
    )
    senders_by_route = (
        transfers.dropna(subset=country_cols)
        .groupBy("customer_id")
        .agg(earliest.alias("earliest"))
        .groupBy("earliest.source_country", "earliest.dest_country")
        .agg(F.count("*").alias("n_senders"))
    )
    observed = with_weight_set(senders_by_route, dest_weights, "source_country").drop(
        "source_country"
    )
    dest_totals = (
        observed.unionByName(
            dest_weights.withColumnRenamed("source_country", "weight_set"),
            allowMissingColumns=True,
        )
        .fillna(0)
        .groupBy("weight_set", "dest_country")
        .agg(
            F.sum("n_senders").alias("n_senders"),
            F.sum(to_wide_decimal("weight")).alias("weight"),
        )
    )
    weight_set_window = Window.partitionBy("weight_set")
    return dest_totals.select(
        "weight_set",
        "dest_country",
        "n_senders",
        percent("n_senders", F.sum("n_senders").over(weight_set_window)).alias(
            "observed_pct"
        ),
        percent("weight", F.sum("weight").over(weight_set_window)).alias(
            "expected_pct"
        ),
    )


def compute_amount_independence(transfers: DataFrame) -> DataFrame:
    """Return one row with the Kruskal-Wallis H of amount by corridor and the share of rank variance explained."""
    value_counts = materialize(
        transfers.groupBy(
            "corridor", to_pennies("send_amount_gbp").alias("value")
        ).count()
    )
    # Each value's mean rank minus the overall mean rank, doubled so that it is an integer and sums exactly.
    rank_offset = F.col("n_before") * 2 + F.col("n") - F.col("n_total")
    offsets = value_distribution(value_counts, "value", weight="count").select(
        "value", rank_offset.alias("offset")
    )
    corridor_stats = (
        lookup_join(value_counts, offsets, ["value"], "inner")
        .groupBy("corridor")
        .agg(
            F.sum("count").alias("n"),
            F.sum(to_wide_decimal("offset") * F.col("count"))
            .cast("double")
            .alias("offsets"),
            F.sum(F.pow("offset", 2) * F.col("count")).alias("squares"),
        )
    )
    effect_size = F.try_divide(
        F.sum(F.pow("offsets", 2) / F.col("n")), F.sum("squares")
    )
    return corridor_stats.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_transfers"),
        F.count("*").alias("n_corridors"),
        effect_size.alias("effect_size"),
        ((F.sum("n") - 1) * effect_size).alias("h_statistic"),
    )
