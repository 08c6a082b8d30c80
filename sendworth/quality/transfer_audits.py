"""Audits for landed transfers: duplicates, orphan keys, pricing violations, destination conflicts and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, to_pounds
from sendworth.models.demand import count_by_corridor_and_amount
from sendworth.operators.joins import lookup_join
from sendworth.operators.quantiles import exact_quantiles
from sendworth.sources.scratch import materialize

# Allowed difference between a stored value and its formula, set slightly above the maximum rounding error.
MONEY_TOLERANCE = 0.006
RATE_TOLERANCE = 0.000001

OUTLIER_DEVIATIONS = 20
OUTLIER_MIN_ROWS = 20


def duplicate_transfers(transfers: DataFrame) -> DataFrame:
    """Find duplicate transfer ids, with the volume in excess of each id's largest amount.

    Duplicates are first identified from `transfer_id` alone, so only their rows are compared on all columns.
    """
    duplicate_ids = (
        transfers.groupBy("transfer_id")
        .count()
        .filter(F.col("count") > 1)
        .select("transfer_id")
    )
    versions = (
        lookup_join(transfers, duplicate_ids, ["transfer_id"], "left_semi")
        .groupBy(*transfers.columns)
        .count()
    )
    amount = to_pennies("send_amount_gbp")
    total = F.sum(amount * F.col("count"))
    return versions.groupBy("transfer_id").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.count_distinct("customer_id").alias("n_customers"),
        to_pounds(total).alias("total_gbp"),
        to_pounds(total - F.max(amount)).alias("excess_gbp"),
    )


def orphan_references(
    transfers: DataFrame, corridors: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Find corridors and currencies missing from their dimension table ("unknown") or never referenced ("unused")."""
    fact_keys = (
        transfers.groupBy("corridor", F.col("dest_currency").alias("currency"))
        .agg(
            F.count("*").alias("n"),
            F.sum(to_pennies("send_amount_gbp")).alias("volume"),
        )
        .unpivot(["n", "volume"], ["corridor", "currency"], "kind", "key_value")
    )
    dim_keys = corridors.select(F.lit("corridor"), "corridor").union(
        fx_rates.select(F.lit("currency"), "currency")
    )
    key_stats = (
        fact_keys.unionByName(
            dim_keys.toDF("kind", "key_value").withColumn("listings", F.lit(1)),
            allowMissingColumns=True,
        )
        .filter(F.col("key_value").isNotNull())
        .fillna(0)
        .groupBy("kind", "key_value")
        .agg(
            F.sum("n").alias("n_transfers"),
            F.sum("volume").alias("volume"),
            F.sum("listings").alias("listings"),
        )
    )
    issue_prefix = F.when(F.col("listings") == 0, "unknown_").when(
        F.col("n_transfers") == 0, "unused_"
    )
    return key_stats.filter(issue_prefix.isNotNull()).select(
        F.concat(issue_prefix, "kind").alias("issue"),
        "key_value",
        "n_transfers",
        to_pounds("volume").alias("total_volume_gbp"),
    )


def find_pricing_violations(transfers: DataFrame, corridors: DataFrame) -> DataFrame:
    """Return one row per transfer and pricing column that violates its formula or the minimum fee."""
    amount = F.col("send_amount_gbp")
    formulas = {
        "total_cost_gbp": (amount + F.col("fee_gbp"), MONEY_TOLERANCE),
        "recipient_amount": (amount * F.col("customer_rate"), MONEY_TOLERANCE),
        "fx_margin_gbp": (amount * F.col("fx_spread"), MONEY_TOLERANCE),
        "customer_rate": (
            F.col("fx_mid_rate") * (1 - F.col("fx_spread")),
            RATE_TOLERANCE,
        ),
    }
    rules = {
        name: (value, F.abs(F.col(name) - value) > tolerance)
        for name, (value, tolerance) in formulas.items()
    }
    rules["fee_gbp"] = (F.col("min_fee_gbp"), F.col("fee_gbp") < F.col("min_fee_gbp"))
    rule_results = (
        F.struct(
            F.lit(name).alias("checked_column"),
            F.col(name).alias("stored_value"),
            expected.alias("expected_value"),
            is_violation.alias("broken"),
        )
        for name, (expected, is_violation) in rules.items()
    )
    return (
        lookup_join(
            transfers, corridors.select("corridor", "min_fee_gbp"), ["corridor"]
        )
        .filter(F.greatest(*(is_violation for _, is_violation in rules.values())))
        .select("transfer_id", F.inline(F.array(*rule_results)))
        .filter("broken")
        .drop("broken")
    )


def destination_conflicts(transfers: DataFrame) -> DataFrame:
    """Find senders with multiple destinations or currencies, with their customer mart and top-volume currencies."""
    grouping_sets = [["customer_id", "dest_country"], ["customer_id", "dest_currency"]]
    volumes = transfers.groupingSets(
        grouping_sets, "customer_id", "dest_country", "dest_currency"
    ).agg(F.sum(to_pennies("send_amount_gbp")).alias("volume"))
    currency_sort_key = F.when(
        F.col("dest_currency").isNotNull(), F.struct(-F.col("volume"), "dest_currency")
    )
    return (
        volumes.groupBy("customer_id")
        .agg(
            F.count("dest_country").alias("n_destinations"),
            F.count("dest_currency").alias("n_currencies"),
            F.max("dest_currency").alias("reported_currency"),
            F.min_by("dest_currency", currency_sort_key).alias("main_currency"),
        )
        .filter((F.col("n_destinations") > 1) | (F.col("n_currencies") > 1))
    )


def amount_outliers(
    transfers: DataFrame,
    mad_threshold: int = OUTLIER_DEVIATIONS,
    min_rows: int = OUTLIER_MIN_ROWS,
) -> DataFrame:
    """Find transfers more than `mad_threshold` median absolute deviations (MAD) above their corridor's median.

    The median and MAD are exact. Both are computed in pennies, where doubles represent halves and quarters exactly.
    """
    keys = ["corridor"]
    output_columns = ["transfer_id", "customer_id", "corridor", "send_amount_gbp"]
    counts = count_by_corridor_and_amount(transfers)
    amount = to_pennies("send_amount_gbp")
    medians = materialize(
        exact_quantiles(counts, amount, {"median": 0.5}, keys, "count").filter(
            F.col("n") >= min_rows
        )
    )
    counts_with_median = lookup_join(counts, medians, keys, "inner")
    deviation = amount - F.col("median")
    mad_stats = exact_quantiles(
        counts_with_median, F.abs(deviation), {"mad": 0.5}, [*keys, "median"], "count"
    )
    return (
        lookup_join(
            transfers.select(*output_columns),
            materialize(mad_stats.filter(F.col("mad") > 0)),
            keys,
            "inner",
        )
        .filter(deviation > F.col("mad") * mad_threshold)
        .select(
            *output_columns,
            to_pounds("median").alias("median_gbp"),
            to_pounds("mad").alias("mad_gbp"),
        )
    )
