"""Data profiling: summary statistics for checking whether a fact table is suitable for segmentation."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, percent
from sendworth.models.concentration import top_decile_share
from sendworth.models.demand import count_by_corridor_and_amount, get_top_corridors
from sendworth.operators.distribution import value_distribution
from sendworth.operators.joins import lookup_join, with_summary
from sendworth.operators.quantiles import exact_quantiles
from sendworth.session import run_concurrently
from sendworth.sources.scratch import materialize, scratch_scope
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUMMARY_TABLE = "profile_summary"
CORRIDORS_TABLE = "profile_top_corridors"


def write_profile(
    warehouse: Warehouse, transfers: DataFrame, corridors: DataFrame
) -> DataFrame:
    """Write and log the eight busiest corridors and an exact one-row summary, and return the summary.

    The summary covers transfers per sender, the top decile's volume share and data integrity counts. The transfers
    are scanned twice: once to aggregate by sender and once by amount.
    """

    def compute_amount_stats() -> list[DataFrame]:
        counts = count_by_corridor_and_amount(transfers, "fee_gbp")
        fee_pct = percent("fee_gbp", "send_amount_gbp")
        return run_concurrently(
            warehouse.spark,
            lambda: exact_quantiles(
                counts, fee_pct, {"median_fee_pct": 0.5}, weight="count"
            ).drop("n"),
            lambda: warehouse.replace(CORRIDORS_TABLE, get_top_corridors(counts)),
        )

    with scratch_scope(warehouse.spark):
        compute_sender_stats = partial(_compute_sender_stats, transfers, corridors)
        sender_stats, (fee_stats, top_corridors) = run_concurrently(
            warehouse.spark, compute_sender_stats, compute_amount_stats
        )
        summary = warehouse.replace(
            SUMMARY_TABLE, reduce(with_summary, [*sender_stats, fee_stats])
        )
    if log.isEnabledFor(logging.INFO):
        for row in (summary.first(), *sorted(top_corridors.collect())):
            log.info("profile: %s", row.asDict())
    return summary


def _compute_sender_stats(
    transfers: DataFrame, corridors: DataFrame
) -> list[DataFrame]:
    failure_conditions = {
        "null_corridor_rows": F.col("corridor").isNull(),
        "null_fx_rows": F.col("fx_mid_rate").isNull(),
        "fee_below_floor_rows": F.col("fee_gbp") < F.col("min_fee_gbp"),
        "non_positive_rows": F.col("send_amount_gbp") <= 0,
    }
    failure_counts = (
        F.count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    )
    senders = materialize(
        lookup_join(
            transfers, corridors.select("corridor", "min_fee_gbp"), ["corridor"]
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_transfers"),
            F.sum(to_pennies("send_amount_gbp")).alias("volume"),
            *failure_counts,
        )
        .drop("customer_id")
    )
    frequency_quantiles = exact_quantiles(
        senders, "n_transfers", {"median_transfers": 0.5, "p90_transfers": 0.9}
    )
    single_transfer_pct = percent(F.count_if(F.col("n_transfers") == 1), F.count("*"))
    return [
        frequency_quantiles.withColumnRenamed("n", "n_senders"),
        senders.agg(
            F.max("n_transfers").alias("max_transfers"),
            single_transfer_pct.alias("single_transfer_pct"),
        ),
        value_distribution(senders, "volume", descending=True).agg(
            top_decile_share().alias("top_decile_share_pct")
        ),
        senders.agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in failure_conditions
            )
        ),
    ]
