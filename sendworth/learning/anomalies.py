"""Score each transfer by how anomalous its amount, timing and route are for its sender.

Sender profiles consist of counts and sums, so they take one aggregation and can be merged in any order. Each
transfer is compared with the sender's other transfers (leave-one-out), and senders with little history are
shrunk toward corridor and global priors. Each score component is the log-likelihood ratio of the most typical
transfer to the observed one, so the components are comparable and additive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import round_scaled
from sendworth.functions.times import iso_weekday
from sendworth.models.seasonality import SATURDAY
from sendworth.operators.joins import lookup_join, with_summary
from sendworth.sources.scratch import materialize

# Prior weights, as pseudo-counts of transfers: senders shrink toward the corridor, corridors toward global stats.
SENDER_PRIOR = 3
CORRIDOR_PRIOR = 30
# Use Student's t: amounts have heavier tails than a normal distribution, even on a log scale.
DEGREES_OF_FREEDOM = 15
# Time of day is bucketed into four-hour slots, separately for weekdays and weekends.
HOURS_PER_SLOT = 4
NUM_TIME_SLOTS = 2 * 24 // HOURS_PER_SLOT
# Log amounts are summed in fixed point so that the sums do not depend on partitioning.
FIXED_POINT = 10_000

REASONS = ("amount", "timing", "route")


def build_sender_profiles(transfers: DataFrame) -> DataFrame:
    """Aggregate the count, log-amount sum and sum of squares, and time slot counts per sender and corridor."""
    log_amount = F.col("size")
    return (
        _with_log_amount_and_time_slot(transfers)
        .groupBy("customer_id", "corridor")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.rint(log_amount * FIXED_POINT).cast("bigint")).alias("sum"),
            F.sum(F.rint(log_amount * log_amount * FIXED_POINT).cast("bigint")).alias(
                "squares"
            ),
            F.array(
                *(F.count_if(F.col("slot") == slot) for slot in range(NUM_TIME_SLOTS))
            ).alias("slots"),
        )
    )


def score_transfers(transfers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score the transfers that the materialized `profiles` were built from. 0 is typical; above 10 is rare."""
    output_cols = [
        "transfer_id",
        "customer_id",
        "corridor",
        "transfer_ts",
        "send_amount_gbp",
    ]
    with_baselines = lookup_join(
        transfers.select(*output_cols),
        _compute_baselines(profiles),
        ["customer_id", "corridor"],
    )
    log_amount = F.col("size")
    leave_one_out_stats = (
        F.col("n") - 1,
        F.col("sum") - log_amount,
        F.col("squares") - log_amount * log_amount,
    )
    z_squared = F.pow(log_amount - F.col("mean"), 2) / F.col("variance")
    smoothed_slot_count = F.get("slots", "slot") - 1 + F.get("slot_prior", "slot")
    scored = (
        _with_log_amount_and_time_slot(with_baselines)
        .withColumns(_posterior_moments(*leave_one_out_stats, SENDER_PRIOR))
        .select(
            *output_cols,
            round_scaled(F.sinh("mean"), 2).alias("expected_amount_gbp"),
            (
                F.log1p(z_squared / DEGREES_OF_FREEDOM) * (DEGREES_OF_FREEDOM + 1) / 2
            ).alias("amount_score"),
            F.greatest(
                F.log(F.col("in_best_slot") / smoothed_slot_count), F.lit(0.0)
            ).alias("timing_score"),
            "route_score",
        )
    )
    components = [F.col(f"{reason}_score") for reason in REASONS]
    main_reason = F.coalesce(
        *(
            F.when(score == F.greatest(*components), reason)
            for score, reason in zip(components, REASONS)
        )
    )
    return scored.withColumns(
        {"anomaly_score": sum(components), "main_reason": main_reason}
    )


def _compute_baselines(profiles: DataFrame) -> DataFrame:
    """Precompute the statistics shared by all transfers with the same sender and corridor."""
    corridors = materialize(
        profiles.groupBy("corridor").agg(*_pooled_profile_aggregates())
    )
    n = F.col("n")
    total = F.col("sum") / FIXED_POINT
    sum_squares = F.col("squares") / FIXED_POINT
    global_stats = corridors.agg(*_pooled_profile_aggregates()).select(
        (total / n).alias("mean"),
        F.greatest(sum_squares / n - F.pow(total / n, 2), F.lit(1 / FIXED_POINT)).alias(
            "variance"
        ),
        F.transform(
            "slots", lambda count: (count + 1) * NUM_TIME_SLOTS / (n + NUM_TIME_SLOTS)
        ).alias("slot_prior"),
        (F.col("n_busiest") / n).alias("busiest_share"),
        n.alias("n_overall"),
    )
    corridor_priors = (
        with_summary(corridors, global_stats)
        .withColumns(
            {
                **_posterior_moments(n, total, sum_squares, CORRIDOR_PRIOR),
                "share": n / F.col("n_overall"),
            }
        )
        .select("corridor", "mean", "variance", "slot_prior", "share", "busiest_share")
    )
    routes = profiles.select("customer_id", "corridor", n.alias("n_on_route"))
    routes = lookup_join(
        lookup_join(
            routes,
            profiles.groupBy("customer_id").agg(*_pooled_profile_aggregates()),
            ["customer_id"],
        ),
        corridor_priors,
        ["corridor"],
    )
    smoothed_slot_counts = F.zip_with(
        "slots",
        "slot_prior",
        lambda count, prior: F.greatest(count - 1, F.lit(0)) + prior,
    )
    top_route_count = F.col("n_busiest") - 1 + F.col("busiest_share")
    return routes.withColumns({"sum": total, "squares": sum_squares}).select(
        *profiles.columns,
        "mean",
        "variance",
        "slot_prior",
        F.array_max(smoothed_slot_counts).alias("in_best_slot"),
        F.log(top_route_count / (F.col("n_on_route") - 1 + F.col("share"))).alias(
            "route_score"
        ),
    )


def _with_log_amount_and_time_slot(transfers: DataFrame) -> DataFrame:
    """Add the time `slot` and log amount `size`. Using asinh keeps zero and negative amounts defined, as outliers."""
    is_weekend = (iso_weekday("transfer_ts") >= SATURDAY).cast("int")
    return transfers.withColumns(
        {
            "size": F.signum("send_amount_gbp") * F.asinh(F.abs("send_amount_gbp")),
            "slot": ((is_weekend * 24 + F.hour("transfer_ts")) / HOURS_PER_SLOT).cast(
                "int"
            ),
        }
    )


def _pooled_profile_aggregates() -> list[Column]:
    """Return aggregates that merge profiles, with the largest profile's transfer count as `n_busiest`."""
    return [
        *(F.sum(name).alias(name) for name in ("n", "sum", "squares")),
        F.array(*(F.sum(F.col("slots")[slot]) for slot in range(NUM_TIME_SLOTS))).alias(
            "slots"
        ),
        F.max("n").alias("n_busiest"),
    ]


def _posterior_moments(
    n: Column, total: Column, sum_squares: Column, prior_weight: int
) -> dict[str, Column]:
    """Update the prior log-amount `mean` and `variance`, weighted as `prior_weight` transfers, with `n` observations."""
    sum_squared_deviations = F.greatest(
        sum_squares - F.try_divide(total * total, n), F.lit(0.0)
    )
    return {
        "mean": (total + F.col("mean") * prior_weight) / (n + prior_weight),
        "variance": (sum_squared_deviations + F.col("variance") * prior_weight)
        / (F.greatest(n - 1, F.lit(0)) + prior_weight),
    }
