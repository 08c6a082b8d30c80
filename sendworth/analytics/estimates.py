"""Approximate metrics from mergeable sketches, for when a global sort of all customers is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.analytics.segments import score_by_thresholds, rfm_measures
from sendworth.functions.money import percent, to_pounds
from sendworth.functions.times import month_start
from sendworth.models.concentration import TOP_PERCENTS
from sendworth.models.rfm import QUINTILES
from sendworth.models.staging import filter_dated_transfers
from sendworth.operators.joins import with_summary
from sendworth.sources.scratch import materialize

# A quantile sketch with accuracy A has a relative rank error of at most 1/A.
SCORE_ACCURACY = 1_000
THRESHOLD_ACCURACY = 10_000
AMOUNT_ACCURACY = 1_000
# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14

AMOUNT_QUANTILES = {"p50_gbp": 0.5, "p90_gbp": 0.9, "p99_gbp": 0.99}


def approximate_scores(activity: DataFrame) -> DataFrame:
    """Score materialized activity against approximate quintile boundaries. Equal values get equal scores."""
    quantiles = [i / QUINTILES for i in range(1, QUINTILES)]
    thresholds = activity.agg(
        *(
            F.percentile_approx(measure + 1, quantiles, SCORE_ACCURACY).alias(
                score_name
            )
            for score_name, measure in rfm_measures().items()
        )
    )
    return score_by_thresholds(activity, thresholds)


def approximate_concentration(volumes: DataFrame) -> DataFrame:
    """Estimate the top 1, 5 and 10 percent volume thresholds, with the exact volume share at or above each."""
    positive_volumes = materialize(volumes.filter(F.col("volume") > 0).select("volume"))
    quantiles = [top_pct / 100 for top_pct in TOP_PERCENTS]
    negated_thresholds = positive_volumes.agg(
        F.percentile_approx(-F.col("volume"), quantiles, THRESHOLD_ACCURACY).alias(
            "negated"
        )
    )
    tier_structs = []
    for index, top_pct in enumerate(TOP_PERCENTS):
        threshold = -F.col("negated")[index]
        top_volume = F.sum(F.when(F.col("volume") >= threshold, F.col("volume")))
        tier_structs.append(
            F.struct(
                F.lit(top_pct).cast("bigint").alias("top_pct"),
                F.count("*").alias("n_customers"),
                to_pounds(F.max(threshold)).alias("threshold_gbp"),
                percent(top_volume, F.sum("volume")).alias("volume_share_pct"),
            )
        )
    return (
        with_summary(positive_volumes, negated_thresholds)
        .agg(F.array(*tier_structs).alias("groups"))
        .select(F.inline("groups"))
        .filter(F.col("n_customers") > 0)
    )


def sender_sketches(staged: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of senders per corridor and month."""
    # Hash the ids first because the sketch ignores empty strings.
    sender_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS)
    return (
        filter_dated_transfers(staged)
        .groupBy("corridor", month_start("transfer_date").alias("month_start"))
        .agg(F.count("*").alias("n_transfers"), sender_sketch.alias("senders"))
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct senders per corridor and month, per corridor, per month and overall."""
    return sketches.cube("corridor", "month_start").agg(
        F.sum("n_transfers").alias("n_transfers"),
        F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("approx_senders"),
    )


def approximate_amount_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount per corridor. Each is an observed value."""
    quantiles = F.percentile_approx(
        "send_amount_gbp", list(AMOUNT_QUANTILES.values()), AMOUNT_ACCURACY
    )
    return staged.groupBy("corridor").agg(
        F.count("*").alias("n_transfers"),
        *(quantiles[index].alias(name) for index, name in enumerate(AMOUNT_QUANTILES)),
    )
