"""Customer value distribution: volume ranking and the Lorenz curve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import (
    ceil_div,
    percent,
    to_pounds,
    int_div,
    to_wide_decimal,
)
from sendworth.models.rfm import DECILES
from sendworth.operators.distribution import percent_rank, value_distribution
from sendworth.operators.joins import lookup_join, with_summary
from sendworth.operators.ranking import ntile_at_position, with_position
from sendworth.sources.scratch import materialize

CURVE_STEPS = 100


def volume_ranking(volumes: DataFrame) -> DataFrame:
    """Rank all customers by volume, with decile, percent rank and cumulative share of total volume.

    `volume_rank` breaks ties by customer ID; tied customers share the same `pct_rank`.
    """
    volumes = materialize(volumes.withColumnRenamed("volume", "value"))
    ranked = with_position(volumes, [F.desc("value"), F.asc("customer_id")])
    distribution = value_distribution(volumes, "value", descending=True).drop(
        "n", "sum"
    )
    cumulative_volume = F.col("sum_before") + (
        F.col("position") - F.col("n_before")
    ) * F.col("value")
    return lookup_join(ranked, distribution, ["value"]).select(
        "customer_id",
        to_pounds("value").alias("monetary_gbp"),
        F.col("position").alias("volume_rank"),
        ntile_at_position("position", "group_size", DECILES).alias("vol_decile"),
        percent_rank().alias("pct_rank"),
        percent(cumulative_volume, "sum_total").alias("cumulative_share_pct"),
    )


def lorenz_curve(volumes: DataFrame) -> DataFrame:
    """Compute the Lorenz curve at percentiles 1 to 100 and the Gini coefficient for customers with positive volume."""
    distribution = materialize(
        value_distribution(volumes.filter(F.col("volume") > 0), "volume")
    )
    n_before = F.col("n_before")
    n_tied = F.col("n")
    n_total = F.col("n_total")
    # Each tie group emits the percentiles whose last customer it contains; the lowest also emits the empty ones.
    first_step = F.when(n_before == 0, 1).otherwise(
        ceil_div((n_before + 1) * CURVE_STEPS, n_total)
    )
    last_step = F.least(
        ceil_div((n_before + n_tied + 1) * CURVE_STEPS, n_total) - 1, F.lit(CURVE_STEPS)
    )
    n_customers = int_div(F.col("customer_pct") * n_total, CURVE_STEPS)
    cumulative_volume = F.col("sum_before") + (n_customers - n_before) * F.col("value")
    curve = (
        distribution.filter(first_step <= last_step)
        .withColumn("customer_pct", F.explode(F.sequence(first_step, last_step)))
        .select(
            "customer_pct",
            n_customers.alias("n_customers"),
            to_pounds(cumulative_volume).alias("cumulative_volume_gbp"),
            percent(cumulative_volume, "sum_total").alias("cumulative_share_pct"),
        )
    )
    gini_numerator = F.sum(
        to_wide_decimal("sum") * (n_before * 2 + n_tied - n_total)
    ).cast("double")
    return with_summary(
        curve,
        distribution.agg(
            (gini_numerator / F.max(n_total) / F.max("sum_total")).alias("gini")
        ),
    )
