"""Decompose daily transfer counts into month, weekday and day-of-month effects.

A day's expected count is the product of one factor per effect. Spark aggregates the transfers to daily counts,
only a few hundred rows per year, which are fitted on the driver by iterative proportional fitting. This is
equivalent to a Poisson regression on the three effects.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions.times import day_of_month, iso_weekday, month_start
from sendworth.models.staging import filter_dated_transfers
from sendworth.operators.joins import lookup_join
from sendworth.sources.tables import create_local_dataframe

EFFECTS: dict[str, Callable[[str], Column]] = {
    "month": lambda date_col: (F.year(date_col) * 100 + F.month(date_col)).cast(
        "bigint"
    ),
    "weekday": iso_weekday,
    "day_of_month": day_of_month,
}
RECURRING_EFFECTS = ("weekday", "day_of_month")
FACTORS_SCHEMA = "effect string, effect_level bigint, n_transfers bigint, factor double"

TOLERANCE = 1e-12
MAX_ITERATIONS = 50_000
# Data too sparse to identify the factors converges slowly. The job fails if it also misses this looser tolerance.
SPARSE_TOLERANCE = 1e-3


def zero_filled_daily_counts(staged: DataFrame) -> DataFrame:
    """Return the transfer count `n` per `day`, zero-filling missing days in months that have any transfers."""
    daily = filter_dated_transfers(staged).groupBy("transfer_date").count()
    days_of_month = F.sequence(
        month_start("transfer_date"), F.last_day("transfer_date")
    )
    count_or_zero = F.when(
        F.col("day") == F.col("transfer_date"), F.col("count")
    ).otherwise(0)
    return (
        daily.withColumn("day", F.explode(days_of_month))
        .groupBy("day")
        .agg(F.sum(count_or_zero).alias("n"))
    )


def fit_factors(daily: DataFrame) -> DataFrame:
    """Fit seasonal factors to (day, n) rows so that fitted and observed totals match at every level of every effect.

    Weekday and day-of-month factors are each normalized to a mean of 1, so a month's factor is its baseline
    daily transfer count.
    """
    days = daily.select(
        "day",
        "n",
        *(get_level("day").alias(effect) for effect, get_level in EFFECTS.items()),
    ).toArrow()
    days = days.sort_by("day")
    rows = []
    if days.num_rows:
        encoded = {
            effect: np.unique(days[effect].to_numpy(), return_inverse=True)
            for effect in EFFECTS
        }
        level_indices = {effect: inverse for effect, (_, inverse) in encoded.items()}
        marginals = {
            effect: np.bincount(level_indices[effect], days["n"].to_numpy())
            for effect in EFFECTS
        }
        factors = _iterative_proportional_fit(level_indices, marginals)
        for effect, (levels, _) in encoded.items():
            fitted = zip(levels, marginals[effect], factors[effect])
            rows += [
                (effect, int(level), int(total), float(factor))
                for level, total, factor in fitted
            ]
    return create_local_dataframe(daily.sparkSession, rows, FACTORS_SCHEMA)


def with_seasonal_factor(df: DataFrame, date_col: str, factors: DataFrame) -> DataFrame:
    """Add `shape`, the product of the weekday and day-of-month factors, where 1 means no seasonal effect."""
    result = df.withColumn("shape", F.lit(1.0))
    for effect in RECURRING_EFFECTS:
        effect_factors = factors.filter(F.col("effect") == effect).select(
            "effect_level", "factor"
        )
        result = (
            lookup_join(
                result.withColumn("effect_level", EFFECTS[effect](date_col)),
                effect_factors,
                ["effect_level"],
            )
            .withColumn("shape", F.col("shape") * F.coalesce("factor", F.lit(1.0)))
            .drop("effect_level", "factor")
        )
    return result


def _iterative_proportional_fit(
    level_indices: dict[str, np.ndarray], marginals: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    factors = {effect: (total > 0).astype(float) for effect, total in marginals.items()}
    for _ in range(MAX_ITERATIONS):
        max_change = 0.0
        for effect, total in marginals.items():
            fitted = np.prod(
                [factors[other][level_indices[other]] for other in factors], axis=0
            )
            ratio = np.divide(
                total,
                np.bincount(level_indices[effect], fitted),
                out=np.ones(len(total)),
                where=total > 0,
            )
            factors[effect] *= ratio
            max_change = max(max_change, np.abs(ratio - 1).max())
        for effect in RECURRING_EFFECTS:
            mean = factors[effect].mean()
            factors[effect] /= mean
            factors["month"] *= mean
        if max_change < TOLERANCE:
            return factors
    fitted = np.prod(
        [factors[effect][level_indices[effect]] for effect in factors], axis=0
    )
    for effect, total in marginals.items():
        if not np.allclose(
            np.bincount(level_indices[effect], fitted), total, rtol=SPARSE_TOLERANCE
        ):
            raise ArithmeticError(
                f"after {MAX_ITERATIONS} sweeps the factors still miss the counts per {effect}"
            )
    return factors
