"""Volume concentration: the largest senders' share of total transfer volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName
from sendworth.functions.money import percent, to_pounds, rounded_percent, int_div
from sendworth.operators.distribution import (
    percent_rank,
    sum_first_n,
    value_distribution,
)

TOP_PERCENTS = (1, 5, 10)
SHARE_COLUMNS = tuple(f"top_{pct}pct_volume_share" for pct in TOP_PERCENTS)


def volume_concentration(
    customers_df: DataFrame, volume: ColumnOrName = "volume", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the volume shares of the top 1, 5 and 10 percent of customers per group. Empty input returns no rows.

    `volume` is in pennies. Cutoffs use percent rank, so tied customers are included or excluded together.
    """
    share_exprs = (
        rounded_percent(
            F.sum(F.when(percent_rank() < pct / 100, F.col("sum"))), "sum_total"
        ).alias(name)
        for pct, name in zip(TOP_PERCENTS, SHARE_COLUMNS)
    )
    total_exprs = (
        F.col("n_total").alias("n_customers"),
        to_pounds("sum_total").alias("total_volume_gbp"),
    )
    return (
        value_distribution(customers_df, volume, by=by, descending=True)
        .groupBy(*by, "n_total", "sum_total")
        .agg(*share_exprs)
        .select(*by, *total_exprs, *SHARE_COLUMNS)
    )


def top_decile_share() -> Column:
    """Aggregate a descending `value_distribution` to the percentage share of the top max(1, floor(N/10)) customers.

    This cutoff is based on customer count and can include one fewer customer than the mart's percent-rank cutoff.
    """
    top_n = F.greatest(F.lit(1), int_div("n_total", 10))
    return percent(sum_first_n(top_n), F.max("sum_total"))
