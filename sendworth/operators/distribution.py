"""Tie-aware ranks and top-N shares without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column
from sendworth.operators.bands import magnitude_band, with_running_totals


def value_distribution(
    df: DataFrame,
    value: ColumnOrName,
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Return a cumulative frequency table with one row per group and distinct non-null `value`.

    `n` counts the rows with the value (or sums their `weight`) and `sum` is n times the value. Each has a
    `_before` column, summed over strictly preceding values, and a `_total` column. Equal values are aggregated
    before any shuffle, so a tie of any size collapses to one row.
    """
    counts = (
        df.filter(column(value).isNotNull())
        .groupBy(*by, column(value).alias("value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
        .withColumn("sum", F.col("value") * F.col("n"))
    )
    sort_key = -F.col("value") if descending else F.col("value")
    return with_running_totals(
        counts, ["n", "sum"], order=sort_key, band=magnitude_band(sort_key), by=by
    )


def percent_rank() -> Column:
    """Return SQL's PERCENT_RANK over a `value_distribution`. Ties share a rank, and a single-row group gets 0."""
    return F.coalesce(F.try_divide("n_before", F.col("n_total") - 1), F.lit(0.0))


def sum_first_n(n: Column) -> Column:
    """Return an aggregate that sums the first `n` source rows of a `value_distribution`, splitting ties at the cutoff."""
    included_count = F.greatest(F.lit(0), F.least(F.col("n"), n - F.col("n_before")))
    return F.sum(included_count * F.col("value"))
