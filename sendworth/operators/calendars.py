"""Fill date gaps in daily aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.operators.joins import with_summary


def fill_missing_days(
    daily: DataFrame, date_col: str, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and day over the global date range, filling missing measures with 0.

    `daily` has one row per group and day. It is read more than once and should be materialized.
    """
    date_range = daily.agg(
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
    )
    group_ranges = (
        with_summary(daily.select(*by).distinct(), date_range) if by else date_range
    )
    date_spine = group_ranges.select(
        *by, F.explode(F.sequence("_first", "_last")).alias(date_col)
    )
    return (
        daily.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(*by, date_col)
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
    )
