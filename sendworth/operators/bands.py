"""Range-partition a sort order into bands: contiguous ranges that can be processed in parallel.

An unpartitioned or heavily skewed window sends all or most rows to a single task. Given a band number that is
non-decreasing in the sort order, the work splits into one window per band plus a small window over the band
totals. A row's band depends only on that row, so band assignment is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column

BANDS_PER_LOG_UNIT = 128


def magnitude_band(
    value: ColumnOrName, bands_per_log_unit: int = BANDS_PER_LOG_UNIT
) -> Column:
    """Return the log-scale band number of `value`. Equal values share a band.

    No scan of the data is needed. By default a band is under one percent wide, which bounds the number of distinct
    integers in it, and the full 64-bit range spans about 13,000 bands.
    """
    value = column(value).cast("double")
    return (
        F.signum(value) * F.floor(F.log1p(F.abs(value) * 1024) * bands_per_log_unit)
    ).cast("bigint")


def count_bands(df: DataFrame, band: Sequence[str], by: Sequence[str]) -> DataFrame:
    """For each group and band, count rows in the band (`_size`), prior bands (`_earlier`) and the group (`_total`)."""
    group_window = Window.partitionBy(*by)
    size = F.col("_size")
    return (
        df.groupBy(*band, *by)
        .agg(F.count("*").alias("_size"))
        .withColumns(
            {
                "_earlier": F.sum(size).over(group_window.orderBy(*band)) - size,
                "_total": F.sum(size).over(group_window),
            }
        )
    )


def with_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    *,
    order: Column,
    band: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """For each measure, add `<measure>_before`, its sum over the group's preceding rows, and `<measure>_total`.

    `order` must be unique within a group, and `band` must be non-decreasing in `order`.
    """
    # A struct key makes the join null-safe on the group columns, and the window reuses the join's shuffle.
    banded = df.withColumn("_band", F.struct(band.alias("_number"), *by))
    group_window = Window.partitionBy(*(f"_band.{name}" for name in by))
    offset_window = group_window.orderBy("_band._number")
    band_offsets = (
        banded.groupBy("_band")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_band",
            *(
                (F.sum(name).over(offset_window) - F.col(name)).alias(f"_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy("_band")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return banded.join(band_offsets, "_band").select(
        *df.columns,
        *(
            (F.col(f"_{name}") + F.sum(name).over(running_window) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in measures
        ),
        *(f"{name}_total" for name in measures),
    )
