"""Exact quantiles for groups of any size, computed in two scans without a full sort or shuffle of the input."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column
from sendworth.operators.bands import magnitude_band
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import materialize

BANDS_PER_E_FOLD = 64
SORTED_PER_TASK = 100_000
FINER_BANDS = 1024


def exact_quantiles(
    rows: DataFrame,
    value: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the non-null count `n` and each named quantile per group, using linear interpolation.

    `weight` is an optional frequency weight column. The first scan counts values per band to locate the bands that
    contain a quantile, and the second reads the distinct values of only those bands. Bands are subdivided
    repeatedly until each is small enough to sort in one task.
    """
    positions = {
        name: (F.col("_total") - 1) * probability
        for name, probability in probabilities.items()
    }
    values = rows.select(
        *by,
        column(value).alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_n"),
    )
    banded = values.dropna(subset="_value").withColumns(
        {
            "_earlier": F.lit(0),
            "_total": F.lit(None).cast("long"),
            "_band": magnitude_band("_value", BANDS_PER_E_FOLD),
        }
    )
    candidates, max_band_rows = _near_places(banded, positions.values(), by)
    while max_band_rows > SORTED_PER_TASK:
        candidates, max_band_rows = _near_places(
            _refine_bands(materialize(candidates), by), positions.values(), by
        )
    preceding_count = (
        F.col("_earlier")
        + F.sum("_n").over(Window.partitionBy(*by, "_earlier").orderBy("_value"))
        - F.col("_n")
    )
    return (
        candidates.withColumn("_before", preceding_count)
        .groupBy(*by)
        .agg(
            F.coalesce(F.max("_total"), F.lit(0)).alias("n"),
            *(
                _interpolate_at_position(position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def _near_places(
    banded: DataFrame, places: Iterable[Column], by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the distinct values of bands containing a position in `places`, and the largest such band's row count.

    `_earlier` is the number of values in the group that precede a range, so it also identifies that range.
    """
    band_keys = [*by, "_earlier", "_band"]
    range_window = Window.partitionBy(*by, "_earlier")
    start, size = F.col("_start"), F.col("_size")
    target_bands = materialize(
        banded.groupBy(*band_keys, "_total")
        .agg(F.sum("_n").alias("_size"), F.count("*").alias("_rows"))
        .withColumn(
            "_start",
            F.col("_earlier") + F.sum(size).over(range_window.orderBy("_band")) - size,
        )
        .withColumn("_total", F.coalesce("_total", F.sum(size).over(range_window)))
        .filter(
            F.greatest(
                F.lit(False),
                *(
                    (F.ceil(pos) >= start) & (F.floor(pos) < start + size)
                    for pos in places
                ),
            )
        )
    )
    matched_df = lookup_join(
        banded.drop("_total"), target_bands, band_keys, "inner", null_safe=True
    )
    candidates = matched_df.groupBy(
        *by, start.alias("_earlier"), "_total", "_value"
    ).agg(F.sum("_n").alias("_n"))
    return candidates, target_bands.agg(F.max("_rows")).first()[0] or 0


def _refine_bands(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split each range into equal-width bands between its minimum and maximum value."""
    range_keys = [*by, "_earlier"]
    bounds = candidates.groupBy(*range_keys).agg(
        F.min("_value").alias("_least"), F.max("_value").alias("_greatest")
    )
    scaled_value = F.try_divide(
        F.col("_value") - F.col("_least"), F.col("_greatest") - F.col("_least")
    )
    band = F.coalesce(F.floor(scaled_value * FINER_BANDS), F.lit(0))
    return lookup_join(candidates, bounds, range_keys, null_safe=True).select(
        *candidates.columns, band.alias("_band")
    )


def _interpolate_at_position(position: Column) -> Column:
    lower, upper = (
        F.max(F.when(F.col("_before") <= round_func(position), F.col("_value"))).cast(
            "double"
        )
        for round_func in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
