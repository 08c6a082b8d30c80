"""Exact row numbers and NTILE buckets for data too large to sort in a single task.

Rows are range-partitioned and sorted, and each row's position is offset by the sizes of the preceding partitions.
The sort key ends in a unique column, so partitions stay balanced even when most rows tie on the other columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column
from sendworth.functions.money import int_div
from sendworth.operators.bands import count_bands, magnitude_band
from sendworth.operators.joins import is_broadcastable, lookup_join, with_summary
from sendworth.sources.scratch import materialize

BANDS_PER_LOG_UNIT = 1024
# Skew is worst at small counts, such as a single transfer. Each value below this threshold gets its own bands.
SMALL_VALUE = 64

_NULLS_LAST_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class NtileSpec:
    """An NTILE of `buckets` equal buckets ordered by an integer `measure`. Nulls sort last in either direction.

    Two flags enable optimizations. `few_values` marks a low-cardinality measure, such as a date or a count.
    With `first_only`, all buckets after the first are numbered 2.
    """

    measure: ColumnOrName
    buckets: int
    descending: bool = False
    few_values: bool = False
    first_only: bool = False

    @property
    def last_bucket(self) -> int:
        """The highest bucket number that can be assigned."""
        return 2 if self.first_only else self.buckets

    def sort_value(self) -> Column:
        """Return a non-null numeric key that gives the requested order when sorted ascending."""
        value = column(self.measure).cast("bigint")
        return F.coalesce(
            -value if self.descending else value, F.lit(_NULLS_LAST_SENTINEL)
        )

    def band(self, sort_value: Column, tiebreak_col: str) -> list[Column]:
        """Return a fine-grained, order-preserving band key. `_lead` splits skewed values by tiebreaker prefix."""
        band_id = (
            sort_value
            if self.few_values
            else magnitude_band(sort_value, BANDS_PER_LOG_UNIT)
        )
        prefix = F.when(
            F.abs(sort_value) < SMALL_VALUE, F.substring(tiebreak_col, 1, 2)
        )
        return [band_id.alias("_band"), F.coalesce(prefix, F.lit("")).alias("_lead")]


def with_position(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based `position` within its `by` group, sorted by `order_by`, and the `group_size`.

    `order_by` must be unique within a group. `df` is scanned twice, once to sample the range boundaries.
    """
    sort_cols = [*map(F.col, by), *order_by]
    # Range boundaries are sampled, so materialize to ensure sizes and positions use the same partitioning.
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = sorted_df.groupBy(*by, "_range").agg(
        F.count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    # These windows process one row per range partition, regardless of partition size.
    group_window = Window.partitionBy(*by)
    offsets = sizes.select(
        *by,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    return lookup_join(sorted_df, offsets, [*by, "_range"], null_safe=True).select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "group_size",
    )


def ntile_at_position(
    position: ColumnOrName, group_size: ColumnOrName, buckets: Column | int
) -> Column:
    """Return the NTILE bucket for a position. Bucket sizes differ by at most one, with larger buckets first."""
    n_before = column(position) - 1
    size = column(group_size)
    base_size = int_div(size, buckets)
    n_large = size % buckets
    index_if_large = int_div(n_before, base_size + 1)
    index_if_small = int_div(n_before - n_large, F.greatest(base_size, F.lit(1)))
    return (
        F.when(index_if_large < n_large, index_if_large).otherwise(index_if_small) + 1
    )


def with_ntiles(
    df: DataFrame,
    specs: Mapping[str, NtileSpec],
    tiebreak_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add one NTILE column per spec within each `by` group, breaking ties on the unique `tiebreak_col` as a string.

    Buckets are assigned by comparing each row with a few boundary keys, which avoids a full sort of `df`.
    It is scanned several times and should be materialized.
    """
    sort_values = [
        spec.sort_value().alias(f"_value_{n}") for n, spec in enumerate(specs.values())
    ]
    keyed_df = df.select(
        "*", F.col(tiebreak_col).cast("string").alias("_tie_break"), *sort_values
    )
    boundary_key = F.struct("_value", "_tie_break")
    arrays = [
        F.sort_array(F.collect_list(F.when(F.col("_tiling") == n, boundary_key)))
        for n in range(len(specs))
    ]
    boundaries = (
        _find_bucket_boundaries(keyed_df, list(specs.values()), by)
        .groupBy(*by)
        .agg(
            *(
                keys[col].alias(f"{col}s_{n}")
                for n, keys in enumerate(arrays)
                for col in ("_value", "_tie_break")
            )
        )
    )
    bucket_cols = (
        _assign_bucket(n, spec).alias(name)
        for n, (name, spec) in enumerate(specs.items())
    )
    return with_summary(keyed_df, boundaries, by).select(*df.columns, *bucket_cols)


def _find_bucket_boundaries(
    keyed_df: DataFrame, specs: Sequence[NtileSpec], by: Sequence[str]
) -> DataFrame:
    """Return the starting key of every bucket except the first, per group and `_tiling`.

    Per-band key counts identify the bands that contain a boundary. Only the keys in those bands are sorted,
    in a single sort shared by all specs.
    """
    values = [F.col(f"_value_{n}") for n in range(len(specs))]
    key_structs = (
        F.struct(
            F.lit(n).alias("_tiling"),
            values[n].alias("_value"),
            *spec.band(values[n], "_tie_break"),
        )
        for n, spec in enumerate(specs)
    )
    keys = keyed_df.select(*by, "_tie_break", F.inline(F.array(*key_structs)))
    buckets = F.get(F.lit([spec.buckets for spec in specs]), "_tiling")
    last_bucket = F.get(F.lit([spec.last_bucket for spec in specs]), "_tiling")

    def has_boundary(start: Column, end: Column) -> Column:
        """Return whether a new bucket begins at a position in the interval (`start`, `end`]."""
        start_bucket = ntile_at_position(F.greatest(start, F.lit(1)), "_total", buckets)
        return start_bucket < F.least(
            ntile_at_position(end, "_total", buckets), last_bucket
        )

    band_cols = ["_band", "_lead"]
    group_cols = ["_tiling", *by]
    offset = F.col("_earlier")
    boundary_bands = count_bands(keys, band_cols, group_cols).filter(
        has_boundary(offset, offset + F.col("_size"))
    )
    candidates = lookup_join(
        keys,
        boundary_bands.drop("_size"),
        [*band_cols, *group_cols],
        "inner",
        null_safe=bool(by),
    )
    if not is_broadcastable(keyed_df):
        # The sort reads its input twice, so materialize to avoid another scan of all keys.
        candidates = materialize(candidates)
    position = offset + F.col("position")
    ranked = with_position(
        candidates, [F.col("_value"), F.col("_tie_break")], [*band_cols, *group_cols]
    )
    return ranked.filter(has_boundary(position - 1, position))


def _assign_bucket(n: int, spec: NtileSpec) -> Column:
    """Return the row's bucket for the n-th spec: one plus the number of boundaries at or below its key.

    The value and tiebreaker are compared separately, which is several times faster than a struct comparison.
    """
    comparisons = (
        f"""if(_value_{n} > get(_values_{n}, {i})
            or (_value_{n} = get(_values_{n}, {i}) and _tie_break >= get(_tie_breaks_{n}, {i})), 1L, 0L)"""
        for i in range(spec.last_bucket - 1)
    )
    return F.expr(" + ".join(["1L", *comparisons]))
