"""Partition rows into shards of near-equal byte size using sampled splitters and only built-in Spark functions.

Each row gets a sort key built from hashes of its group, its id and its input position, in that order. Keys are sampled
in proportion to their byte size, and the sample quantiles split the key space into ranges much smaller than a shard.
Oversized ranges are resampled and split again. Consecutive whole ranges are then assigned to shards by exact size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column
from sendworth.llm.frames import stored, unique_column_name, encode_utf8

RECORD_OVERHEAD = 8
TOLERANCE = 0.02
MAX_RANGE_BYTES = 2**30
SAMPLES_PER_RANGE = 16

_ID_BITS, _PLACE_BITS = 18, 10
# Number of low key bits ignored in each pass: split only between groups first, then between ids, then anywhere.
_RESOLUTIONS = (_ID_BITS + _PLACE_BITS, _ID_BITS + _PLACE_BITS, _PLACE_BITS, 0)


def record_size(text: ColumnOrName = "text") -> Column:
    """Return the size in bytes of a text in a shard: its UTF-8 encoding plus a length field."""
    return F.length(encode_utf8(text)).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: ColumnOrName | None = None,
    group: ColumnOrName = "text",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add zero-based `shard` and `slot` columns. Slots are contiguous per shard. `size` defaults to `record_size`.

    Each shard is within one range of the mean shard size: `tolerance` times that size, or one row if that is larger.
    Rows with the same `group` get adjacent slots, and share a shard unless their total size exceeds the range limit.

    Null texts form one group, and a null size counts as 1. Large rows are never split, so small inputs may leave some
    shards empty. Duplicate rows get distinct slots. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there is at least one shard")
    key_col, weight_col, range_col = (
        unique_column_name(df, base_name) for base_name in ("key", "weight", "range")
    )
    sort_key = (
        F.shiftleft(
            F.shiftrightunsigned(F.xxhash64(group), _ID_BITS + _PLACE_BITS + 2),
            _ID_BITS + _PLACE_BITS,
        )
        + F.shiftleft(F.pmod(F.xxhash64("doc_id"), F.lit(2**_ID_BITS)), _PLACE_BITS)
        + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(2**_PLACE_BITS))
    )
    row_size = F.greatest(
        (record_size() if size is None else column(size)).cast("bigint"), F.lit(1)
    )
    keyed_df = stored(df.withColumns({key_col: sort_key, weight_col: row_size}))
    splitters, ranges = _compute_ranges(
        keyed_df.select(key_col, weight_col).toDF("key", "bytes"), num_shards, tolerance
    )
    shard_ids, first_slots = _assign_ranges_to_shards(
        ranges, len(splitters) + 1, num_shards
    )

    row_offset = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, "doc_id"))
        - 1
    )
    shard = F.get(constant_array(shard_ids, "int"), range_col)
    slot = F.get(constant_array(first_slots), range_col) + row_offset
    ranged_df = keyed_df.withColumn(
        range_col, find_range_index(F.col(key_col), splitters)
    )
    return ranged_df.withColumns({"shard": shard, "slot": slot}).drop(
        key_col, weight_col, range_col
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order returns the rows in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def constant_array(values: Sequence, element_type: str = "bigint") -> Column:
    """Build an array of numbers or comma-free strings that is a single literal in the query plan at any length."""
    return (
        F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    ).cast(f"array<{element_type}>")


def find_range_index(
    key: Column, splitters: Sequence, element_type: str = "bigint"
) -> Column:
    """Count the splitters less than or equal to `key` using binary search. `splitters` must be sorted ascending."""
    splitter_array = constant_array(splitters, element_type)
    steps = constant_array(
        [2**power for power in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _compute_ranges(
    keys_df: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[int], list[Row]]:
    """Return the splitters and the statistics of the ranges between them.

    There are about three ranges per `max_bytes`, with a fixed number of samples each. The data collected to the driver
    is therefore bounded by the number of shards, or by one range per third of a gigabyte.
    """
    splitters: list[int] = []
    ranges = _collect_range_stats(keys_df, splitters)
    max_bytes = min(
        sum(row.bytes for row in ranges) / num_shards * tolerance, MAX_RANGE_BYTES
    )
    for shift in _RESOLUTIONS:
        oversized_ranges = [
            row.range
            for row in ranges
            if row.bytes > max_bytes and row.low >> shift < row.high >> shift
        ]
        if oversized_ranges:
            oversized_df = keys_df.filter(
                find_range_index(F.col("key"), splitters).isin(oversized_ranges)
            )
            splitters = sorted(
                {
                    *splitters,
                    *_sample_splitters(
                        oversized_df, shift, max_bytes / 3, seed=len(splitters)
                    ),
                }
            )
            ranges = _collect_range_stats(keys_df, splitters)
    return splitters, ranges


def _collect_range_stats(keys_df: DataFrame, splitters: list[int]) -> list[Row]:
    aggregations = {
        "bytes": F.sum("bytes"),
        "rows": F.count("*"),
        "low": F.min("key"),
        "high": F.max("key"),
    }
    grouped = keys_df.groupBy(find_range_index(F.col("key"), splitters).alias("range"))
    return sorted(
        grouped.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        ).collect()
    )


def _sample_splitters(
    keys_df: DataFrame, shift: int, target_bytes: float, seed: int
) -> list[int]:
    """Pick splitters about `target_bytes` apart from a size-weighted sample. Keys over that size get their own range."""
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    cells_df = keys_df.groupBy(F.shiftright("key", shift).alias("cell")).agg(
        F.sum("bytes").alias("bytes")
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("cell", F.lit(seed)), 11) / 2**53
    splitters, range_bytes = [], 0.0
    for cell, cell_bytes in sorted(
        cells_df.filter(uniform_hash * bytes_per_sample < F.col("bytes")).collect()
    ):
        estimated_bytes = max(cell_bytes, bytes_per_sample)
        if range_bytes + estimated_bytes > target_bytes:
            splitters.append(cell << shift)
            range_bytes = 0.0
        range_bytes += estimated_bytes
        if estimated_bytes > target_bytes:
            splitters.append(cell + 1 << shift)
            range_bytes = 0.0
    return splitters


def _assign_ranges_to_shards(
    ranges: list[Row], num_ranges: int, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard, chosen by the position of its middle byte, and the slot of its first row."""
    total_bytes = sum(row.bytes for row in ranges)
    byte_offset = 0
    row_counts = Counter()
    shard_ids = [0] * num_ranges
    first_slots = [0] * num_ranges
    for row in ranges:
        shard = (2 * byte_offset + row.bytes) * num_shards // (2 * total_bytes)
        shard_ids[row.range], first_slots[row.range] = shard, row_counts[shard]
        row_counts[shard] += row.rows
        byte_offset += row.bytes
    return shard_ids, first_slots
