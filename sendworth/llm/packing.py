"""Bin-pack pieces into as few sequences as possible, and check the count against lower bounds.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. Dual-feasible functions
give a lower bound on the sequences a partition needs (Fekete and Schepers, "New Classes of Fast Lower Bounds for Bin
Packing Problems", 2001). A partition that meets its bound is optimal and final. The others are paired, exchange
pieces and are repacked.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.llm.frames import stored, unique_column_name, expand_struct
from sendworth.llm.tokens import SEQUENCE_LENGTH
from sendworth.operators.joins import lookup_join
from sendworth.sources.scratch import release

PARTITION_PIECES = 2**14
EXCHANGE_ROUNDS = 3
# Maximum number of steps in the staircase functions used for the lower bound.
STAIRCASES = 20

_PLACEMENT_SCHEMA = "serial bigint, length bigint, partition bigint, bin bigint, offset bigint, gap bigint"


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    partition_pieces: int = PARTITION_PIECES,
    rounds: int = EXCHANGE_ROUNDS,
) -> DataFrame:
    """Assign each row to a sequence. Every row must have a `length` from 1 to `capacity`.

    Adds `sequence_id`, `offset` (contiguous from 0 within the sequence) and `gap`: the number of sequences by which
    the row's partition exceeds its lower bound, 0 if proven optimal. Each round can double the size of a partition,
    but never increases the sequence count.

    Duplicate rows and rows of equal length are placed individually. Raises ValueError for a null or out-of-range
    length. Empty input gives empty output.
    """

    def pack_group(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, partition["partition"][0].as_py(), capacity)

    def repack_pair(pair: pa.Table) -> pa.Table:
        return _repack_partition_pair(pair.drop_columns(["pair"]), capacity)

    row_id_col = unique_column_name(pieces, "serial")
    placement_col = unique_column_name(pieces, "place")
    with_ids = stored(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    n_pieces, n_valid = with_ids.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    partition_id = F.pmod(
        F.xxhash64(row_id_col), F.lit(n_pieces // partition_pieces + 1)
    )
    partitioned = with_ids.select(
        row_id_col, F.col("length").cast("bigint"), partition_id
    ).toDF("serial", "length", "partition")
    packed = stored(
        partitioned.groupBy("partition").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )

    for _ in range(rounds if n_pieces >= partition_pieces else 0):
        # This global window only processes one row per partition.
        partition_index = F.row_number().over(Window.orderBy("partition")) - 1
        pairs = stored(
            packed.filter("gap > 0")
            .select("partition")
            .distinct()
            .withColumn("pair", F.floor(partition_index / 2))
        )
        if pairs.count() < 2:
            break
        previous = packed
        paired = lookup_join(packed, pairs, ["partition"])
        repacked = (
            paired.filter("pair is not null")
            .groupBy("pair")
            .applyInArrow(repack_pair, _PLACEMENT_SCHEMA)
        )
        packed = stored(previous.filter("gap = 0").unionByName(repacked))
        release(previous, pairs)

    sequence_id = (F.shiftleft("partition", 32) + F.col("bin")).alias("sequence_id")
    placements = packed.select("serial", F.struct(sequence_id, "offset", "gap")).toDF(
        row_id_col, placement_col
    )
    return expand_struct(
        lookup_join(with_ids, placements, [row_id_col]), F.col(placement_col)
    ).drop(row_id_col, placement_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with `token_ids` into one (sequence_id, token_ids, doc_ids, offsets) row per sequence."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first where they leave the least free space."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    # Bit r of `space_mask` is set while some bin has exactly r free slots.
    bins_by_space = defaultdict(list)
    space_mask = 0
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    Items that fit in one bin still fit after applying a dual-feasible function, so the sum of its values is a lower
    bound. We try the identity and each staircase function, combined with every threshold that drops small lengths and
    rounds large ones up.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    functions = [(sizes, capacity)]
    for steps in range(1, STAIRCASES + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        functions.append(
            (
                np.where(remainder == 0, sizes * steps, quotient * capacity),
                steps * capacity,
            )
        )
    best_bound = 0
    for values, scaled_capacity in functions:
        prefix_sums = np.concatenate([[0], np.cumsum(values * counts)])
        medium_sums = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound, int((n_large - (-medium_sums // scaled_capacity)).max())
        )
    return best_bound


def _pack_partition(pieces: pa.Table, partition_id: int, capacity: int) -> pa.Table:
    pieces = pieces.sort_by("serial")
    return _build_placement_table(
        pieces,
        partition_id,
        *best_fit_decreasing(pieces["length"].to_numpy(), capacity),
        capacity,
    )


def _build_placement_table(
    pieces: pa.Table,
    partition_id: int,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> pa.Table:
    """Build one partition's placement table, with bins renumbered from 0 and the gap to the lower bound."""
    used_bins, bin_ids = np.unique(bins, return_inverse=True)
    gap = len(used_bins) - bin_count_lower_bound(pieces["length"].to_numpy(), capacity)
    placement = {
        "partition": np.full(len(bins), partition_id),
        "bin": bin_ids,
        "offset": offsets,
    }
    return pa.table(
        {"serial": pieces["serial"], "length": pieces["length"]}
        | placement
        | {"gap": np.full(len(bins), gap)}
    )


def _repack_partition_pair(pair: pa.Table, capacity: int) -> pa.Table:
    """Move all full sequences to the first partition, making it optimal, and repack the rest in the second."""
    partition_ids, lengths, offsets = (
        pair[name].to_numpy() for name in ("partition", "length", "offset")
    )
    first_id = partition_ids.min()
    second_id = partition_ids.max()
    if first_id == second_id:
        return pair
    bins = 2 * pair["bin"].to_numpy() + (partition_ids == second_id)
    is_full = np.bincount(bins, lengths)[bins] == capacity
    remaining = pair.filter(~is_full)
    candidates = _pack_partition(
        remaining, second_id, capacity
    ), _build_placement_table(
        remaining, second_id, bins[~is_full], offsets[~is_full], capacity
    )
    best = min(candidates, key=lambda placement: placement["gap"][0].as_py())
    return pa.concat_tables(
        [
            _build_placement_table(
                pair.filter(is_full),
                first_id,
                bins[is_full],
                offsets[is_full],
                capacity,
            ),
            best,
        ]
    )
