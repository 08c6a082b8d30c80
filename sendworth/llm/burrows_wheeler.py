"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of Multi-String BWTs with Applications" (Bioinformatics 2014). As in
Egidi and Manzini, "Lightweight BWT and LCP Merging via the Gap Algorithm" (SPIRE 2017), the pass that first separates
two adjacent suffixes gives their longest common prefix (LCP), and blocks that cannot change are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from sendworth.llm.arrays import sizes_to_bounds, opens_run

# Terminates every string; byte b is encoded as b + 1. Sentinels never match each other and sort in input order.
END_SENTINEL = 0


def transform(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT of one shard and the suffix array of its concatenated, sentinel-terminated strings."""
    sizes = [len(string) for string in strings]
    symbols = np.insert(
        np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + 1,
        sizes_to_bounds(sizes)[1:],
        END_SENTINEL,
    )
    suffix_array = _sort_suffixes(symbols)
    return symbols[suffix_array - 1], suffix_array


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs by the first `depth` symbols of their suffixes.

    Rows are indexed consecutively across the input BWTs. Returns the row indices in merged order and the LCP array:
    the length of the prefix each row shares with the previous one, capped at `depth`. Only the BWTs are read, so
    suffixes are never compared directly. Row order within each shard is preserved.
    """
    last_column = np.concatenate(bwts)
    lf_mapping = np.empty(len(last_column), np.int64)
    for offset, shard in zip(sizes_to_bounds([len(shard) for shard in bwts]), bwts):
        lf_mapping[offset + np.argsort(shard, kind="stable")] = np.arange(
            offset, offset + len(shard)
        )

    symbol_order = np.argsort(last_column, kind="stable")
    interleave = lf_mapping[symbol_order]
    first_column = last_column[symbol_order]
    is_block_start = opens_run(first_column) | (first_column == END_SENTINEL)
    lcp = np.where(is_block_start, 0, depth).astype(np.int32)
    positions = np.arange(len(last_column), dtype=np.int32)
    # A block is a group of rows that are still tied. Its ID is its start position in the interleave.
    rows = interleave.copy()
    block_ids = np.maximum.accumulate(positions * is_block_start)
    row_to_block = np.empty_like(block_ids)
    row_to_block[rows] = block_ids

    for prefix_len in range(1, depth):
        # `rows` covers the blocks split by the previous pass. Only blocks one LF step from them can split now.
        symbols = last_column[rows]
        symbol_order = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == END_SENTINEL) :
        ]
        if not len(symbol_order):
            break
        rows = lf_mapping[rows[symbol_order]]
        source_blocks = block_ids[symbol_order]
        parent_blocks = row_to_block[rows]
        indices = positions[: len(rows)]
        is_parent_start = opens_run(parent_blocks)
        parent_start = np.maximum.accumulate(indices * is_parent_start)
        targets = parent_blocks + indices - parent_start
        is_block_start = is_parent_start | opens_run(source_blocks)
        splits = np.flatnonzero(is_block_start & ~is_parent_start)
        block_ids = np.maximum.accumulate(targets * is_block_start)
        interleave[targets], row_to_block[rows], lcp[targets[splits]] = (
            rows,
            block_ids,
            prefix_len,
        )
        was_split = np.zeros(len(rows), bool)
        was_split[parent_start[splits]] = True
        changed_idx = np.flatnonzero(was_split.take(parent_start))
        rows = rows[changed_idx]
        block_ids = block_ids[changed_idx]
    return interleave, lcp


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting on progressively longer prefixes.

    Each round packs the position and as many ranks as fit into one 64-bit sort key.
    """
    is_sentinel = symbols == END_SENTINEL
    ranks = symbols.astype(np.uint64) + np.uint64(is_sentinel.sum())
    ranks[is_sentinel] = np.arange(is_sentinel.sum())
    positions = np.arange(len(symbols), dtype=np.uint64)
    position_bits = len(symbols).bit_length()
    prefix_len = 1
    while True:
        rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError("a shard holds fewer than 2**21 symbols")
        keys = np.zeros_like(ranks)
        for slot in range(ranks_per_key):
            shifted_ranks = ranks[slot * prefix_len :]
            keys <<= np.uint64(rank_bits)
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys = np.sort(keys << np.uint64(position_bits) | positions)
        suffix_array = (keys & np.uint64(2**position_bits - 1)).view(np.int64)
        is_new_rank = opens_run(keys >> np.uint64(position_bits))
        if is_new_rank.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank, dtype=np.uint64)
        prefix_len *= ranks_per_key
