"""Vectorised helpers for flattening, tokenising and hashing a batch of texts within a task.

A batch is stored as one flat array plus an offsets array, `bounds`: text i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Process batches in slices of this size to keep temporary arrays small.
SLICE_BYTES = 2**19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their bounds. Nulls are treated as empty."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text index, bytes, bounds) slices of about `target_bytes` bytes, without splitting a text."""
    data, bounds = flatten(texts)
    for start, stop in pairwise(run_bounds(bounds[:-1] // target_bytes).tolist()):
        yield start, data[bounds[start] : bounds[stop]], bounds[
            start : stop + 1
        ] - bounds[start]


def opens_run(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[opens_run(sorted_values)]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal values."""
    return np.append(np.flatnonzero(opens_run(values)), len(values))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    totals = np.zeros(len(bounds) - 1, dtype)
    is_nonempty = np.diff(bounds) > 0
    totals[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty], dtype=dtype)
    return totals


def find_words(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word starts and stops in `data`, plus each text's bounds in those arrays."""
    is_word_byte = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, deterministic across tasks."""
    chunks = uint64_windows(data)
    sizes = stops - starts
    hashes = mix64(
        (chunks[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    chunk_idx = concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_chunks = (
        chunks[starts[span_idx] + 8 * chunk_idx]
        & _BYTE_MASKS[np.minimum(sizes[span_idx] - 8 * chunk_idx, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_chunks) + chunk_idx.astype(np.uint64) * _HASH_MULTIPLIER),
        sizes_to_bounds(tail_counts),
        np.uint64,
    )
    return hashes


def hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an array of word hashes and each text's bounds in that array."""
    starts, stops, word_bounds = find_words(data, bounds)
    return hash_spans(data, starts, stops), word_bounds


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` symbols. Symbols are bytes or 64-bit hashes."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    if symbols.dtype == np.uint8 and width >= 8:
        hashes = mix64(uint64_windows(symbols)[: len(symbols) - 7].copy())
        covered = 8
    else:
        hashes = symbols.astype(np.uint64, copy=False)
        covered = 1
    while covered < width:
        step = min(covered, width - covered)
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, covered = combined, covered + step
    return mix64(hashes)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of windows that fit within a single text, and each text's bounds in that array."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), sizes_to_bounds(counts)


def to_span_lists(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Group flat spans into one list of (start, stop) structs per segment."""
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    )


def merge_spans(span_lists: pa.ListArray, lengthen: int = 0) -> pa.ListArray:
    """Extend spans by `lengthen`, then sort and merge overlapping or adjacent ones per list. Nulls become empty."""
    # Offset spans by their list index in the high bits, so all lists can be merged independently in one pass.
    list_offsets = (
        span_lists.value_parent_indices().to_numpy()
        if len(span_lists)
        else np.empty(0, np.int64)
    ) << 32
    starts, stops = (
        endpoints.to_numpy() + list_offsets
        for endpoints in span_lists.flatten().flatten()
    )
    starts = np.sort(starts)
    stops = np.sort(stops) + lengthen
    is_new_span = np.append(True, starts[1:] > stops[:-1])[: len(starts)]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    return to_span_lists(
        starts % 2**32,
        stops % 2**32,
        np.searchsorted(starts, np.arange(len(span_lists) + 1) << 32),
    )
