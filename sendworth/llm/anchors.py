"""Find candidate regions of a corpus that may contain repeated windows of symbols, with no false negatives.

A window's anchor is its minimiser: the fixed-length substring with the smallest hash (Schleimer et al.,
"Winnowing", SIGMOD 2003). Equal windows have equal anchors, and adjacent windows usually share one. A single row
can therefore represent a run of windows, and a run with a unique anchor cannot contain a repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendworth.llm.arrays import (
    hash_windows,
    hash_words,
    opens_run,
    run_bounds,
    iter_text_slices,
)
from sendworth.llm.frames import IDENTITY_COLUMNS

_TILE = 2**15
_PLACE = np.uint64(2**24 - 1)
_RUNS = "id bigint, variant bigint, start int, windows int, lane bigint, turn int, recurs boolean"


def find_shared_runs(
    texts: DataFrame, window: int, anchor: int, by_word: bool = False
) -> DataFrame:
    """Return (id, variant, runs) for each text that may contain a repeated window.

    `texts` has the columns (id, variant, weight, text), with text as bytes. `runs` is a sorted array of
    (start, windows, anchor), one per run of windows whose anchor is repeated. Symbols are bytes, or words if
    `by_word` is set. A weight above 1 represents duplicate texts, so all of that text's anchors count as repeated.
    """
    if not 1 <= anchor <= window:
        raise ValueError(
            "an anchor has at least one symbol and is no longer than the window"
        )

    def generate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slice_runs = []
            for first_text_idx, data, bounds in iter_text_slices(batch["text"]):
                text_idx, *run_columns = compute_anchor_runs(
                    *(hash_words(data, bounds) if by_word else (data, bounds)),
                    window,
                    anchor,
                )
                slice_runs.append((text_idx + first_text_idx, *run_columns))
            text_idx, starts, window_counts, anchors, is_periodic = map(
                np.concatenate, zip(*slice_runs)
            )
            ranks, is_repeated = rank_occurrences(anchors)
            is_repeated |= is_periodic | (batch["weight"].to_numpy()[text_idx] > 1)
            run_columns = {
                "start": starts,
                "windows": window_counts,
                "lane": anchors ^ ranks,
                "turn": ranks,
                "recurs": is_repeated,
            }
            yield pa.record_batch(
                {key: batch[key].take(text_idx) for key in IDENTITY_COLUMNS}
                | run_columns
            )

    # To avoid skew, `lane` is the anchor salted with its occurrence rank in the batch (`turn`), so each key gets at
    # most one row per batch. Sorting within partitions gives a retried task the same batches, and so the same salts.
    runs_df = (
        texts.select(*IDENTITY_COLUMNS, "weight", "text")
        .sortWithinPartitions(*IDENTITY_COLUMNS)
        .mapInArrow(generate_runs, _RUNS)
    )
    shared_df = runs_df.withColumn(
        "n", F.count("*").over(Window.partitionBy("lane"))
    ).filter("recurs or n > 1")
    run_struct = F.struct(
        "start", "windows", F.col("lane").bitwiseXOR(F.col("turn")).alias("anchor")
    )
    return shared_df.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_set(run_struct)).alias("runs")
    )


def compute_anchor_runs(
    symbols: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Group each text's windows into runs and return (text index, start, window count, anchor hash, is periodic).

    In periodic text, each window has a separate occurrence of the same anchor. These windows are merged into runs
    of normal length and flagged as repeated.
    """
    change_positions, hashes = _anchor_changes(symbols, window, anchor)
    starts = np.sort(
        np.concatenate([change_positions, bounds[:-1][np.diff(bounds) >= window]])
    )
    starts = starts[opens_run(starts)]
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(symbols))[1:], bounds[text_idx + 1] - window + 1
    )
    starts, stops, text_idx = (
        values[starts < stops] for values in (starts, stops, text_idx)
    )
    hashes = hashes[np.searchsorted(change_positions, starts, "right") - 1].view(
        np.int64
    )
    relative_starts = starts - bounds[text_idx]
    group_bounds = run_bounds(
        np.cumsum(
            opens_run(hashes)
            | opens_run(text_idx)
            | opens_run(relative_starts // (window - anchor + 1))
        )
    )
    first = group_bounds[:-1]
    last = group_bounds[1:] - 1
    window_counts = stops[last] - starts[first]
    return (
        text_idx[first],
        relative_starts[first].astype(np.int32),
        window_counts.astype(np.int32),
        hashes[first],
        last > first,
    )


def _anchor_changes(
    symbols: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the anchor position changes, and the hashes of the new anchors."""
    candidates_per_window = window - anchor + 1
    tile_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for offset in range(0, len(symbols) - window + 1, _TILE):
        hashes = hash_windows(symbols[offset : offset + _TILE + window - 1], anchor)
        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        rolling_min = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < candidates_per_window:
            step = min(covered, candidates_per_window - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        change_positions = np.flatnonzero(opens_run(rolling_min))
        anchor_positions = (rolling_min[change_positions] & _PLACE).astype(np.int64)
        tile_results.append(
            (
                change_positions + offset,
                anchor_positions + offset,
                hashes[anchor_positions],
            )
        )
    change_positions, anchor_positions, hashes = map(np.concatenate, zip(*tile_results))
    is_new_anchor = opens_run(anchor_positions)
    return change_positions[is_new_anchor], hashes[is_new_anchor]


def rank_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's zero-based rank among equal keys, and whether its key occurs more than once."""
    order = np.argsort(keys)
    group_bounds = run_bounds(keys[order])
    group_sizes = np.diff(group_bounds)
    ranks = np.empty(len(order), np.int32)
    is_repeated = np.empty(len(order), bool)
    ranks[order] = np.arange(len(order)) - np.repeat(group_bounds[:-1], group_sizes)
    is_repeated[order] = np.repeat(group_sizes > 1, group_sizes)
    return ranks, is_repeated
