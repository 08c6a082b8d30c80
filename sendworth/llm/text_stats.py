"""Per-document word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName
from sendworth.llm.arrays import (
    find_words,
    hash_spans,
    hash_windows,
    mix64,
    parent_indices,
    segment_sums,
    iter_text_slices,
    window_starts,
)
from sendworth.llm.frames import encode_utf8

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


def word_count(text: ColumnOrName = "text") -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.arrow_udf(_count_words, "bigint")(encode_utf8(text))


def text_statistics(text: ColumnOrName = "text") -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null or empty text.

    `word_chars` counts code points inside words, and `n_symbols` counts characters in `SYMBOLS`. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line. `n_repeat_words` counts words covered by an 8-gram that occurs more
    than once, including its first occurrence.
    """
    return F.arrow_udf(
        _compute_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )(encode_utf8(text))


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for row_offset, data, bounds in iter_text_slices(texts):
        counts[row_offset : row_offset + len(bounds) - 1] = np.diff(
            find_words(data, bounds)[2]
        )
    return pa.array(counts)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    counts = np.zeros((len(STATISTICS), len(texts)), np.int64)
    for row_offset, data, bounds in iter_text_slices(texts):
        starts, stops, word_bounds = find_words(data, bounds)
        continuation_bytes = np.diff(
            np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), bounds)
        )
        slice_texts = texts.slice(row_offset, len(bounds) - 1).to_pylist()
        counts[:, row_offset : row_offset + len(slice_texts)] = [
            np.diff(word_bounds),
            segment_sums(stops - starts, word_bounds) - continuation_bytes,
            [len(text) - len(text.translate(None, SYMBOLS)) for text in slice_texts],
            [_count_duplicate_lines(text) for text in slice_texts],
            _count_repeated_words(hash_spans(data, starts, stops), word_bounds),
        ]
    return pa.StructArray.from_arrays(list(counts), STATISTICS)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(word_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    starts, window_bounds = window_starts(bounds, REPEAT_WINDOW)
    window_hashes = hash_windows(word_hashes, REPEAT_WINDOW)[starts] + mix64(
        parent_indices(window_bounds).astype(np.uint64)
    )
    order = np.argsort(window_hashes)
    duplicate_idx = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeat_starts = np.sort(
        starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    )
    covered_counts = np.minimum(
        np.diff(repeat_starts, append=len(word_hashes)), REPEAT_WINDOW
    )
    return segment_sums(covered_counts, np.searchsorted(repeat_starts, bounds))
