from __future__ import annotations

from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sendworth.llm import anchors
from sendworth.llm.arrays import find_words, flatten, hash_spans, merge_spans
from tests.llm.brute_force import windows
from tests.llm.corpus import split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\xa0\x00", max_size=30), max_size=6)
)
def test_tokenizes_and_hashes_words_consistently(texts):
    data, bounds = flatten(pa.array(["skipped", *texts], pa.string())[1:])
    starts, stops, word_bounds = find_words(data, bounds)
    words = [data[start:stop].tobytes().decode() for start, stop in zip(starts, stops)]
    assert [words[low:high] for low, high in zip(word_bounds, word_bounds[1:])] == [
        split_words(text) for text in texts
    ]
    hashes = hash_spans(data, starts, stops).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_merges_spans_within_each_list():
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    span_lists = pa.array(
        [[(0, 1)], [(7, 8), (0, 5), (1, 2), (9, 10)], None, [], [(3, 4)]], spans_type
    )
    assert merge_spans(span_lists[1:], lengthen=1) == pa.array(
        [[(0, 6), (7, 11)], [], [], [(3, 5)]], spans_type
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=60), max_size=5),
    st.integers(1, 14),
    st.integers(0, 9),
    st.integers(1, 70),
)
def test_anchor_runs_cover_all_windows_and_flag_duplicates(
    texts, anchor_width, extra_width, tile_size
):
    with patch.object(anchors, "_TILE", tile_size):
        runs = anchors.compute_anchor_runs(
            *flatten(pa.array(texts, pa.string())),
            anchor_width + extra_width,
            anchor_width,
        )
    all_windows = [windows(text, anchor_width + extra_width) for text in texts]
    positions = []
    occurrences_by_window = defaultdict(list)
    key_counts = Counter(runs[3].tolist())
    for text_index, start, count, key, is_periodic in zip(
        *map(np.ndarray.tolist, runs)
    ):
        for offset in range(start, start + count):
            positions.append((text_index, offset))
            occurrences_by_window[all_windows[text_index][offset]].append(
                (key, is_periodic or key_counts[key] > 1)
            )
    assert positions == [
        (text_index, offset)
        for text_index, text_windows in enumerate(all_windows)
        for offset in range(len(text_windows))
    ]
    assert all(
        set(occurrences) == {(occurrences[0][0], True)}
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    )
