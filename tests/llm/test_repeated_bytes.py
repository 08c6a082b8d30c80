from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sendworth.llm import burrows_wheeler, repeated_bytes
from sendworth.llm.frames import stored
from sendworth.llm.repeated_bytes import remove_repeated_bytes, find_repeated_starts
from tests.helpers import sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_colliding_columns,
)

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), max_size=20).map(bytes),
    min_size=1,
    max_size=5,
)


def check(docs_df, texts, min_bytes: int, **options) -> list:
    result = remove_repeated_bytes(docs_df, min_bytes, **options).collect()
    expected = brute_force.remove_repeated_byte_spans(
        [text for _, text in texts], min_bytes
    )
    actual = [(row.doc_id, row.text, row.kept_bytes, len(row.spans)) for row in result]
    assert sorted_rows(actual) == sorted_rows(
        [(*row, *expected_fields) for row, expected_fields in zip(texts, expected)]
    )
    return result


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_merged_shards_match_bwt_of_all_strings(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (string[offset:], n, offset)
        for n, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )
    transforms = [burrows_wheeler.transform(shard)[0] for shard in shards]
    interleave, lcp = burrows_wheeler.merge(transforms, depth=25)
    merged = np.concatenate(transforms)[interleave].tolist()
    assert merged == [
        strings[n][offset - 1] + 1 if offset else 0 for _, n, offset in suffixes
    ]
    assert lcp[1:].tolist() == [
        len(commonprefix([previous[0], current[0]]))
        for previous, current in zip(suffixes, suffixes[1:])
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(STRINGS, st.integers(1, 6), st.randoms())
def test_repeated_starts_respect_weights(passages, width, rng):
    weights = [rng.choice([1, 1, 2]) for _ in passages]
    occurrences = [
        (n, *item)
        for n, text in enumerate(passages)
        for item in enumerate(brute_force.windows(text, width))
    ]
    window_counts = Counter(
        window for n, _, window in occurrences for _ in range(weights[n])
    )
    actual = [
        (n, offset)
        for n, start, stop in zip(*find_repeated_starts(passages, weights, width))
        for offset in range(start, stop)
    ]
    assert sorted(actual) == [
        (n, offset) for n, offset, window in occurrences if window_counts[window] > 1
    ]


def test_edge_case_rows_match_reference(spark):
    assert_extra_columns_preserved(
        check(
            with_colliding_columns(documents(spark, EDGE_CASE_TEXTS)),
            EDGE_CASE_TEXTS,
            200,
        ),
        ["spans"],
    )


def test_skewed_anchors_are_repartitioned(spark_at_scale):
    rng = random.Random(2)
    texts = [(n, "".join(rng.choices("ab", k=rng.randrange(120)))) for n in range(50)]
    texts += texts[:3]
    check(documents(spark_at_scale, texts), texts, 15, crowded_above=2)


def test_removes_passage_shared_by_half_the_rows(spark_at_scale):
    passage = generate_prose(0, 40)
    texts = [
        (n, f"{generate_prose(n, 5)} {passage if n % 2 else ''} {n}")
        for n in range(1, 1_001)
    ]
    check(documents(spark_at_scale, texts), texts, 200)


def test_join_count_is_independent_of_duplicate_count(
    spark_at_scale, monkeypatch, capsys
):
    def explain_and_store(df):
        df.explain()
        return stored(df)

    def count_joins(num_copies: int) -> int:
        texts = [(n, generate_prose(0, 50)) for n in range(num_copies)]
        check(documents(spark_at_scale, texts), texts, 200)
        return capsys.readouterr().out.count("Join")

    monkeypatch.setattr(repeated_bytes, "stored", explain_and_store)
    assert count_joins(1_000) == count_joins(2) > 0


def test_drops_partial_utf8_characters_from_text(spark):
    trimmed_df = remove_repeated_bytes(
        documents(spark, [(1, "x12345é!"), (2, "y12345è?")]), 5
    )
    assert sorted_rows(trimmed_df.select("kept_bytes", "kept_text")) == [
        (b"x\xa9!", "x!"),
        (b"y\xa8?", "y?"),
    ]


def test_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
