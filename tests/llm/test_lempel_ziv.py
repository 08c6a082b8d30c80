from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendworth.llm.frames import identity_columns
from sendworth.llm.lempel_ziv import find_long_factors, remove_repeated_words
from tests.helpers import sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_colliding_columns,
    split_words,
)

WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25).map(tuple)


def check(docs, min_words: int, **options) -> list:
    sorted_docs = sorted(
        set(docs.select(*identity_columns(), "doc_id", "text").collect()),
        key=lambda row: row[:2],
    )
    expected_words = brute_force.remove_repeated_ngrams(
        [row.text for row in sorted_docs], min_words
    )
    expected = {
        (row.doc_id, row.text): words for row, words in zip(sorted_docs, expected_words)
    }
    result = remove_repeated_words(docs, min_words, **options).collect()
    assert len(result) == docs.count()
    for row in result:
        words, removed = split_words(row.text), {
            position for span in row.spans for position in range(*span)
        }
        assert split_words(row.kept_text) == expected[row.doc_id, row.text]
        assert [
            word for position, word in enumerate(words) if position not in removed
        ] == expected[row.doc_id, row.text]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
    return result


@settings(deadline=None, database=None, max_examples=500)
@given(WORDS, st.lists(WORDS, max_size=3), st.integers(1, 5))
def test_factors_cover_exactly_the_repeated_ngrams(words, references, width):
    reference_ngrams = {
        ngram
        for reference in references
        for ngram in brute_force.windows(reference, width)
    }
    ngrams = brute_force.windows(words, width)
    duplicate_starts = [
        start
        for start, ngram in enumerate(ngrams)
        if ngram in reference_ngrams or ngram in ngrams[:start]
    ]
    factors = find_long_factors(
        list(words), [list(reference) for reference in references], width
    )
    assert {
        position for factor in factors for position in range(*factor)
    } == brute_force.covered_positions(duplicate_starts, width)


def test_finds_ngram_spanning_factor_boundary():
    assert find_long_factors(
        b"a b c d e x".split(), [b"a b c d".split(), b"c d e".split()], 3
    ) == [(0, 4), (2, 5)]


def test_handles_edge_case_rows(spark):
    assert_extra_columns_preserved(
        check(with_colliding_columns(documents(spark, EDGE_CASE_TEXTS)), 20), ["spans"]
    )


@pytest.mark.parametrize(("min_words", "block_windows"), [(7, 3), (10, 256)])
def test_deduplicates_texts_with_small_vocabulary(
    spark_at_scale, min_words, block_windows
):
    rng = random.Random(min_words)
    texts = [
        (n, " ".join(rng.choices("xyz", [5, 5, 1], k=rng.randrange(90))))
        for n in range(40)
    ]
    check(documents(spark_at_scale, texts), min_words, block_windows=block_windows)


def test_preserves_whitespace_between_remaining_words(spark):
    docs = documents(spark, [(1, "a b c"), (2, "x\n\ny a  b c\tz"), (3, "w\na b\nc ")])
    actual = remove_repeated_words(docs, 3).select("doc_id", "kept_text")
    assert sorted_rows(actual) == [(1, "a b c"), (2, "x\n\ny z"), (3, "w")]


def test_handles_empty_input(spark):
    assert remove_repeated_words(documents(spark, [])).count() == 0
