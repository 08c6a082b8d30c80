from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sendworth.llm.arrays import flatten
from sendworth.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from sendworth.llm.tokens import DEFAULT_TOKENIZER, CachingEncoder, tokenize_into_pieces
from sendworth.sources.tables import create_local_dataframe
from tests.helpers import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_colliding_columns,
)

SPACES = [" ", " ", " ", "\n", "\t", "\xa0", "\u2003", "\x85", "\x1c"]
FRAGMENTS = [*SPACES, "the", "é", "'s", "'", "12", "<", "<|endoftext|>", "😀", "語"]


@cache
def tokenizer_pair(name: str) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json)


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    candidates = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        min_bin_count(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def collect_validated_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(name, texts):
    tokenizer, encoder = tokenizer_pair(name)
    ids, offsets = encoder.encode(*flatten(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.integers(1, 12), max_size=7), st.integers(12, 15))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bins, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    lower_bound = bin_count_lower_bound(np.array(lengths, int), capacity)
    assert (
        -(-sum(lengths) // capacity)
        <= lower_bound
        <= min_bin_count(lengths, capacity)
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.full(30, 35), 100) == 15
    assert best_fit_decreasing(np.array([2, 7, 4, 4]), 10)[0].tolist() == [1, 0, 1, 1]


def test_edge_case_documents_are_split_packed_and_assembled_losslessly(spark):
    tokenizer, _ = tokenizer_pair(DEFAULT_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, (900, " a" * 2047), (901, " a" * 2048)]
    expected = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(range(len(ids), 0, -2048)[::-1]):
            start = max(0, stop - 2048)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    np.array(ids[start:stop], "<u4").tobytes(),
                )
            )
    packed_df = pack(
        tokenize_into_pieces(with_colliding_columns(documents(spark, texts)))
    )
    rows = packed_df.collect()
    assert sorted_rows([row[:5] for row in rows]) == sorted_rows(expected)
    assert dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    ) == {
        sequence_id: b"".join(row.token_ids for row in pieces)
        for sequence_id, pieces in collect_validated_sequences(rows, 2048).items()
    }


def test_exchange_rounds_reduce_sequence_count_and_close_optimality_gaps(
    spark_at_scale,
):
    rng = random.Random(1)
    lengths = [(rng.randint(15, 70),) for _ in range(2_000)]
    pieces_df = with_colliding_columns(
        create_local_dataframe(spark_at_scale, lengths, "length int")
    )
    before, after = (
        pack(pieces_df, 100, partition_pieces=100, rounds=rounds).collect()
        for rounds in (0, 3)
    )
    assert (
        sorted(row.length for row in after) == sorted(row.length for row in before)
        and len(after) == 2_000
    )
    assert len(collect_validated_sequences(after, 100)) < len(
        collect_validated_sequences(before, 100)
    )
    assert sum(row.gap == 0 for row in after) > sum(row.gap == 0 for row in before)
    assert_extra_columns_preserved(after, [])


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            create_local_dataframe(spark, [(None,), (0,), (11,), (10,)], "length int"),
            10,
        )


def test_empty_input(spark):
    assert pack(tokenize_into_pieces(documents(spark, []))).count() == 0
