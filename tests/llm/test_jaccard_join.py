from __future__ import annotations

from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendworth.llm import signature_tree
from sendworth.llm.arrays import sizes_to_bounds
from sendworth.llm.jaccard_join import link_near_duplicates
from sendworth.llm.signature_tree import (
    build_tree,
    find_similar_leaves,
    build_token_bitmaps,
)
from tests.helpers import sorted_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_prose,
    with_colliding_columns,
)

SETS = st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=30)


def build_leaves(token_sets) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(tokens) for tokens in token_sets])
    return (
        build_token_bitmaps(
            np.array([token for tokens in token_sets for token in tokens]),
            sizes_to_bounds(sizes),
        ),
        sizes,
    )


def find_similar_pairs(left, right, threshold: Fraction) -> list[tuple[int, int]]:
    return sorted(
        pair
        for batch in find_similar_leaves(left, right, threshold)
        for pair in zip(*batch)
    )


def check(docs, texts, threshold_pct: int, **options) -> list:
    neighbours = brute_force.links([text for _, text in texts], threshold_pct)
    expected = []
    components = set()
    for index, (doc_id, text) in enumerate(texts):
        component = brute_force.find_reachable_nodes(neighbours, index)
        min_doc_id = min(
            (texts[member][0] for member in component if texts[member][0] is not None),
            default=None,
        )
        n_links = len(neighbours[index]) if options.get("count_links", True) else None
        expected.append(
            (doc_id, text, len(brute_force.shingles(text)), min_doc_id, n_links)
        )
        components.add(frozenset(texts[member] for member in component))
    result = link_near_duplicates(docs, threshold_pct / 100, **options).collect()
    actual = [
        (
            row.doc_id,
            row.text,
            row.n_shingles,
            row.component_id,
            row.asDict().get("n_links"),
        )
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(expected)
    representatives = {(row.doc_id, row.text) for row in result if row.is_first}
    assert all(len(component & representatives) == 1 for component in components)
    assert all(row.doc_id == row.component_id for row in result if row.is_first)
    return result


@settings(deadline=None, database=None)
@given(SETS, SETS, st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]))
def test_traversal_finds_each_similar_pair_once(left_sets, right_sets, threshold):
    def filter_similar(candidates):
        return [
            (i, j)
            for (i, a), (j, b) in candidates
            if len(a & b) >= threshold * len(a | b)
        ]

    bitmaps, sizes = build_leaves(left_sets + right_sets)
    left, right = (
        build_tree(bitmaps[side], sizes[side])
        for side in (slice(len(left_sets)), slice(len(left_sets), None))
    )
    assert find_similar_pairs(left, right, threshold) == filter_similar(
        product(enumerate(left_sets), enumerate(right_sets))
    )
    assert find_similar_pairs(left, left, threshold) == filter_similar(
        combinations(enumerate(left_sets), 2)
    )


def test_prunes_dissimilar_branches(monkeypatch):
    comparison_counts = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: comparison_counts.append(len(args[1]))
        or original_may_link(*args),
    )
    tree = build_tree(
        *build_leaves([range(n // 2 * 10, n // 2 * 10 + 10) for n in range(1_024)])
    )
    assert find_similar_pairs(tree, tree, Fraction(4, 5)) == [
        (n, n + 1) for n in range(0, 1_024, 2)
    ]
    assert sum(comparison_counts) < 6 * 1_024


def test_handles_edge_case_rows(spark):
    assert_extra_columns_preserved(
        check(
            with_colliding_columns(documents(spark, EDGE_CASE_TEXTS)),
            EDGE_CASE_TEXTS,
            80,
        ),
        [],
    )


@pytest.mark.parametrize(
    ("percent", "tree_sets", "count_links"),
    [(80, 4, True), (80, 6, False), (55, 1_024, True)],
)
def test_links_chains_large_clusters_and_pairs_at_threshold(
    spark_at_scale, percent, tree_sets, count_links
):
    chain = [generate_prose(1, 150)]
    tokens = [str(n) for n in range(200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    cluster = [
        apply_random_edits(generate_prose(2, 120), seed, 1 + seed % 4)
        for seed in range(80)
    ]
    lengths = (5, 8, 9, 12, 14, 43, 44, 54)
    boundary_texts = [
        " ".join(tokens[start : start + length])
        for start in (0, 1, 100)
        for length in lengths
    ]
    texts = list(enumerate([*reversed(chain), *cluster, *boundary_texts]))
    check(
        documents(spark_at_scale, texts),
        texts,
        percent,
        tree_sets=tree_sets,
        count_links=count_links,
    )


def test_handles_skew_when_half_the_rows_are_duplicates(spark_at_scale):
    base_text = generate_prose(0, 100)
    texts = [
        (n, base_text if n % 2 else generate_prose(n, 30)) for n in range(2, 2_002)
    ] + [(1, apply_random_edits(base_text, 1, 1))]
    actual = link_near_duplicates(documents(spark_at_scale, texts)).select(
        "doc_id", "component_id", "n_links"
    )
    assert sorted_rows(actual) == sorted_rows(
        [(n, 1, 1_000) if n % 2 else (n, n, 0) for n, _ in texts]
    )


def test_handles_empty_input(spark):
    assert link_near_duplicates(documents(spark, [])).count() == 0
