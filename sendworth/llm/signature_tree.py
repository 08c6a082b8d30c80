"""Signature trees of token bitmaps, with a dual-tree traversal that finds all pairs of similar sets.

Each leaf represents one set. An inner node stores the OR of its children's bitmaps and their min and max set sizes, so
the bits two nodes share give an upper bound on the overlap of any two sets below them (Mamoulis et al., "Similarity
Search in Sets and Categorical Data Using the Signature Tree", ICDE 2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from sendworth.llm.arrays import parent_indices

FAN_OUT = 4
_WORDS_AT_ONCE = 2**18


class TreeLevel(NamedTuple):
    """All nodes at one height. The children of node i start at index i * FAN_OUT in the level below."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray


def build_token_bitmaps(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build one bitmap per set. Each token in two or more sets gets its own bit, so shared bits give exact overlaps."""
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    word, bit = np.divmod(
        (np.cumsum(is_shared) - 1)[token_ids][is_shared[token_ids]], 64
    )
    bitmaps = np.zeros(
        (len(bounds) - 1, np.count_nonzero(is_shared) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitmaps,
        (parent_indices(bounds)[is_shared[token_ids]], word),
        np.uint64(1) << bit.astype(np.uint64),
    )
    return bitmaps


def build_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build the tree levels from the leaves up to the root, keeping the leaves in input order."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len(levels[-1].bitmaps) > 1:
        child_starts = np.arange(0, len(levels[-1].bitmaps), FAN_OUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), levels[-1])
        levels.append(
            TreeLevel(
                *(ufunc.reduceat(values, child_starts) for ufunc, values in reductions)
            )
        )
    return levels


def find_similar_leaves(
    left: list[TreeLevel], right: list[TreeLevel], threshold: Fraction
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (left leaf, right leaf) index pairs whose Jaccard similarity is at least `threshold`.

    In a self-join (`left is right`), each pair of distinct leaves is yielded once. The traversal is depth-first over
    batches of node pairs, so memory use does not grow with the number of similar pairs.
    """
    batch_size = max(1, _WORDS_AT_ONCE // (left[0].bitmaps.shape[1] + FAN_OUT**2))
    root = np.zeros(min(len(left[-1].bitmaps), len(right[-1].bitmaps)), np.int64)
    stack = [(max(len(left), len(right)) - 1, root, root)]
    while stack:
        height, left_idx, right_idx = stack.pop()
        if len(left_idx) > batch_size:
            stack.append((height, left_idx[batch_size:], right_idx[batch_size:]))
            left_idx = left_idx[:batch_size]
            right_idx = right_idx[:batch_size]
        is_candidate = _may_link(
            _get_level(left, height),
            left_idx,
            _get_level(right, height),
            right_idx,
            threshold,
        )
        if left is right:
            is_candidate &= left_idx <= right_idx if height else left_idx < right_idx
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if height == 0:
            yield left_idx, right_idx
        elif len(left_idx):
            left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
            left_idx = (left_idx[:, None] * FAN_OUT + left_child).ravel()
            right_idx = (right_idx[:, None] * FAN_OUT + right_child).ravel()
            exists = (left_idx < len(_get_level(left, height - 1).bitmaps)) & (
                right_idx < len(_get_level(right, height - 1).bitmaps)
            )
            stack.append((height - 1, left_idx[exists], right_idx[exists]))


def _get_level(tree: list[TreeLevel], height: int) -> TreeLevel:
    """Return the level at `height`, clamped to the root so that trees of different heights can be compared."""
    return tree[min(height, len(tree) - 1)]


def _may_link(
    left: TreeLevel,
    ones: np.ndarray,
    right: TreeLevel,
    others: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Check whether each node pair's upper bound on Jaccard similarity meets `threshold`. Exact for leaves."""
    shared_bits = np.bitwise_count(left.bitmaps[ones] & right.bitmaps[others]).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        shared_bits, np.minimum(left.most_size[ones], right.most_size[others])
    )
    min_union = left.least_size[ones] + right.least_size[others] - max_overlap
    return max_overlap * threshold.denominator >= min_union * threshold.numerator
