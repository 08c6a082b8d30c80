"""Merkle trees over paragraphs and sections, built with native Spark functions.

Equal roots mean equal texts, and the branches in which two trees differ lead to the edited paragraphs. A paragraph is
a line of the text. A section ends at a blank line, or after a paragraph whose hash is in the lowest quarter of the
hash range. Section boundaries are therefore content-defined, and an insertion leaves all other sections unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column

_SECTION_BOUNDARY_THRESHOLD = "4"


def build_merkle_tree(text: ColumnOrName = "text") -> Column:
    """Build the Merkle tree of a text as a struct of `root` and `sections`. All hashes are hex-encoded SHA-256.

    A section has a `hash` and `paragraphs`. A paragraph has a `hash`, a zero-based `number`, and its length in `chars`,
    including the line break. A null text is treated as empty and gives a single empty paragraph. The tree depends only
    on the text, and the cost is linear in its length.
    """

    def build_leaf(line: Column, index: Column) -> Column:
        return F.struct(
            _hash_node("P", line).alias("hash"),
            index.alias("number"),
            (F.length(line) + 1).alias("chars"),
        )

    def build_section(leaves: Column) -> Column:
        return F.struct(
            _hash_node("S", F.array_join(leaves["hash"], "")).alias("hash"),
            leaves.alias("paragraphs"),
        )

    def split_into_sections(leaves: Column) -> Column:
        def is_section_end(node: Column) -> Column:
            return (
                (node.hash < _SECTION_BOUNDARY_THRESHOLD)
                | (node.chars == 1)
                | (node.number == F.size(leaves) - 1)
            )

        def slice_section(previous_end: Column, end: Column) -> Column:
            return _evaluate_once(
                F.slice(leaves, previous_end + 2, end - previous_end), build_section
            )

        return _evaluate_once(
            F.filter(leaves, is_section_end)["number"],
            lambda ends: F.transform(
                ends,
                lambda end, i: slice_section(
                    F.coalesce(F.get(ends, i - 1), F.lit(-1)), end
                ),
            ),
        )

    def build_root(sections: Column) -> Column:
        return F.struct(
            _hash_node("D", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    lines = F.split(F.coalesce(column(text).cast("string"), F.lit("")), "\n")
    return _evaluate_once(
        _evaluate_once(F.transform(lines, build_leaf), split_into_sections), build_root
    )


def tree_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity (0 to 1) of two trees' paragraph sets, weighted by character count.

    The root counts as one extra character, so only identical texts score 1; reordered paragraphs score close to 1.
    """

    def encode_nodes(tree: Column) -> Column:
        paragraphs = F.flatten(tree["sections"]["paragraphs"])
        leaves = F.transform(
            paragraphs, lambda leaf: F.concat_ws(":", leaf.chars, leaf.hash)
        )
        return F.array_append(leaves, F.concat(F.lit("1:"), tree["root"]))

    def sum_chars(nodes: Column) -> Column:
        weights = F.transform(
            nodes, lambda node: F.substring_index(node, ":", 1).cast("bigint")
        )
        return F.aggregate(
            weights, F.lit(0).cast("bigint"), lambda total, weight: total + weight
        )

    node_arrays = F.array(encode_nodes(column(left)), encode_nodes(column(right)))
    return _evaluate_once(
        node_arrays,
        lambda pair: sum_chars(F.array_intersect(pair[0], pair[1]))
        / sum_chars(F.array_union(pair[0], pair[1])),
    )


def find_first_edit(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return the index of the first differing paragraph by descending from the roots, or null for equal trees."""

    def find_first_mismatch(old_nodes: Column, new_nodes: Column) -> Column:
        differs = F.zip_with(
            old_nodes["hash"],
            new_nodes["hash"],
            lambda old_hash, new_hash: ~old_hash.eqNullSafe(new_hash),
        )
        return F.coalesce(F.array_position(differs, True) - 1, F.lit(0)).cast("int")

    def find_edit_in_section(section_index: Column) -> Column:
        leaves = [
            F.get(tree["sections"], section_index)["paragraphs"] for tree in (old, new)
        ]
        return F.coalesce(*leaves)[0]["number"] + find_first_mismatch(*leaves)

    old, new = column(old), column(new)
    return F.when(
        old["root"] != new["root"],
        _evaluate_once(
            find_first_mismatch(old["sections"], new["sections"]), find_edit_in_section
        ),
    )


def locate_edits(versions: DataFrame, old: str, new: str) -> DataFrame:
    """Diff the document trees in columns `old` and `new`, returning (doc_id, change, paragraph, chars).

    Only sections with no match in the other tree are expanded. Paragraphs in them that are missing from the other
    side's expanded sections are reported as "removed" (with their old index) or "added" (with their new index). Rows
    are compared independently, even with null or duplicate ids. Equal trees and empty input produce no rows.
    """
    changed = versions.filter(F.col(old)["root"] != F.col(new)["root"])
    sides = (
        F.struct(F.lit(side).alias("side"), F.col(tree)["sections"].alias("nodes"))
        for side, tree in enumerate((old, new))
    )
    unmatched_sections = _find_unmatched_nodes(F.array(*sides))
    paragraph_groups = F.transform(
        unmatched_sections,
        lambda section: F.struct(
            section.side.alias("side"), section.node.paragraphs.alias("nodes")
        ),
    )
    return changed.select(
        "doc_id", F.inline(_find_unmatched_nodes(paragraph_groups))
    ).select(
        "doc_id",
        F.when(F.col("side") == 0, "removed").otherwise("added").alias("change"),
        F.col("node.number").alias("paragraph"),
        "node.chars",
    )


def _find_unmatched_nodes(groups: Column) -> Column:
    """Given an array of (side, nodes), return the (hash, side, node) entries whose hash occurs on only one side.

    After sorting by hash and side, these are the equal-hash runs that begin and end on the same side.
    """

    def tag_nodes(group: Column) -> Column:
        return F.transform(
            group.nodes,
            lambda node: F.struct(
                node.hash.alias("hash"), group.side.alias("side"), node.alias("node")
            ),
        )

    def filter_unmatched(nodes: Column) -> Column:
        def slice_unmatched_run(starts: Column, start: Column, i: Column) -> Column:
            stop = F.coalesce(F.get(starts, i + 1), F.size(nodes))
            length = F.when(
                nodes[start].side == nodes[stop - 1].side, stop - start
            ).otherwise(0)
            return F.slice(nodes, start + 1, length)

        run_starts = F.transform(
            nodes,
            lambda node, i: F.when(~node.hash.eqNullSafe(F.get(nodes, i - 1).hash), i),
        )
        runs = _evaluate_once(
            F.array_compact(run_starts),
            lambda starts: F.transform(
                starts, lambda start, i: slice_unmatched_run(starts, start, i)
            ),
        )
        return F.flatten(runs)

    return _evaluate_once(
        F.sort_array(F.flatten(F.transform(groups, tag_nodes))), filter_unmatched
    )


def _hash_node(level: str, content: Column) -> Column:
    """Hash `content` with a level prefix for domain separation, so a leaf cannot be mistaken for an internal node."""
    return F.sha2(F.concat(F.lit(level), content), 256)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Spark would otherwise re-evaluate it for every element in a higher-order function that references it.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
