from __future__ import annotations

import hashlib
import re
from itertools import zip_longest

import pytest

from sendworth.llm.merkle import (
    find_first_edit,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from sendworth.sources.tables import create_local_dataframe
from tests.helpers import sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_colliding_columns

LINES = [f"paragraph {n}" for n in range(60)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_merkle_root(text: str | None) -> str:
    sections = [""]
    for line in (text or "").split("\n"):
        sections[-1] += digest("P" + line)
        if not line or digest("P" + line) < "4":
            sections.append("")
    return digest(
        "D" + "".join(digest("S" + section) for section in sections if section)
    )


def trees(spark, pairs):
    pairs_df = create_local_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "doc_id bigint, one string, other string",
    )
    return pairs_df.select(
        "doc_id",
        build_merkle_tree("one").alias("old"),
        build_merkle_tree("other").alias("new"),
    )


def test_edge_case_roots_match_reference_without_python_udfs(spark, capsys):
    roots_df = with_colliding_columns(documents(spark, EDGE_CASE_TEXTS)).select(
        "text", build_merkle_tree()["root"]
    )
    assert sorted_rows(roots_df) == sorted_rows(
        [(text, compute_merkle_root(text)) for _, text in EDGE_CASE_TEXTS]
    )
    roots_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_similarity_and_first_edit_match_reference(spark):
    full_text = "\n".join(LINES)
    texts = [
        None,
        "",
        "\n",
        "aaa\nb",
        "b\naaa",
        "aaa\nc",
        "aaa\nb\n",
        full_text,
        full_text + "!",
        full_text.replace("h 33", "h"),
    ]
    pairs = [(old, new) for old in texts for new in texts] + [
        (full_text, "\n".join(LINES[:n])) for n in range(40, 60)
    ]
    actual = (
        trees(spark, pairs)
        .orderBy("doc_id")
        .select(tree_similarity("old", "new"), find_first_edit("old", "new"))
        .collect()
    )
    for pair, (similarity, first_edit) in zip(pairs, actual):
        old_lines, new_lines = ((text or "").split("\n") for text in pair)
        intersection_size, union_size = (
            sum(len(line) + 1 for line in lines)
            for lines in ({*old_lines} & {*new_lines}, {*old_lines, *new_lines})
        )
        assert similarity == (
            1
            if old_lines == new_lines
            else pytest.approx(intersection_size / (union_size + 2))
        )
        assert first_edit == next(
            (
                n
                for n, (old, new) in enumerate(zip_longest(old_lines, new_lines))
                if old != new
            ),
            None,
        )


def test_locates_added_and_removed_paragraphs(spark):
    edited_lines = ["new first", *LINES[:20], *LINES[21:45], "rewritten", *LINES[46:]]
    pairs = [
        ("\n".join(LINES), "\n".join(edited_lines)),
        ("same", "same"),
        (None, "a\na"),
    ]
    assert sorted_rows(
        locate_edits(trees(spark, pairs), "old", "new").drop("chars")
    ) == sorted_rows(
        [(0, "added", 0), (0, "removed", 20), (0, "removed", 45), (0, "added", 45)]
        + [(2, "removed", 0), (2, "added", 0), (2, "added", 1)]
    )


def test_locates_single_edit_in_large_document(spark):
    lines = [str(n) for n in range(100_000)]
    trees_df = trees(
        spark,
        [("\n".join(lines), "\n".join([*lines[:70_000], "changed", *lines[70_001:]]))],
    )
    similarity, first_edit = trees_df.select(
        tree_similarity("old", "new"), find_first_edit("old", "new")
    ).first()
    assert 0.999 < similarity < 1 and first_edit == 70_000
    assert sorted_rows(locate_edits(trees_df, "old", "new")) == [
        (0, "added", 70_000, 8),
        (0, "removed", 70_000, 6),
    ]


def test_empty_input(spark):
    assert locate_edits(trees(spark, []), "old", "new").collect() == []
