from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    with_colliding_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_prose(n, 200) for n in range(1, 41)}
    shared_passage = generate_prose(77, 55)
    dirty_texts = {
        100: "too short",
        101: clean_texts[1],
        102: apply_random_edits(clean_texts[2], 1, 1),
        103: f"{generate_prose(103, 150)} {shared_passage}",
        104: f"{shared_passage} {generate_prose(104, 150)}",
    }
    docs_df = documents(
        spark,
        [
            (n, text, "en", "abc"[n % 3])
            for n, text in (clean_texts | dirty_texts).items()
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    results = []
    for name, stage in STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, packed = results

    assert sorted(row.doc_id for row in filtered) == [*clean_texts, 101, 102, 103, 104]
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 103, 104]
    assert {
        row.doc_id: row.text for row in trimmed if row.doc_id in clean_texts
    } == clean_texts
    assert all(
        shared_passage[:60] not in row.text and row.n_chars == len(row.text) > 500
        for row in trimmed
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    assert max(copy_counts.values()) == 2 and len(mixed) == pytest.approx(
        1.5 * len(trimmed), abs=2
    )
    assert Counter(row.doc_id for row in packed) == copy_counts
    assert (
        Counter(
            row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        )
        == copy_counts
    )


@pytest.fixture(scope="module")
def staged(spark, pool):
    def run_stage(stage, texts):
        result_df = stage(spark, with_colliding_columns(documents(spark, texts)), "")
        return result_df.columns, result_df.collect()

    return {
        (name, bool(texts)): pool.submit(run_stage, stage, texts)
        for name, stage in STAGES
        for texts in (EDGE_CASE_TEXTS, [])
    }


@pytest.mark.parametrize("has_rows", [True, False])
@pytest.mark.parametrize("name", dict(STAGES))
def test_each_stage_handles_edge_case_and_empty_input(staged, name, has_rows):
    columns, rows = staged[name, has_rows].result()
    assert bool(rows) == has_rows
    assert columns == COLUMNS or name == STAGES[-1][0]


def test_dedup_stages_handle_duplicate_rows_and_null_texts(staged):
    deduplicated, trimmed = (
        staged[name, True].result()[1]
        for name in ("jaccard_join", "suffix_array_dedup")
    )
    assert sum(row.doc_id == 500 for row in deduplicated) == 1
    assert [row.text for row in trimmed if row.doc_id == 500] == ["", ""]
    assert (
        sum(row.text is None for row in trimmed)
        == sum(row.text is None for row in deduplicated)
        == 3
    )
