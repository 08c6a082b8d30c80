from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from sendworth.llm.mixing import balance_sources, compute_capped_targets, replicate_rows
from sendworth.llm.queries import source_mix, build_standard_mix
from sendworth.sources.tables import create_local_dataframe
from tests.helpers import sorted_rows
from tests.llm.corpus import assert_extra_columns_preserved, with_colliding_columns

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint"


def make_sized_rows() -> list[tuple]:
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "b", "B", "é", "😀", None], [20, 5, 5, 5, 1, 3], k=3_000
    )
    rows = [
        (n, source, int(rng.lognormvariate(5, 1))) for n, source in enumerate(sources)
    ]
    return [
        *rows,
        *[(None, "b", 40)] * 30,
        (1, "b", 60_000),
        (-1, "hot", None),
        (-2, "hot", 0),
        (-3, "empty", 0),
    ]


def test_redistributes_excess_until_targets_are_within_caps():
    assert compute_capped_targets(
        np.array([3.0, 1, 2]), np.array([20.0, 400, 90]), 180
    ).tolist() == [20, 70, 90]
    assert compute_capped_targets(
        np.array([1.0, 0]), np.array([10.0, 10]), 15
    ).tolist() == [10, 0]


def test_exponentially_tilted_rates_and_copy_counts_approximate_targets(spark):
    rows = make_sized_rows()
    mixed_rows = build_standard_mix(
        with_colliding_columns(
            create_local_dataframe(spark, rows, SIZED_DOCUMENT_SCHEMA)
        )
    ).collect()
    assert sorted_rows(
        [(row.doc_id, row.source, row.size) for row in mixed_rows]
    ) == sorted_rows([(*row[:2], row[2] or 0) for row in rows])
    assert_extra_columns_preserved(mixed_rows, ["size", "copies"])

    sorted_sources = ["B", "b", "empty", "hot", "é", "😀", None]
    sizes = np.array(
        [
            sum(row.size for row in mixed_rows if row.source == source)
            for source in sorted_sources
        ]
    )
    targets = compute_capped_targets(
        np.array([3.0, 1, 2, 3, 1, 2, 3]), 2.0 * sizes, 1.5 * sizes.sum()
    )
    for source, target in zip(sorted_sources, targets):
        source_rows = [row for row in mixed_rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-6
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
        assert all(
            math.floor(row.rate) <= row.copies <= min(2, math.ceil(row.rate))
            for row in source_rows
        )
        tilts = [
            math.log(row.rate) / row.size for row in source_rows if 0 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_mix_is_independent_of_row_order(spark, spark_at_scale):
    weights = {"hot": 1, "b": 1, None: 0.5}
    rows = make_sized_rows()
    input_dfs = create_local_dataframe(
        spark, rows, SIZED_DOCUMENT_SCHEMA
    ), create_local_dataframe(
        spark_at_scale, rows[::-1], SIZED_DOCUMENT_SCHEMA
    ).repartition(
        5
    )
    first, second = (
        sorted_rows(replicate_rows(balance_sources(df, weights, max_copies=4)))
        for df in input_dfs
    )
    assert first == second
    assert {row[1] for row in first} == set(weights)
    assert max(row[-1] for row in first) == 3


def test_sample_sources_are_within_tolerance_of_targets(spark, sample_dir):
    target_ratios = Counter()
    for row in source_mix(spark, sample_dir).collect():
        target_ratios[row.source] += row.taken / row.target
    assert list(target_ratios.values()) == pytest.approx(
        [1] * len(target_ratios), abs=0.02
    )


def test_empty_input(spark):
    assert (
        build_standard_mix(
            create_local_dataframe(spark, [], SIZED_DOCUMENT_SCHEMA)
        ).count()
        == 0
    )
