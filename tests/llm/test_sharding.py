from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sendworth.llm.sharding import (
    TOLERANCE,
    assign_shards,
    find_range_index,
    write_shards,
)
from tests.helpers import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    with_colliding_columns,
)


def get_validated_shard_sizes(rows: list, num_shards: int) -> list[int]:
    """Return each shard's size in bytes, asserting that shard IDs are in range and slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(num_shards))
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return [
        sum(len((row.text or "").encode()) + 8 for row in rows_by_shard[shard])
        for shard in range(num_shards)
    ]


def make_numbered_texts(spark, doc_id, content_id):
    text = F.concat(
        content_id.cast("string"),
        F.repeat(F.lit("x"), F.pmod(F.hash(content_id), F.lit(300))),
    )
    return spark.range(30_000, numPartitions=4).select(
        doc_id.alias("doc_id"), text.alias("text")
    )


@pytest.mark.parametrize("splitters", [[], [3], [1, 4, 6], [0, 2, 5, 7]])
def test_range_index_counts_splitters_at_or_below_key(spark, splitters):
    actual_df = spark.range(-1, 9).select(
        "id", find_range_index(F.col("id"), splitters)
    )
    assert dict(actual_df.collect()) == {
        key: sum(splitter <= key for splitter in splitters) for key in range(-1, 9)
    }


@pytest.mark.parametrize("same_id", [False, True])
def test_splits_hot_key_across_shards_and_colocates_small_groups(spark, same_id):
    content_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 9_000)
    sharded_df = assign_shards(
        make_numbered_texts(spark, content_id if same_id else F.col("id"), content_id),
        12,
    )
    rows = sharded_df.collect()
    sizes = get_validated_shard_sizes(rows, 12)
    assert len(rows) == 30_000 and sizes == pytest.approx(
        [sum(sizes) / 12] * 12, rel=TOLERANCE
    )
    assert (
        sharded_df.groupBy("text")
        .agg(F.count_distinct("shard").alias("n"))
        .where("n > 1")
        .count()
        == 1
    )


def test_sharding_is_independent_of_partitioning_and_avoids_python_udfs(spark, capsys):
    docs_df = make_numbered_texts(spark, F.col("id"), F.col("id"))
    first_df, second_df = (
        assign_shards(df, 5) for df in (docs_df, docs_df.repartition(7))
    )
    assert sorted_rows(first_df) == sorted_rows(second_df)
    first_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", capsys.readouterr().out
    )


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        with_colliding_columns(documents(spark, EDGE_CASE_TEXTS)), 24
    )
    rows = sharded_df.collect()
    assert sorted_rows([(row.doc_id, row.text) for row in rows]) == sorted_rows(
        EDGE_CASE_TEXTS
    )
    sizes = get_validated_shard_sizes(rows, 24)
    assert max(sizes) <= sum(sizes) / 24 + max(
        len((text or "").encode()) + 8 for _, text in EDGE_CASE_TEXTS
    )
    assert_extra_columns_preserved(rows, ["shard", "slot"])

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(
            range(sum(f"shard={row.shard}" == shard_dir.name for row in rows))
        )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
