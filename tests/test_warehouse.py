from __future__ import annotations

import random
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sendworth.session import run_concurrently
from sendworth.sources import published
from sendworth.sources.scratch import (
    materialize,
    release,
    scratch_scope,
    get_scratch_root,
)
from sendworth.sources.tables import create_local_dataframe
from sendworth.sources.warehouse import MissingTableError, Warehouse, publish_views
from tests.helpers import SimulatedCrashError, CrashingWarehouse, sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("part-*"))


def test_table_is_plain_parquet_at_stable_path_and_supports_self_overwrite(
    spark, warehouse
):
    initial_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace(
        "numbers", initial_df.select(F.col("id") + 10).toDF("id"), note={"by": "second"}
    )
    parquet_df = spark.read.parquet(f"{warehouse.root}/numbers")
    assert (
        sorted_rows(warehouse.read("numbers"))
        == sorted_rows(parquet_df)
        == [(10,), (11,), (12,)]
    )
    assert (warehouse.state("numbers").note, warehouse.tables()) == (
        {"by": "second"},
        ["numbers"],
    )
    assert {file.parent.name for file in list_data_files(warehouse)} == {"numbers"}
    with pytest.raises(MissingTableError, match="letters"):
        warehouse.read("letters")


def test_cleanup_deletes_only_files_written_by_current_run(
    spark, warehouse, monkeypatch
):
    warehouse.replace("numbers", spark.range(3))
    old_files = {file.name for file in list_data_files(warehouse)}
    notes_path = Path(warehouse.root, "numbers", "_notes.txt")
    notes_path.write_text("mine")
    monkeypatch.setattr(published, "_own_paths", set())
    warehouse.append("numbers", spark.range(2))
    warehouse.replace("numbers", spark.range(1))
    [unused_dir] = warehouse.unused_folders()
    assert {
        file.name for file in Path(urlparse(unused_dir).path).rglob("part-*")
    } == old_files
    assert (sorted_rows(warehouse.read("numbers")), notes_path.read_text()) == (
        [(0,)],
        "mine",
    )


def test_failed_or_interrupted_writes_are_not_visible_to_readers(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "numbers",
            spark.range(100, numPartitions=1).filter(
                F.assert_true(F.col("id") < 90).isNull()
            ),
        )
    with pytest.raises(SimulatedCrashError):
        CrashingWarehouse(spark, warehouse.root, "numbers").append(
            "numbers", spark.range(50)
        )
    assert sorted_rows(spark.read.parquet(f"{warehouse.root}/numbers")) == [(0,), (1,)]
    assert len(warehouse.unused_folders()) == 2
    warehouse.replace("numbers", spark.range(1))
    assert warehouse.unused_folders() == []


@pytest.mark.parametrize("moves", range(4))
def test_commit_interrupted_between_renames_completes_on_next_access(
    spark, warehouse, monkeypatch, moves
):
    def write_batch(batch_id: int) -> None:
        df = create_local_dataframe(
            spark, [(MONDAY, batch_id), (TUESDAY, batch_id)], "day date, n int"
        )
        warehouse.replace_partitions(
            "days", df, "day", [MONDAY, TUESDAY], batch=batch_id
        )

    def simulate_crash(*_) -> None:
        raise SimulatedCrashError

    write_batch(1)
    side_effects = iter([published.move] * moves + [simulate_crash])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrashError):
        patch.setattr(published, "move", lambda *paths: next(side_effects)(*paths))
        write_batch(2)
    assert (sorted_rows(warehouse.read("days")), warehouse.state("days").batch) == (
        [(MONDAY, 2), (TUESDAY, 2)],
        2,
    )


def test_upsert_is_idempotent_and_matches_reference_model(session, tmp_path):
    warehouse, rng, expected = Warehouse(session, str(tmp_path)), random.Random(4), []
    keys = [None, "", "nan", "A7", "9" * 30, *(str(3**n) for n in range(8))]
    for batch_id in range(6):
        replaced_keys, new_rows = rng.sample(keys, 5), [
            (rng.choice(keys), batch_id) for _ in range(6)
        ]
        expected = [row for row in expected if row[0] not in replaced_keys] + new_rows
        updates_df = create_local_dataframe(session, new_rows, "key string, batch int")
        for _ in range(2):
            warehouse.upsert(
                "rows",
                updates_df,
                create_local_dataframe(session, zip(replaced_keys), "key string"),
                batch=batch_id,
            )
        assert sorted_rows(warehouse.read("rows")) == sorted_rows(expected)

    matched_df = warehouse.read_matching(
        "rows", create_local_dataframe(session, zip(keys[::2]), "key string")
    )
    assert sorted_rows(matched_df) == sorted_rows(
        [row for row in expected if row[0] in keys[::2]]
    )


def test_batch_reads_and_rewrites_only_affected_partitions(
    spark_at_scale, tmp_path, capsys
):
    warehouse = Warehouse(spark_at_scale, str(tmp_path))
    warehouse.append(
        "rows",
        spark_at_scale.range(400).withColumn("version", F.lit(1)),
        partition_by="id",
    )
    (target_file,) = (
        warehouse.read("rows").filter("id = 200").select(F.input_file_name()).first()
    )
    other_files = {
        file: file.read_bytes()
        for file in list_data_files(warehouse)
        if file.parent.name != Path(target_file).parent.name
    }
    assert len(other_files) >= 8
    for file in other_files:
        # Deliberately corrupt the file so the job fails unless its partition is pruned.
        file.write_bytes(b"not parquet")

    updates_df = create_local_dataframe(
        spark_at_scale, [(200, 2)], "id bigint, version int"
    )
    assert sorted_rows(warehouse.read_matching("rows", updates_df.select("id"))) == [
        (200, 1)
    ]
    warehouse.upsert("rows", updates_df, updates_df.select("id"))
    assert other_files.keys() < list_data_files(warehouse)
    for file, content in other_files.items():
        file.write_bytes(content)
    assert sorted_rows(warehouse.read("rows")) == sorted_rows(
        [(n, 2 if n == 200 else 1) for n in range(400)]
    )
    warehouse.read("rows").explain()
    assert not re.search("Join|Exchange|Union", capsys.readouterr().out)


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    def replace_and_read(days, *rows):
        warehouse.replace_partitions(
            "days", create_local_dataframe(spark, rows, "day date, n int"), "day", days
        )
        return sorted_rows(warehouse.read("days"))

    def list_monday_files():
        return sorted_rows(
            warehouse.read("days")
            .filter(F.col("day") == MONDAY)
            .select(F.input_file_name())
        )

    replace_and_read([], (MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1), (None, 1))
    files_before = list_monday_files()
    assert replace_and_read([TUESDAY, WEDNESDAY], (TUESDAY, 2)) == sorted_rows(
        [(MONDAY, 1), (TUESDAY, 2), (None, 1)]
    )
    assert replace_and_read([None], (None, 3)) == sorted_rows(
        [(MONDAY, 1), (TUESDAY, 2), (None, 3)]
    )
    assert replace_and_read([TUESDAY, None]) == [(MONDAY, 1)]
    assert list_monday_files() == files_before


def test_published_view_reflects_overwrite_immediately(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    publish_views(warehouse, "published", ["numbers"])
    assert spark.table("published.numbers").count() == 3
    warehouse.replace("numbers", spark.range(7))
    assert spark.table("published.numbers").count() == 7


def test_scratch_data_is_deleted_on_scope_exit_or_release(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = [
            materialize(spark.range(1)),
            *run_concurrently(spark, lambda: materialize(spark.range(1))),
        ]
        assert all(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(unscoped_df) and not any(map(exists_on_disk, scoped_dfs))
    release(unscoped_df.select("id"))
    assert exists_on_disk(unscoped_df)
    release(unscoped_df)
    assert not exists_on_disk(unscoped_df)


def test_materialize_writes_to_scratch_root(spark):
    assert (
        urlparse(get_scratch_root(spark)).path
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
