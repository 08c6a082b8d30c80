"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sendworth.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sendworth-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/sendworth-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **write_options: str) -> DataFrame:
    """Compute `rows` once, write them to scratch storage and return a DataFrame that reads them back.

    Using Parquet rather than a checkpoint enables column pruning and gives the planner accurate size statistics.
    The files last until `release` is called, the enclosing `scratch_scope` exits or the application ends.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark, "step")
    scoped_dirs = _scoped_scratch_dirs.get()
    if scoped_dirs is not None:
        scoped_dirs.append(scratch_dir)
    try:
        rows.write.options(**write_options).parquet(scratch_dir)
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _materialized_dirs[materialized_df] = scratch_dir
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether this DataFrame came from `materialize`, in which case the planner knows its actual size."""
    return rows in _materialized_dirs


def release(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames that will not be read again, ignoring any not from `materialize`."""
    for df in dfs:
        if scratch_dir := _materialized_dirs.pop(df, None):
            _remove_scratch_dir(df.sparkSession, scratch_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that `materialize` created inside the block."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            _remove_scratch_dir(spark, scratch_dir)


def _remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
