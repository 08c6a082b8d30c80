"""Helpers for metadata files on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GLOB_METACHARACTER = re.compile(r"[][{}*?\\]")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the session and working directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file, as opposed to a directory or glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory without overwriting the target. Idempotent: repeating a completed move is a no-op."""
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        if file_system.exists(source_path) or not file_system.exists(target_path):
            raise OSError(f"cannot move {source} to {target}")


def read_json_file(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a small JSON file, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or replace a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if file_system.getUri().getScheme() == "file":
        # Use the raw file system: a checksum sidecar could not be replaced atomically with the file.
        file_system = file_system.getLocal(file_system.getConf()).getRawFileSystem()
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        _rename_with_overwrite(spark, file_system, temp_path, hadoop_path)


def compute_fingerprint(df: DataFrame) -> int:
    """Return a hash of the input of `df` for change detection.

    For file-backed DataFrames, only file paths, sizes and modification times are hashed, so no file is opened.
    """
    hash_input = df
    if files := df.inputFiles():
        paths = [_GLOB_METACHARACTER.sub(r"\\\g<0>", unquote(file)) for file in files]
        hash_input = (
            df.sparkSession.read.format("binaryFile").load(paths).drop("content")
        )
    return int(
        hash_input.agg(
            F.sum(F.xxhash64(*hash_input.columns).cast("decimal(38, 0)"))
        ).first()[0]
        or 0
    )


def _rename_with_overwrite(
    spark: SparkSession, file_system: Any, source: Any, target: Any
) -> None:
    """Rename through the newer `FileContext` API, which HDFS requires for an atomic overwrite."""
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_class.getFileContext(
        file_system.getUri(), file_system.getConf()
    ).rename(source, target, options)
