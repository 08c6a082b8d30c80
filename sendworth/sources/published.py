"""Commit protocol for updating the files under a fixed path without leaving partial output.

Spark's overwrite mode deletes a table before writing the new one. Here, new files are first staged next to the
target path, committed by replacing a small commit record, and then renamed into place. A job that fails before the
commit changes nothing; if it fails afterwards, the next access completes the renames.

Replaced files are deleted only if the current run wrote them. Files from earlier runs are moved aside, never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from sendworth.sources.files import (
    exists,
    qualify_path,
    list_names,
    resolve_hadoop_path,
    move,
    read_json_file,
    write_text,
)

WORK_FOLDER = "_sendworth"
EVERYTHING = ""

_DATA_FILE, _MARKER = "part-", "_SUCCESS"
# Directories and files created by the current run. Only these are ever deleted.
_own_paths: set[str] = set()


class PublishedFolder:
    """An output directory whose commit record and staging files live in a sibling `_sendworth` directory.

    Supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = qualify_path(spark, path)
        parent, _, name = self.path.rpartition("/")
        self._work = f"{parent}/{WORK_FOLDER}/{name}"
        self._pointer = f"{self._work}/record.json"

    def record(self) -> dict[str, Any] | None:
        """Return the latest commit's metadata, first completing any pending renames."""
        commit = read_json_file(self._spark, self._pointer)
        if commit and "staged" in commit:
            self._swap(commit["staged"], commit["displaced"])
        return commit and commit["record"]

    def stage(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` to populate a new staging directory, hidden from readers, and return its name."""
        staged = f"write-{uuid.uuid4().hex}"
        _own_paths.add(f"{self._work}/{staged}")
        write_fn(f"{self._work}/{staged}/new")
        return staged

    def publish(
        self, staged: str, overwrite_dirs: Sequence[str], record: dict[str, Any]
    ) -> None:
        """Commit the staged files, replacing the subdirectories in `overwrite_dirs` (`EVERYTHING` replaces all)."""
        self.record()
        existing = (
            {EVERYTHING, *list_names(self._spark, self.path)}
            if exists(self._spark, self.path)
            else set()
        )
        displaced = sorted(existing.intersection(overwrite_dirs))
        new_dir = f"{self._work}/{staged}/new"
        retained = set() if EVERYTHING in displaced else existing.difference(displaced)
        added = {
            EVERYTHING,
            *list_names(self._spark, new_dir),
            *_list_files_recursively(self._spark, new_dir),
        } - retained
        write_text(
            self._spark,
            self._pointer,
            json.dumps({"record": record, "staged": staged, "displaced": displaced}),
        )
        self._swap(staged, displaced)
        write_text(self._spark, self._pointer, json.dumps({"record": record}))
        self._free(staged, displaced)
        _own_paths.update(f"{self.path}/{name}" for name in added)

    def leftovers(self) -> list[str]:
        """List the staging directories that contain only replaced files or aborted writes."""
        self.record()
        return [
            f"{self._work}/{name}"
            for name in list_names(self._spark, self._work)
            if name.startswith("write-")
        ]

    def _swap(self, staged: str, displaced: Sequence[str]) -> None:
        """Move replaced files out and staged files in. Each step is idempotent, so this is safe to retry."""
        for name in displaced:
            if not exists(
                self._spark, backup_path := f"{self._work}/{staged}/old/{name}"
            ):
                move(self._spark, f"{self.path}/{name}", backup_path)
        self._move_in(f"{self._work}/{staged}/new", self.path)

    def _move_in(self, source: str, target: str) -> None:
        if not exists(self._spark, target):
            move(self._spark, source, target)
            return
        for name in list_names(self._spark, source):
            if name != _MARKER:
                self._move_in(f"{source}/{name}", f"{target}/{name}")

    def _free(self, staged: str, displaced: Sequence[str]) -> None:
        """Delete obsolete files written by the current run, and restore any externally added files."""
        old_dir = f"{self._work}/{staged}/old"
        files = set(_list_files_recursively(self._spark, old_dir) if displaced else ())
        owned = {
            name
            for name in files.union(displaced)
            if f"{self.path}/{name}" in _own_paths
        }
        external = {
            file
            for file in files - owned
            if not file.rpartition("/")[2].startswith((_DATA_FILE, _MARKER))
        }
        for file in external:
            move(self._spark, f"{old_dir}/{file}", f"{self.path}/{file}")
        _own_paths.difference_update(f"{self.path}/{name}" for name in owned)
        if prior_run_paths := files.union(displaced) - owned - external:
            _own_paths.discard(f"{self._work}/{staged}")
        obsolete_dirs = _own_paths.intersection(self.leftovers())
        for path in [
            *obsolete_dirs,
            *(f"{old_dir}/{file}" for file in owned & files if prior_run_paths),
        ]:
            file_system, hadoop_path = resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
        _own_paths.difference_update(obsolete_dirs)


def _list_files_recursively(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of all files under `folder`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    files = []
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        nested_files = (
            _list_files_recursively(spark, f"{folder}/{name}")
            if status.isDirectory()
            else None
        )
        files += (
            [name]
            if nested_files is None
            else [f"{name}/{file}" for file in nested_files]
        )
    return files
