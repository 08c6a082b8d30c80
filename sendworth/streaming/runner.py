"""Streaming sources and the shared entry point for starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sendworth.sources.files import exists, is_file, write_text
from sendworth.sources.scratch import scratch_scope
from sendworth.sources.tables import SCHEMAS
from sendworth.sources.warehouse import Warehouse

# Caps the micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `path` using the declared schema of `table`."""
    if is_file(spark, path):
        # File streams require a directory or glob, so wrap a single file name in a glob that matches only that file.
        directory, separator, file_name = path.rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return _build_stream_reader(spark, SCHEMAS[table], files_per_batch).parquet(path)


def read_invoice_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream delimited files from a directory as (file_id, file_name, file_bytes) rows.

    The file ID is a hash of the path, so it is stable across restarts.
    """
    files = (
        _build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
        .format("binaryFile")
        .load(path)
    )
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def start(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch and its batch ID to `apply_batch`.

    `every` is the trigger interval. If it is None, the query processes all available data and stops.

    The checkpoint is stored in the warehouse because its batch IDs must stay in sync with those recorded by the
    tables: with a fresh checkpoint, the tables would skip the first batches as replays. Intermediate results are
    cleaned up after each batch.
    """
    spark = warehouse.spark
    checkpoint = f"{warehouse.root}/_streams/{name}"
    marker_path = f"{checkpoint}.has-run"
    if exists(spark, marker_path) and not exists(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(
            f"the checkpoint {checkpoint} is gone; restore it or start over in a new warehouse"
        )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and not exists(spark, marker_path):
            write_text(spark, marker_path, "")
        with scratch_scope(spark):
            apply_batch(batch_df, batch_id)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(on_batch)
        .start()
    )


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.schema(schema).options(**rate_limit)
