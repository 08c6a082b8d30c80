"""DataFrame helpers for identifying documents, materialising intermediate results and joining results to the input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column
from sendworth.sources.scratch import materialize

# Documents are keyed by id and content hash, so ids may be duplicated or null.
IDENTITY_COLUMNS = ["id", "variant"]
MAX_ID = 2**63 - 1
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

# While materialising a step, send small Arrow batches to Python and delete shuffle files as soon as it finishes.
_STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**23),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Hashes and passages do not benefit from dictionary encoding. Small row groups let many tasks read one file.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**23),
}


def encode_utf8(text: ColumnOrName = "text") -> Column:
    """Encode a text column as UTF-8 bytes. Null becomes an empty byte string."""
    return F.coalesce(column(text).cast("binary"), F.lit(b""))


def identity_columns(*content_cols: str) -> list[Column]:
    """Build the `IDENTITY_COLUMNS` expressions. `content_cols` are the columns besides text that affect the result."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_ID))
    return [
        doc_id.alias("id"),
        F.xxhash64(encode_utf8(), *content_cols).alias("variant"),
    ]


def join_results(
    docs_df: DataFrame, results_df: DataFrame, *content_cols: str
) -> DataFrame:
    """Left-join `results_df`, which has at most one row per identity key, onto `docs_df`. Unmatched rows get nulls.

    Only exact duplicates share a join key, and adaptive query execution splits any skewed partition they cause.
    """
    result_cols = [name for name in results_df.columns if name not in IDENTITY_COLUMNS]
    *join_keys, struct_col = (
        unique_column_name(docs_df, name) for name in [*IDENTITY_COLUMNS, "found"]
    )
    packed_df = results_df.select(*IDENTITY_COLUMNS, F.struct(*result_cols)).toDF(
        *join_keys, struct_col
    )
    joined_df = docs_df.withColumns(
        dict(zip(join_keys, identity_columns(*content_cols)))
    ).join(packed_df, join_keys, "left")
    return joined_df.withColumns(
        {name: F.col(struct_col)[name] for name in result_cols}
    ).drop(*join_keys, struct_col)


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    struct_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, struct_expr)
    return struct_df.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Materialise a step's result in shared scratch storage and delete its shuffle files from the executors."""
    with _step_settings(df.sparkSession):
        return materialize(df, **_WRITE_OPTIONS)


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_STEP_SETTINGS`. With concurrent steps, only the one that changed a setting restores it."""
    previous_settings = {
        name: old_value
        for name, value in _STEP_SETTINGS.items()
        if (old_value := spark.conf.get(name)) != value
    }
    for name in previous_settings:
        spark.conf.set(name, _STEP_SETTINGS[name])
    try:
        yield
    finally:
        for name, old_value in previous_settings.items():
            spark.conf.set(name, old_value)
