"""Read a few large delimited exports, such as one sheet per year, as one table of raw invoice lines.

Spark's CSV reader streams each file, so a sheet can be of any size. For many small files with differing
schemas, see `invoice_files`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.operators.joins import lookup_join
from sendworth.sources.invoice_files import (
    ENCODING,
    LINE_TYPES,
    CANONICAL_NAMES,
    REQUIRED_COLUMNS,
    assign_file_ids,
    cast_field,
)
from sendworth.sources.tables import require_columns

_CSV_OPTIONS = {"header": True, "encoding": ENCODING, "escape": '"'}
_SOURCE_POSITION_COLUMNS = ("file_path", "file_block_start", "serial")


def read_sheets(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union the sheets, keeping duplicates, and add a `row_no` that increases in export order.

    A sheet is one file or a directory of files with the same schema. Each record may end in LF or CRLF. The read
    fails if a sheet lacks a required column. Files are split across tasks unless the sheet has a quoted field
    containing a line break, in which case each file is read by a single task.
    """
    return reduce(
        DataFrame.unionByName,
        (_read_sheet(spark, path, index) for index, path in enumerate(paths)),
    )


def _read_sheet(spark: SparkSession, path: str, sheet_index: int) -> DataFrame:
    csv_df = spark.read.options(**_CSV_OPTIONS).csv(path, enforceSchema=False)
    indices = {
        CANONICAL_NAMES[name]: index
        for index, name in reversed(list(enumerate(csv_df.columns)))
        if name in CANONICAL_NAMES
    }
    require_columns(indices, REQUIRED_COLUMNS, path)
    names = [f"field_{index}" for index in range(len(csv_df.columns))]
    if _has_multiline_records(spark, path):
        raw_df = _read_multiline_csv(spark, path, names)
    else:
        raw_df = _with_source_position(csv_df).toDF(*names, *_SOURCE_POSITION_COLUMNS)
    fields = (
        (
            cast_field(F.col(names[indices[name]]), dtype)
            if name in indices
            else F.lit(None).cast(dtype)
        ).alias(name)
        for name, dtype in LINE_TYPES.items()
    )
    row_no = F.struct(
        F.lit(sheet_index).alias("sheet"), "file_id", "file_block_start", "serial"
    )
    lines_df = lookup_join(
        raw_df.select(*fields, *_SOURCE_POSITION_COLUMNS),
        assign_file_ids(spark, path),
        ["file_path"],
    )
    return lines_df.select(row_no.alias("row_no"), *LINE_TYPES)


def _with_source_position(df: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("serial")
    return df.select("*", "_metadata.file_path", "_metadata.file_block_start", row_id)


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes, which indicates a multiline record."""
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _read_multiline_csv(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Read LF-terminated records, stripping the CR that a CRLF ending leaves on the last field.

    With line ending auto-detection, the reader would assume the first ending applies to the whole file and rewrite
    line breaks inside fields. A trailing CR that is part of the last field's value is also stripped.
    """
    schema = ", ".join(f"{name} string" for name in names)
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, lineSep="\n"
    )
    trimmed_columns = {}
    for index, name in enumerate(names):
        ends_record = (
            F.endswith(name, F.lit("\r"))
            & F.coalesce(*names[index + 1 :], F.lit(None)).isNull()
        )
        trimmed_columns[name] = F.when(
            ends_record, F.left(name, F.length(name) - 1)
        ).otherwise(F.col(name))
    is_blank = F.col(names[0]).eqNullSafe("\r") & F.coalesce(*names[1:]).isNull()
    return _with_source_position(raw_df).filter(~is_blank).withColumns(trimmed_columns)
