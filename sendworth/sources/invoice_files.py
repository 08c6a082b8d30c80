"""Parse delimited invoice exports into typed invoice lines.

Each file has its own header, which may use either version of the column names, in any order, with extra or
missing columns. Spark's CSV reader assumes one schema for all files and does not number records, so the files are
loaded as rows of (file_id, file_name, file_bytes) and parsed with regular expressions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.functions.money import to_wide_decimal
from sendworth.operators.joins import lookup_join
from sendworth.operators.ranking import with_position

ENCODING = "ISO-8859-1"

# Column types of a raw invoice line, and the header names used by the two export versions.
LINE_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "double",
    "invoice_date": "string",
    "price": "double",
    "customer_id": "double",
    "country": "string",
}
HEADER_ALIASES = {
    "invoice": ("InvoiceNo", "Invoice"),
    "stock_code": ("StockCode",),
    "description": ("Description",),
    "quantity": ("Quantity",),
    "invoice_date": ("InvoiceDate",),
    "price": ("UnitPrice", "Price"),
    "customer_id": ("CustomerID", "Customer ID"),
    "country": ("Country",),
}
CANONICAL_NAMES = {
    name: canonical
    for canonical, aliases in HEADER_ALIASES.items()
    for name in (canonical, *aliases)
}
REQUIRED_COLUMNS = (
    "country",
    "customer_id",
    "invoice",
    "invoice_date",
    "price",
    "quantity",
)

# Exceeds the number of records that fit in the largest binary value.
_RECORDS_PER_FILE = 2**31

# All quantifiers are possessive: they never backtrack, so long fields cannot overflow the stack.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_FIRST_LINE_PATTERN = r"\A(?:[^\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"\n({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def assign_file_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_path` of each file at a path, directory or glob, with a `file_id` assigned in path order."""
    paths_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return with_position(paths_df, [F.col("file_path")]).select(
        "file_path", F.col("position").alias("file_id")
    )


def read_invoice_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path, directory or glob as (file_id, file_name, file_bytes), numbered in path order."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "path", "content")
    )
    return lookup_join(files_df, assign_file_ids(spark, path), ["file_path"]).select(
        "file_id",
        F.col("path").alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def check_headers(files_df: DataFrame) -> DataFrame:
    """Report whether each file has all required columns, and list any that are missing."""
    checked = files_df.withColumn(
        "missing_columns", F.array_join(_missing_columns(), ",")
    )
    return checked.select(
        "file_id",
        "file_name",
        (F.col("missing_columns") == "").alias("accepted"),
        "missing_columns",
    )


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the files that lack a required column, with their contents and the missing column names."""
    checked = files_df.withColumn(
        "missing_columns", F.array_join(_missing_columns(), ",")
    )
    return checked.filter(F.col("missing_columns") != "")


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each accepted file into one typed row per record, numbered from 1 within the file.

    Empty lines are skipped and extra fields are ignored. Empty or missing fields become null, as do numeric
    fields that are not plain decimals. Text is preserved as is.
    """
    text = F.decode("file_bytes", ENCODING)
    accepted_df = files_df.filter(F.size(_missing_columns()) == 0).withColumn(
        "header", _parse_header()
    )
    column_positions = [
        F.array_position("header", name).cast("int").alias(f"{name}_at")
        for name in LINE_TYPES
    ]
    records = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), "")
    return (
        accepted_df.select("file_id", "file_bytes", *column_positions)
        .select("*", F.posexplode(records).alias("index", "record"))
        .withColumn("fields", _split_record(F.col("record")))
        .select(
            "file_id",
            (F.col("index") + 1).cast("bigint").alias("record_no"),
            *(
                _unquote(F.get("fields", F.col(f"{name}_at") - 1)).alias(name)
                for name in LINE_TYPES
            ),
        )
        .withColumns(
            {name: cast_field(F.col(name), dtype) for name, dtype in LINE_TYPES.items()}
        )
    )


def assign_row_numbers(lines_df: DataFrame) -> DataFrame:
    """Add the `row_no` that the rollup expects, treating the files as a single export in order of receipt."""
    return lines_df.withColumn(
        "row_no", to_wide_decimal("file_id") * _RECORDS_PER_FILE + F.col("record_no")
    )


def cast_field(text: Column, dtype: str) -> Column:
    """Cast a field to string or double, returning null for empty text or a number that is not a plain decimal."""
    return (
        F.when(text != "", text)
        if dtype == "string"
        else F.when(text.rlike(_DECIMAL_PATTERN), text.cast(dtype))
    )


def _parse_header() -> Column:
    """Parse a file's header into canonical column names, with null for unknown columns."""
    name_map = F.map_from_arrays(
        F.lit(list(CANONICAL_NAMES)), F.lit(list(CANONICAL_NAMES.values()))
    )
    first_line = F.regexp_extract(
        F.decode("file_bytes", ENCODING), _FIRST_LINE_PATTERN, 0
    )
    return F.transform(
        _split_record(first_line),
        lambda name: F.try_element_at(name_map, _unquote(name)),
    )


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(REQUIRED_COLUMNS)), _parse_header())


def _split_record(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
