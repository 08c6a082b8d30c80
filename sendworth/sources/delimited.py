"""Export tables as CSV and read them back losslessly.

Each table is a directory of part files, `<table>.csv`, at a fixed path. All tables in an export are fully staged
before any of them replaces its previous version.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sendworth.session import run_concurrently
from sendworth.sources.published import PublishedFolder

# Multiline CSV files are not splittable, so keep each file small enough for a single task to read.
RECORDS_PER_FILE = 1_000_000

# Null is an empty field and an empty string is "". Quotes are escaped by doubling, so backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_delimited(rows: DataFrame, folder: str) -> None:
    """Write `rows` to a new directory as CSV files, each with a header."""
    rows.write.options(
        **_CSV_OPTIONS,
        timestampNTZFormat=_TIME_FORMAT,
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(folder)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by `write_delimited`. A header mismatch or malformed value fails the job."""
    # With the default nullValue, Spark also reads "" as null. A random sentinel keeps the two distinct.
    strict_options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **strict_options).csv(path)


def export_csv_tables(
    spark: SparkSession, output_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Create or replace `<output_dir>/<table>.csv` for each table, leaving the rest of the directory untouched."""

    def write_tables(staging_dir: str) -> None:
        run_concurrently(
            spark,
            *(
                partial(write_delimited, df, f"{staging_dir}/{name}.csv")
                for name, df in tables.items()
            ),
        )

    folder = PublishedFolder(spark, output_dir)
    folder.publish(folder.stage(write_tables), [f"{name}.csv" for name in tables], {})


def read_exported_table(
    spark: SparkSession, output_dir: str, table: str, schema: str
) -> DataFrame:
    """Read an exported table, first completing any publish that was interrupted while moving files."""
    PublishedFolder(spark, output_dir).record()
    return read_delimited(spark, f"{output_dir}/{table}.csv", schema)
