from __future__ import annotations

import csv
import io
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sendworth.enrichment.regrain import roll_up_invoices
from sendworth.sources import invoice_files
from sendworth.sources.delimited import (
    export_csv_tables,
    read_delimited,
    read_exported_table,
    write_delimited,
)
from sendworth.sources.files import compute_fingerprint
from sendworth.sources.invoice_files import (
    HEADER_ALIASES,
    LINE_TYPES,
    CANONICAL_NAMES,
    REQUIRED_COLUMNS,
)
from sendworth.sources.sheets import read_sheets
from sendworth.sources.tables import (
    MissingColumnsError,
    create_local_dataframe,
    read_table,
)
from tests.compare import assert_tables_equal
from tests.helpers import sorted_rows, create_input_df
from tests.odd_tables import DST_GAP_TIME, TABLES, to_csv_bytes

FIRST_EDITION, SECOND_EDITION = (
    {column: aliases[index] for column, aliases in HEADER_ALIASES.items()}
    for index in (0, -1)
)


def parse_in_python(content: bytes) -> list[tuple]:
    header, *records = [
        *csv.reader(io.StringIO(content.decode("latin-1"), newline="")),
        [],
    ]
    columns = [CANONICAL_NAMES.get(name) for name in header]

    def parse_field(record: list[str], name: str):
        text = dict(reversed(list(zip(columns, record)))).get(name, "")
        if LINE_TYPES[name] == "string":
            return text or None
        return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None

    is_valid_header = set(REQUIRED_COLUMNS) <= set(columns)
    return [
        tuple(parse_field(record, name) for name in LINE_TYPES)
        for record in records
        if record and is_valid_header
    ]


def test_parse_lines_matches_python_csv_module(spark):
    long_field_csv = to_csv_bytes(
        [{"invoice": "1", "description": 'x",\n' * 30_000}], FIRST_EDITION
    )
    files = [*TABLES["invoice_files"], (1_000, "long.csv", long_field_csv)]
    expected = [
        (file_id, line_no, *line)
        for file_id, _, content in files
        for line_no, line in enumerate(parse_in_python(content), start=1)
    ]
    assert sorted_rows(
        invoice_files.parse_lines(create_input_df(spark, "invoice_files", files))
    ) == sorted_rows(expected)


def test_file_ids_are_assigned_in_filename_order(spark, tmp_path):
    for name in ("b.csv", "a b.csv", "c%20.csv"):
        (tmp_path / name).write_text(name)
    files_df = invoice_files.read_invoice_folder(spark, str(tmp_path))
    assert sorted_rows(files_df.select("file_id", "file_bytes")) == [
        (1, b"a b.csv"),
        (2, b"b.csv"),
        (3, b"c%20.csv"),
    ]


def test_read_sheets_unions_both_header_formats_in_order(spark, tmp_path):
    lines = TABLES["invoice_lines"]
    partial_header = {
        column: alias
        for column, alias in reversed(SECOND_EDITION.items())
        if column != "stock_code"
    }
    contents = {
        "z.csv": to_csv_bytes(lines[:300], FIRST_EDITION),
        "a.csv": to_csv_bytes(lines[250:], partial_header, "\r\n"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    actual_df = read_sheets(spark, [str(tmp_path / name) for name in contents])
    expected = [
        line for content in contents.values() for line in parse_in_python(content)
    ]
    assert [
        tuple(row) for row in actual_df.orderBy("row_no").drop("row_no").collect()
    ] == expected


@pytest.mark.parametrize("description", ["plain", '"two\r\nlines\nor three"'])
def test_read_sheets_handles_mixed_line_endings_within_and_across_files(
    spark, tmp_path, description
):
    header = "Invoice,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
    countries = ["UK", '"É, É"', ""] * 2
    records = [
        f"{n},{description},1,1/2/2024 3:04,2.5,7,{country}"
        for n, country in enumerate(countries)
    ]
    lines = [header, *records, "", "", "8,short", "9,short"]
    expected = []
    for file_index, endings in enumerate(
        [["\n"], ["\r\n"], ["\r\n", "\n"], ["\n", "\r\n"]]
    ):
        content = "".join(
            line + endings[n % len(endings)] for n, line in enumerate(lines)
        ).encode("latin-1")
        (tmp_path / f"{file_index}.csv").write_bytes(content)
        expected += parse_in_python(content)
    actual_df = read_sheets(spark, [str(tmp_path)])
    assert [
        tuple(row) for row in actual_df.orderBy("row_no").drop("row_no").collect()
    ] == expected


def test_invoice_rollup_is_independent_of_input_partitioning(spark, tmp_path):
    path = tmp_path / "sheet.csv"
    single_line_rows = [
        row
        for row in TABLES["invoice_lines"]
        if not re.search("[\r\n]", "".join(map(str, row.values())))
    ]
    path.write_bytes(
        to_csv_bytes(
            [row | {"description": '½, "quoted"'} for row in single_line_rows],
            FIRST_EDITION,
        )
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    partitioned_df = read_sheets(small_partition_session, [str(path)])
    assert partitioned_df.rdd.getNumPartitions() > 5
    assert_tables_equal(
        roll_up_invoices(partitioned_df),
        roll_up_invoices(read_sheets(spark, [str(path)])),
    )


def test_error_lists_all_missing_columns(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "Invoice,quantity,InvoiceDate,PRICE,Customer ID\n"
    )
    with pytest.raises(MissingColumnsError, match="lacks the columns: country, price$"):
        read_sheets(spark, [str(tmp_path / "sheet.csv")])
    spark.range(1).toDF("row_no").write.parquet(str(tmp_path / "invoice_lines.parquet"))
    with pytest.raises(MissingColumnsError, match="lacks the columns: country, price$"):
        read_table(
            spark,
            str(tmp_path),
            "invoice_lines",
            required=["row_no", "price", "country"],
        )


def test_delimited_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge cases: strings that delimited formats often corrupt.
    strings = [
        None,
        "",
        " ",
        " a ",
        "007",
        "NULL",
        "nan",
        "\\N",
        '"',
        '""',
        'a"b',
        '"a"',
        "a,b",
        "\\",
        '\\"',
        "#a",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "a\n\nb",
        "a\r",
        '",\n"',
        "\x00",
        "\x00a",
        "\ufeff",
        "\u2028",
        "é😀",
        "x" * 20_000,
    ]
    amounts = [None, 0.1 + 0.2, 1e-320, -1.7976931348623157e308, 123456789012.34]
    timestamps = [
        None,
        DST_GAP_TIME,
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    rows = [
        (text, amounts[n % 5], timestamps[n % 4], 2**63 - 1, text)
        for n, text in enumerate(strings)
    ] + [(None,) * 5]
    schema = "first string, amount double, time timestamp_ntz, n bigint, last string"
    write_delimited(
        create_local_dataframe(spark, rows * 2, schema), str(tmp_path / "table")
    )
    assert_tables_equal(
        read_delimited(spark, str(tmp_path / "table"), schema),
        create_local_dataframe(spark, rows * 2, schema),
    )


def test_export_cleans_up_after_previous_failed_export(spark, tmp_path):
    output_dir = tmp_path / "out"
    export_csv_tables(spark, str(output_dir), {"numbers": spark.range(1)})
    (output_dir / "notes.txt").write_text("mine")
    with pytest.raises(PySparkException):
        export_csv_tables(
            spark,
            str(output_dir),
            {
                "numbers": spark.range(2),
                "broken": spark.range(1).filter(F.col("id") / 0 > 1),
            },
        )
    assert (
        read_exported_table(spark, str(output_dir), "numbers", "id bigint").count() == 1
    )
    export_csv_tables(spark, str(output_dir), {"numbers": spark.range(3)})
    assert (
        read_exported_table(spark, str(output_dir), "numbers", "id bigint").count() == 3
    )
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "notes.txt",
        "numbers.csv",
    ]
    assert {file.parent for file in tmp_path.rglob("part-*")} == {
        output_dir / "numbers.csv"
    }


def test_fingerprint_detects_file_changes_without_reading_contents(spark, tmp_path):
    def write_and_fingerprint(**contents: str) -> int:
        for name, text in contents.items():
            (tmp_path / f"{name} [1]%20.parquet").write_text(text)
        return compute_fingerprint(
            spark.read.schema("id bigint").parquet(str(tmp_path))
        )

    # These files are deliberately invalid Parquet, so scanning them would fail.
    assert (
        write_and_fingerprint(a="x")
        == write_and_fingerprint()
        != write_and_fingerprint(a="xy")
        != write_and_fingerprint(b="x")
    )
