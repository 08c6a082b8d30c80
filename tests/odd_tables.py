"""Small input tables covering edge cases. All names, numbers and malformed strings are synthetic test data."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sendworth.sources.invoice_files import ENCODING, HEADER_ALIASES
from sendworth.sources.tables import SCHEMAS, table_path

NAN, INFINITY = float("nan"), float("inf")
# This local time does not exist in New York, the test session's time zone, because it falls in the DST gap.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

SOURCES = ["Arden"] * 8 + ["Brey", "Brey", "arden", " Arden", "Évora", "nan", None]
CURRENCIES = {"Kesh": "KSH", "Lund": "LND", "Mora": "KSH", "Ürn": "ÜRN", "Zed": None}

LOOKUPS = {
    "corridors": [
        ("Arden -> Kesh", "Arden", "Kesh", "KSH", 0.0042, 1.37, 0.0047),
        ("Arden -> Lund", "Arden", "Lund", "LND", 0.0119, 0.5, 0.015),
        ("Arden -> Ürn", "Arden", "Ürn", "ÜRN", 0.0, 2.0, 0.0),
        ("nan -> Zed", None, "Zed", None, 0.005, 1.0, 0.004),
        ("Unused -> Kesh", "Unused", "Kesh", "KSH", 0.01, 1.0, 0.01),
    ],
    "fx_rates": [
        ("KSH", 1150.25, 'today, "fixed"'),
        ("LND", 0.5127, ""),
        ("XXX", 1.0, "today"),
    ],
    "dest_weights": [
        ("*", "Kesh", 1),
        ("*", "Ürn", 1),
        ("*", "Zed", 1),
        ("Arden", "Kesh", 2**62),
        ("Arden", "Lund", 2**62),
        ("Arden", "Mora", 2**61),
        ("Nowhere", "Lund", 7),
    ],
    "country_currency": [
        (country, currency) for country, currency in CURRENCIES.items() if currency
    ],
}


def make_transfer(
    transfer_id: str | None,
    customer_id: str | None,
    timestamp: datetime | None,
    amount: float | None,
    **overrides,
):
    """Build a partial `transfers` or `transfer_feed` row with the columns a test needs."""
    base_row = {
        "transfer_id": transfer_id,
        "customer_id": customer_id,
        "transfer_ts": timestamp,
        "send_amount_gbp": amount,
    }
    return {
        **base_row,
        "corridor": "Arden -> Kesh",
        "dest_currency": "KSH",
        **overrides,
    }


def to_arrow_table(table_name: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Convert rows (partial dicts or complete tuples) to an Arrow table with the input table's declared schema."""
    schema = pa.schema(
        (name, ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, SCHEMAS[table_name].split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write each table as Parquet under `data_dir` and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), table_path(str(data_dir), name))
    return str(data_dir)


def to_csv_bytes(
    rows: Sequence[Mapping], header: Mapping[str, str], line_terminator: str = "\n"
) -> bytes:
    """Serialize rows as CSV bytes. `header` maps each column to write to its header label."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows(
        [header.values(), *([row.get(name) for name in header] for row in rows)]
    )
    return buffer.getvalue().encode(ENCODING, "replace")


def _inject_nulls(row: dict, columns: Sequence[str], rng: random.Random) -> dict:
    return {
        name: None if name in columns and rng.random() < 0.05 else value
        for name, value in row.items()
    }


def _random_transfer(transfer_id: str, timestamp: datetime, rng: random.Random) -> dict:
    customer_id = rng.choice([9, rng.randrange(12), rng.randrange(140)])
    source = rng.choice(SOURCES)
    destination = list(CURRENCIES)[
        (customer_id + (rng.random() < 0.1)) % len(CURRENCIES)
    ]
    amount = rng.choice(
        [
            10.0,
            10.0,
            50.0,
            0.0,
            -12.34,
            *(rng.randrange(90_000) / 100 for _ in range(7)),
        ]
    )
    row = make_transfer(transfer_id, str(customer_id), timestamp, amount) | {
        "source_country": source,
        "dest_country": destination,
        "corridor": f"{source or 'nan'} -> {destination}",
        "send_currency": "GBP",
        "dest_currency": CURRENCIES[destination],
        "fee_gbp": rng.choice([1.5, 1.5, 1.5, 0.0]),
        "total_cost_gbp": round(amount + 1.5, 2),
        "fx_mid_rate": 2.0,
        "fx_spread": 0.01,
        "customer_rate": rng.choice([1.98, 1.98, 2.0]),
        "recipient_amount": round(amount * 1.98, 2),
        "fx_margin_gbp": round(amount * 0.01, 2),
        "n_line_items": 1,
    }
    return _inject_nulls(
        row,
        ["transfer_ts", "dest_country", "dest_currency", "fee_gbp", "fx_mid_rate"],
        rng,
    )


def _generate_transfers(rng: random.Random) -> list[dict]:
    start = datetime(2023, 2, 1)
    noon = datetime(2024, 5, 31, 12)
    half_hour = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    rows = [
        _random_transfer(str(n), start + timedelta(minutes=rng.randrange(10**6)), rng)
        for n in range(330)
    ]
    rows += [*rng.sample(rows, 15), *[rows[0]] * 30]
    rows += [
        row | {"send_amount_gbp": 7.77, "transfer_ts": noon}
        for row in rng.sample(rows, 8)
    ]
    rows += [
        row | {"customer_id": "10", "dest_currency": "LND"}
        for row in rng.sample(rows, 4)
    ]
    edge_cases = [
        *(
            (customer_id, DST_GAP_TIME, 10.0)
            for customer_id in ("", " 9", "09", "é", "\uffff", "😀", 'a,"b"\r\n\\')
        ),
        ("timeless", None, 5.0),
        ("one-off", datetime(2024, 12, 31, 23, 59, 59, 999_999), 77_000.01),
        ("next-year", datetime(2025, 1, 1), 1.0),
        ("refunded", noon, 20_000.0),
        ("refunded", noon, -20_000.0),
        *(
            ("spike", noon + step * microsecond, amount)
            for step, amount in enumerate((9_999.99, 0.01, -9_000.0))
        ),
        *(
            ("dip", noon + step * 9 * half_hour, amount)
            for step, amount in enumerate((-5_000.0, 14e3, 1.0, 999.0))
        ),
        *(
            ("runner", datetime(2024, 2, 29, 23) + step * half_hour, 1.0)
            for step in range(4)
        ),
        *(
            ("too-slow", noon + step * (half_hour + microsecond), 1.0)
            for step in range(3)
        ),
        *(
            ("payday", datetime(2023, month, 31 if month % 2 else 1), 900.0)
            for month in range(2, 9)
        ),
    ]
    return rows + [make_transfer(f"S{n}", *row) for n, row in enumerate(edge_cases)]


def _generate_feed(transfers: list[dict], rng: random.Random) -> list[dict]:
    start = datetime(2025, 3, 9)
    week = timedelta(hours=168)
    versions = [
        _random_transfer(f"N{rng.randrange(50)}", start + timedelta(hours=n), rng)
        for n in range(90)
    ]
    versions += [row | {"send_amount_gbp": 3.21} for row in rng.sample(transfers, 20)]
    versions += [
        row | {"customer_id": "9", "transfer_ts": start}
        for row in rng.sample(transfers, 30)
    ]
    versions += [
        row | {"customer_id": "8"}
        for row in transfers
        if row["customer_id"] in ("one-off", "timeless")
    ]
    rng.shuffle(versions)
    rows = []
    for index, version in enumerate(versions):
        delay = rng.choice(
            [timedelta(), timedelta(), -week, week, week + timedelta(microseconds=1)]
        )
        event = version | {
            "feed_id": index * 3 - 20,
            "arrived_at": (version["transfer_ts"] or start) + delay,
        }
        rows.append(
            _inject_nulls(
                event,
                ["transfer_id", "customer_id", "corridor", "send_amount_gbp"],
                rng,
            )
        )
    return rows + rng.choices(rows, k=40)


def _generate_invoice_lines(rng: random.Random) -> list[dict]:
    invalid_dates = [
        "",
        "unknown",
        "2023-02-29 10:00:00",
        "2/30/2024 1:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        " 1/2/2024 3:04",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        "1/2/24 3:04",
        "2024-1-01 10:00:00",
        "2024-01-01 10:00:60",
    ]
    edge_cases = {
        "invoice": [None, "nan", " C1", "A7"],
        "stock_code": [None, "a"],
        "quantity": [None, 0, -3],
        "invoice_date": [None, str(DST_GAP_TIME), "02/29/2024 00:00", *invalid_dates],
        "price": [None, NAN, INFINITY, 0.0, -1.0, 0.001],
        "customer_id": [None, NAN, 2.0**53, *(float(n) for n in range(40))],
        "country": SOURCES[-6:],
    }
    rows = []
    for invoice_no in range(150):
        timestamp = datetime(2024, 1, 1) + timedelta(
            days=rng.randrange(9), hours=rng.randrange(3)
        )
        prefix = rng.choice(["", "", "", "", "", "C", "c"])
        invoice_header = {
            "invoice": f"{prefix}{invoice_no}",
            "invoice_date": rng.choice(
                [
                    str(timestamp),
                    f"{timestamp.month}/{timestamp.day}/{timestamp.year} {timestamp.hour}:00",
                ]
            ),
            "customer_id": float(rng.choice([9, rng.randrange(60), rng.randrange(60)])),
            "country": rng.choice(SOURCES),
        }
        for _ in range(rng.randrange(1, 7)):
            line = invoice_header | {
                "stock_code": rng.choice("AB"),
                "description": rng.choice(
                    [None, " plain ", 'a "b", c\\', "two\r\nlines\n\nand ½"]
                ),
                "quantity": rng.randrange(1, 4) * (-1 if prefix else 1),
                "price": rng.choice([0.125, 1.005, 2.675]),
            }
            rows.append(
                line
                | {
                    name: rng.choice(values)
                    for name, values in edge_cases.items()
                    if rng.random() < 0.06
                }
            )
    rows += rng.choices(rows, k=25)
    base_sale = {"invoice_date": "1/1/2024 0:00", "quantity": 1, "price": 1.0}
    rows += [
        base_sale | {"invoice": f"D{n}", "customer_id": 1.0, "invoice_date": text}
        for n, text in enumerate(invalid_dates)
    ]
    linked_customer_ids = rng.sample(range(990, 1010), 20)
    rows += [
        base_sale
        | {"invoice": f"L{n}", "customer_id": float(linked_customer_ids[n + offset])}
        for n in range(19)
        for offset in (0, 1)
    ]
    return [
        row | {"row_no": row_no}
        for row, row_no in zip(rows, rng.sample(range(-5, 5_000), len(rows)))
    ]


def _generate_invoice_files(lines: list[dict]) -> list[tuple]:
    primary_header, alternate_header = (
        {column: aliases[index] for column, aliases in HEADER_ALIASES.items()}
        for index in (0, -1)
    )
    header = b"Invoice,Quantity,InvoiceDate,Price,Customer ID,Country"
    contents = [
        to_csv_bytes(lines[:100], primary_header),
        to_csv_bytes(lines[100:200], dict(reversed(alternate_header.items())), "\r\n"),
        to_csv_bytes(
            lines[200:300],
            {
                "extra": "Note, if any",
                **{name: name for name in primary_header if name != "description"},
            },
        ),
        to_csv_bytes(lines[:100], primary_header),
        to_csv_bytes(
            lines[300:310], primary_header | {"country": "COUNTRY", "price": " Price"}
        ),
        b"",
        b"\n" + header,
        header,
        header
        + b',UnitPrice\r\n\r\n7,2,1/2/2024 3:04,1.5,12345.0,"",99,surplus\n\n7,1\n,\n""\n8,two,x,1e3,+5,\xc9',
        b'"Invoice","Quantity","InvoiceDate","Price","Customer ID","Country"\n"7","0.5","1/2/2024 3:04","3",12345.9,B',
    ]
    return [
        (n * 7 - 7, f"export_{n % 3}.csv", content)
        for n, content in enumerate(contents)
    ]


def _generate_tables() -> dict[str, list]:
    rng = random.Random(7)
    transfers = _generate_transfers(rng)
    lines = _generate_invoice_lines(rng)
    fact_tables = {
        "transfers": transfers,
        "transfer_feed": _generate_feed(transfers, rng),
        "invoice_lines": lines,
    }
    return {**fact_tables, "invoice_files": _generate_invoice_files(lines), **LOOKUPS}


TABLES = _generate_tables()
