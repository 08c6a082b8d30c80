from __future__ import annotations

import re

from sendworth.quality import line_audits
from tests.helpers import sorted_rows, create_input_df


def line(row_no: int, invoice: str | None, price: float | None = 2.0) -> tuple:
    """Return a synthetic invoice line."""
    return (
        row_no,
        invoice,
        "1",
        None,
        3,
        "2024-01-01 00:00:00",
        price,
        None,
        "Aldermark",
    )


def test_shuffle_partitions_scale_with_line_count(spark, monkeypatch, capsys):
    def get_partition_counts(n_lines: int) -> list[str]:
        lines_df = create_input_df(
            spark, "invoice_lines", [line(n, str(n)) for n in range(n_lines)]
        )
        line_audits.find_duplicate_lines(lines_df).explain()
        return re.findall(
            r"partial_count.*\n.*Exchange hashpartitioning\(.*, (\d+)\)",
            capsys.readouterr().out,
        )

    monkeypatch.setattr(line_audits, "LINES_PER_TASK", 100, raising=False)
    assert (get_partition_counts(1_000), get_partition_counts(3_000)) == (
        ["10"],
        ["30"],
    )


def test_large_and_small_duplicate_groups_are_each_reported_once(session):
    prices = [0.0, -0.0, float("nan"), -float("nan"), None, None]
    lines = [line(n, None if n % 2 else str(n)) for n in range(4_000)]
    lines += [line(n, "odd", price) for n, price in enumerate(prices, 5_000)]
    assert sorted_rows(
        line_audits.find_duplicate_lines(
            create_input_df(session, "invoice_lines", lines)
        )
    ) == [
        (1, 3_999, None, 2_000, 11_994.0),
        (5_000, 5_001, "odd", 2, 0.0),
        (5_002, 5_003, "odd", 2, None),
        (5_004, 5_005, "odd", 2, None),
    ]
