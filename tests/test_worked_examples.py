"""Test the report and audit jobs against hand-calculated results on small synthetic datasets.

sender  volume  transfers  last day  scores  segment
a          600          3     3 Jan   5 5 5  Champions
b          200          2     2 Jan   3 4 4  Loyal
c          120  1 (twice)     1 Dec   1 1 3  At Risk
d           50          1     2 Jan   4 2 2  Regular
e           30          1    31 Dec   2 3 1  At Risk
"""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

import pytest

from sendworth.jobs import JOBS
from tests.helpers import sorted_rows
from tests.odd_tables import make_transfer, write_tables

KESH, LUND = "Arden -> Kesh", "Arden -> Lund"
DEC_1, DEC_31, JAN_1, JAN_2, JAN_3 = (
    date(2023, 12, 1),
    date(2023, 12, 31),
    *(date(2024, 1, day) for day in (1, 2, 3)),
)
TO_LUND = {"corridor": LUND, "dest_country": "Lund", "dest_currency": "LND"}


def sent(
    number: int,
    sender: str | None,
    day: date,
    amount: float,
    fee: float | None = None,
    **overrides,
) -> dict:
    defaults = {
        "source_country": "Arden",
        "dest_country": "Kesh",
        "fee_gbp": fee,
        "recipient_amount": 2.0 * amount,
    }
    return make_transfer(
        str(number),
        sender,
        datetime(day.year, day.month, day.day, 12),
        amount,
        **defaults | overrides,
    )


def line(
    row_no: int,
    invoice: str,
    sender: float,
    quantity: int,
    minute: int,
    price: float,
    country="Arden",
) -> tuple:
    return (
        row_no,
        invoice,
        "S1",
        None,
        quantity,
        f"2024-01-05 10:{minute:02d}:00",
        price,
        sender,
        country,
    )


FIVE_SENDERS = {
    "transfers": [
        sent(1, "a", DEC_1, 100, 1.0, total_cost_gbp=105.0),
        sent(2, "a", JAN_1, 200, 2.0, fx_margin_gbp=4.0),
        sent(3, "a", JAN_3, 300, 3.0, **TO_LUND),
        sent(4, "b", JAN_1, 50, 0.5),
        sent(5, "b", JAN_2, 150, 1.5, fx_mid_rate=2.0),
        *[sent(6, "c", DEC_1, 60, 1.0)] * 2,
        sent(7, "d", JAN_2, 50, **TO_LUND, source_country="Brey"),
        sent(8, "e", DEC_31, 30, 1.5),
    ],
    "transfer_feed": [
        sent(9, "a", JAN_3, 10, feed_id=1),
        *[sent(9, "a", JAN_3, 100, feed_id=2)] * 2,
        *[sent(10, None, JAN_3, 10, feed_id=3, corridor=None)] * 2,
    ],
    "invoice_lines": [
        line(1, "100", 7.0, 2, 0, 5.0),
        line(2, "100", 7.0, 2, 0, 5.0),
        line(3, "100", 8.0, 3, 0, 4.0, "Brey"),
        line(4, "C101", 7.0, -2, 2, 5.0),
        line(5, "C102", 9.0, -1, 3, 5.0),
    ],
    "corridors": [
        (f"{source} -> Kesh", source, "Kesh", "KSH", 0.01, 1.0, 0.0)
        for source in ("Arden", "Brey")
    ],
    "fx_rates": [("KSH", 2.0, "today"), ("XXX", 1.0, "today")],
    "dest_weights": [("Arden", "Kesh", 3), ("Arden", "Lund", 1), ("*", "Kesh", 1)],
}

# One sender churns after four large transfers two days apart; the other sends on the 25th for 17 months.
SENDER_BEHAVIOUR_TABLES = {
    "transfers": [
        *(
            sent(n, "gone", date(2023, 1, 1 + 2 * n), amount)
            for n, amount in enumerate([18, 19, 111, 112])
        ),
        *(
            sent(10 + n, "monthly", date(2023 + n // 12, 1 + n % 12, 25), 1 + n)
            for n in range(17)
        ),
    ]
}


class Example(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"
    tables: str = "five"


EXAMPLES = {
    "duplicate_transfers": Example("*", [("6", 2, 1, 1, 120.0, 60.0)]),
    "repeated_lines_report": Example("*", [(1, 2, "100", 2, 10.0)]),
    "invoice_conflicts": Example("*", [("100", 3, 2, 2, "7", "Arden")]),
    "orphan_references": Example(
        "*",
        [
            ("unknown_corridor", LUND, 2, 350.0),
            ("unknown_currency", "LND", 2, 350.0),
            ("unused_corridor", "Brey -> Kesh", 0, 0.0),
            ("unused_currency", "XXX", 0, 0.0),
        ],
    ),
    "pricing_audit": Example(
        "*", [("1", "total_cost_gbp", 105.0, 101.0), ("4", "fee_gbp", 0.5, 1.0)]
    ),
    "sender_destination_conflicts": Example("*", [("a", 2, 2, "LND", "KSH")]),
    "amount_outliers": Example(
        "send_amount_gbp median_gbp mad_gbp", [(112.0, 11.0, 5.0)], tables="habits"
    ),
    "destination_mix_check": Example(
        "*",
        [("Arden", "Kesh", 4, 100.0, 75.0), ("Arden", "Lund", 0, 0.0, 25.0)]
        + [("*", "Kesh", 0, 0.0, 100.0), ("*", "Lund", 1, 100.0, 0.0)],
    ),
    # Lund's ranks (2.5 and 9) exceed its expected rank sum by 1.5. Two ties cut the total sum of squares from 60 to 59.
    "corridor_amount_independence": Example(
        "n_transfers n_corridors effect_size", [(9, 2, (2.25 / 2 + 2.25 / 7) / 59)]
    ),
    "quarantine_feed": Example(
        "feed_id failed_columns n_copies", [(3, "corridor,customer_id", 2)]
    ),
    "feed_drift": Example(
        "*",
        [
            (KESH, 7, 1, 700 / 9, 100.0, 4 / 7),
            (LUND, 2, 0, 200 / 9, 0.0, None),
            (None, 9, 1, 100.0, 100.0, 5 / 9),
        ],
    ),
    "profile_report": Example("*", [(5, 2.0, 2.6, 3, 40.0, 60.0, 0, 8, 1, 0, 1.0)]),
    "top_corridors": Example("*", [(1, KESH, 7, 60.0), (2, LUND, 2, 175.0)]),
    "dashboard_refresh": Example("*", [(5, 1000.0, 60.0, 1, 0, 20.0, 60.0)]),
    "preview_model": Example(
        "customer_id r_score f_score m_score",
        [
            ("a", 5, 5, 5),
            ("b", 3, 4, 4),
            ("c", 1, 1, 3),
            ("d", 4, 2, 2),
            ("e", 2, 3, 1),
        ],
    ),
    "segment_value_summary": Example(
        "*",
        [("Champions", 1, 1, 600.0, 20.0, 60.0), ("Loyal", 1, 0, 200.0, 20.0, 20.0)]
        + [("At Risk", 2, 0, 150.0, 40.0, 15.0), ("Regular", 1, 0, 50.0, 20.0, 5.0)],
    ),
    "high_value_senders": Example(
        "*", [("a", 1, 600.0, 3, 0, "LND", "Champions", False)]
    ),
    "single_transfer_outliers": Example(
        "*", [("c", "6", 120.0, 2, DEC_1, KESH)], tables="small_senders"
    ),
    "split_score_ties": Example(
        "*",
        [("recency_days", 1.0, score, 1, 2) for score in (3, 4)]
        + [("frequency", 1.0, n, 1, 3) for n in (1, 2, 3)],
    ),
    "transfers_per_sender": Example(
        "frequency n_senders total_volume_gbp",
        [(1, 3, 200.0), (2, 1, 200.0), (3, 1, 600.0)],
    ),
    "repricing_by_segment": Example(
        "*",
        [
            ("Champions", 1, 0, 3.0, 3.0, 0.0),
            ("Loyal", 1, 1, 2.0, 2.5, 25.0),
            ("At Risk", 2, 0, 3.5, 3.0, -100 / 7),
        ],
    ),
    "least_fee_effect": Example("*", [(KESH, 100.0, 7, 4, 2.0, 2.0)]),
    "segment_currency_cube": Example(
        "dest_currency month_start n_transfers n_senders total_volume_gbp",
        [
            ("KSH", None, 7, 4, 650.0),
            ("LND", None, 2, 2, 350.0),
            (None, None, 9, 5, 1000.0),
        ]
        + [(None, DEC_1, 4, 3, 250.0), (None, JAN_1, 5, 3, 750.0)],
        where="rolled_up > 4",
    ),
    "rfm_tie_safe_scores": Example(
        "*",
        [
            ("a", 5, 5, 5, "Champions"),
            ("b", 3, 4, 4, "Loyal"),
            ("c", 1, 1, 3, "At Risk"),
        ]
        + [("d", 3, 1, 2, "Regular"), ("e", 2, 1, 1, "Hibernating")],
    ),
    "rfm_by_source_country": Example(
        "*",
        [
            ("a", "Arden", 4, 4, 4, True, "Champions"),
            ("d", "Brey", 1, 1, 1, True, "Hibernating"),
        ],
        "is_high_value_top_decile",
    ),
    "rfm_snapshots": Example(
        "customer_id recency_days monetary_gbp r_score f_score m_score rfm_segment",
        [("a", 30, 100.0, 1, 1, 2, "Hibernating"), ("c", 30, 120.0, 2, 2, 3, "At Risk")]
        + [("e", 0, 30.0, 3, 3, 1, "Regular")],
        where="year(as_of) = 2023",
    ),
    "segment_migration": Example(
        "*",
        [
            ("Hibernating", "Champions", 1, 100.0, 500.0),
            ("At Risk", "At Risk", 1, 100.0, 0.0),
        ]
        + [
            ("Regular", "At Risk", 1, 100.0, 0.0),
            ("New", "Loyal", 1, 50.0, 200.0),
            ("New", "Regular", 1, 50.0, 50.0),
        ],
    ),
    "customer_volume_rank": Example(
        "*",
        [("a", 600.0, 1, 1, 0.0, 60.0), ("b", 200.0, 2, 2, 0.25, 80.0)],
        "volume_rank < 3",
    ),
    "lorenz_curve": Example(
        "*",
        [
            (19, 0, 0.0, 0.0, 0.516),
            (40, 2, 80.0, 8.0, 0.516),
            (99, 4, 400.0, 40.0, 0.516),
        ],
        "customer_pct in (19, 40, 99)",
    ),
    "monthly_concentration": Example(
        "*", [(DEC_1, 3, 250.0, *[48.0] * 3), (JAN_1, 3, 750.0, *[66.7] * 3)]
    ),
    "cohort_retention": Example(
        "*",
        [
            (DEC_1, 0, 3, 3, 100.0, 250.0),
            (DEC_1, 1, 3, 1, 100 / 3, 500.0),
            (JAN_1, 0, 2, 2, 100.0, 250.0),
        ],
    ),
    "time_to_second_transfer": Example(
        "*",
        [
            (1, 5, 1, 1, 20.0),
            (3, 3, 0, 1, 20.0),
            (31, 2, 1, 0, 60.0),
            (33, 1, 0, 1, 60.0),
        ],
    ),
    "volume_bridge": Example(
        "*",
        [
            (DEC_1, 0.0, 250.0, 0.0, 0.0, 0.0, 0.0, 250.0),
            (JAN_1, 250.0, 250.0, 0.0, 400.0, 0.0, 150.0, 750.0),
        ],
    ),
    "overdue_high_value_senders": Example(
        "*", [("gone", 260.0, 4, 2.0, 504)], tables="habits"
    ),
    "payday_senders": Example("*", [("monthly", 25, 17, 17)], tables="habits"),
    "corridor_sender_dependence": Example(
        "*",
        [
            (KESH, 4, 650.0, "a", 600 / 13, 145_300 / 650**2, 2),
            (LUND, 2, 350.0, "a", 600 / 7, 37 / 49, 1),
        ],
    ),
    "corridor_revenue": Example(
        "*",
        [
            (KESH, DEC_1, 4, 250.0, 4.5, 0.0, 4.5, None, 1.8),
            (KESH, JAN_1, 3, 400.0, 4.0, 4.0, 8.0, 3.5, 2.0),
            (LUND, JAN_1, 2, 350.0, 3.0, 0.0, 3.0, None, 6 / 7),
        ],
    ),
    "corridor_velocity": Example(
        "*", [(KESH, JAN_2, 4, 3, 430.0, 0.0, None)], "transfers_7d = 4"
    ),
    # The 95th percentile over 34 days is interpolated 35% of the way from the third- to the second-largest payout.
    "currency_funding_need": Example(
        "*",
        [
            ("KSH", 34, 1300 / 34, 349.0, 500.0, JAN_1),
            ("LND", 34, 700 / 34, 35.0, 600.0, JAN_3),
        ],
    ),
    "seasonality_per_calendar_day": Example(
        "*",
        [(1, 2, 5, 2.5, 235.0, 2.5 * 34 / 9), (4, 1, 0, 0.0, 0.0, 0.0)],
        "day_of_month in (1, 4)",
    ),
    "match_cancellations": Example(
        "*", [(4, "C101", 2, 120, True), (5, "C102", None, None, None)]
    ),
    "net_customer_value": Example(
        "*", [("7", 20.0, 10.0, 10.0, True, False), ("8", 12.0, 0.0, 12.0, False, True)]
    ),
}


@pytest.fixture(scope="module")
def results(spark, pool, tmp_path_factory):
    datasets = {
        "five": FIVE_SENDERS,
        "habits": SENDER_BEHAVIOUR_TABLES,
        "small_senders": {"transfers": FIVE_SENDERS["transfers"][5:]},
    }
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), tables)
        for name, tables in datasets.items()
    }

    def run_job(job: str, example: Example) -> list:
        return (
            JOBS[job](spark, data_dirs[example.tables])
            .filter(example.where)
            .select(example.columns.split())
            .collect()
        )

    return {
        job: pool.submit(run_job, job, example) for job, example in EXAMPLES.items()
    }


def round_rows(rows: list) -> list[tuple]:
    return sorted_rows(
        [
            [round(value, 9) if isinstance(value, float) else value for value in row]
            for row in rows
        ]
    )


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_expected_rows(results, job):
    assert round_rows(results[job].result()) == round_rows(EXAMPLES[job].rows)
