"""Unit tests for the business rules, using inputs small enough to verify by hand."""

from __future__ import annotations

import itertools
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sendworth.enrichment import cleaning, lookups, pricing, regrain, routing, tariffs
from sendworth.models import concentration, rfm, seasonality
from sendworth.models.staging import stage
from sendworth.operators.distribution import value_distribution
from sendworth.quality import checks
from sendworth.quality.reconciliation import reconcile
from sendworth.sources.tables import create_local_dataframe
from tests.helpers import sorted_rows, create_input_df
from tests.odd_tables import LOOKUPS, NAN, make_transfer

SALE = {
    "invoice": "1",
    "quantity": 3,
    "price": 0.125,
    "customer_id": 12346.0,
    "invoice_date": "1/2/2024 3:04",
}


def make_sale_lines(spark, *overrides: dict):
    return create_input_df(
        spark,
        "invoice_lines",
        [SALE | {"row_no": n} | fields for n, fields in enumerate(overrides)],
    )


def test_line_is_dropped_by_first_failing_rule(spark):
    cases = [
        ({}, "kept"),
        ({"invoice": None}, "kept"),
        ({"invoice": " C1"}, "kept"),
        ({"customer_id": NAN, "invoice": "C1"}, "no_customer"),
        ({"invoice": "c2", "quantity": -1}, "cancellation"),
        ({"price": NAN, "invoice_date": None}, "not_positive"),
        ({"quantity": -1, "price": -1.0}, "not_positive"),
        ({"invoice_date": "2/30/2024 3:04"}, "bad_date"),
    ]
    lines_df = make_sale_lines(spark, *(overrides for overrides, _ in cases))
    assert [row.outcome for row in cleaning.label_outcomes(lines_df).collect()] == [
        outcome for _, outcome in cases
    ]
    valid_df = cleaning.filter_valid_lines(lines_df).select(
        "invoice", "customer_id", "line_amount_gbp"
    )
    assert cleaning.count_lines(lines_df) == {"read": 8, "kept": 3, "dropped": 5}
    assert sorted_rows(valid_df) == [
        (invoice, "12346", 0.38) for invoice in (" C1", "1", "nan")
    ]


def test_invoice_rollup_uses_first_customer_and_country_and_earliest_timestamp(spark):
    lines_df = make_sale_lines(
        spark,
        {"customer_id": 1.0, "country": "Dropped", "quantity": 0},
        {"customer_id": 9.0},
        {"customer_id": 2.0, "country": "Brey"},
        {"country": "Arden", "invoice_date": "2024-01-01 00:00:00"},
    )
    assert sorted_rows(regrain.roll_up_invoices(lines_df)) == [
        ("1", "9", datetime(2024, 1, 1), "Brey", 1.14, 3)
    ]


def test_corridor_tariffs_are_deterministic(spark):
    expected = [
        ("France -> Portugal", 0.006, 1.61, 0.0129),
        ("United Kingdom -> India", 0.0042, 1.37, 0.0047),
        ("United Kingdom -> Nigeria", 0.0095, 0.81, 0.0051),
    ]
    transfers_df = create_input_df(
        spark, "transfers", [{"corridor": corridor} for corridor, *_ in expected * 2]
    )
    assert (
        sorted_rows(
            tariffs.build_corridor_dimension(transfers_df).select(
                "corridor", *tariffs.TARIFF_RANGES
            )
        )
        == expected
    )


@pytest.mark.parametrize("country", ["Germany", "Atlantis"])
def test_sampled_destinations_match_weights(spark, country):
    num_senders = 20_000
    tables = lookups.Lookups.illustrative(spark)
    transfers_df = spark.range(num_senders).select(
        F.col("id").cast("string"), "id", F.lit(0), F.lit(country)
    )
    transfers_df = transfers_df.toDF(
        "customer_id", "transfer_id", "transfer_ts", "source_country"
    )
    sampled = routing.sample_destinations(
        transfers_df, tables.dest_weights, tables.country_currency
    ).toArrow()
    shares = {
        name: n / num_senders
        for name, n in Counter(sampled["dest_country"].to_pylist()).items()
    }
    expected = lookups.DESTINATION_SHARES.get(
        country, lookups.DESTINATION_SHARES[routing.FALLBACK_SOURCE]
    )
    assert shares == pytest.approx(expected, abs=0.01)
    assert set(sampled["dest_currency"].to_pylist()) <= set(lookups.MID_RATES)


def test_pricing_uses_rounded_intermediates_and_propagates_nulls(spark):
    rows = [
        make_transfer("least fee", "1", None, 10.0),
        make_transfer("no rate", "1", None, 1_000.0, dest_currency=None),
        make_transfer("no tariff", "1", None, 10.0, corridor="Unlisted"),
    ]
    dimensions = (
        create_input_df(spark, name, LOOKUPS[name])
        for name in ("corridors", "fx_rates")
    )
    priced_df = pricing.price(create_input_df(spark, "transfers", rows), *dimensions)
    assert sorted_rows(
        priced_df.select("transfer_id", "fx_mid_rate", *pricing.PRICE_COLUMNS)
    ) == [
        ("least fee", 1150.25, 1144.843825, 1.37, 11.37, 11448.44, 0.05),
        ("no rate", None, None, 4.2, 1004.2, None, 4.7),
        ("no tariff", 1150.25, None, None, None, None, None),
    ]


def test_rfm_segments_for_all_score_combinations(spark):
    scores_df = create_local_dataframe(
        spark,
        itertools.product(range(1, 6), repeat=3),
        "r_score int, f_score int, m_score int",
    )
    segments = {
        row[:3]: row[3] for row in scores_df.select("*", rfm.rfm_segment()).collect()
    }
    assert Counter(segments.values()) == {
        "Champions": 8,
        "Loyal": 72,
        "At Risk": 10,
        "Hibernating": 8,
        "Regular": 27,
    }
    assert [
        segments[scores]
        for scores in [(4, 4, 4), (1, 1, 5), (2, 3, 1), (2, 2, 2), (3, 3, 3)]
    ] == [*rfm.SEGMENTS]


def test_concentration_includes_ties_but_top_decile_share_splits_them(spark):
    volumes_df = create_local_dataframe(
        spark, zip([500] * 3 + [100] * 17), "volume bigint"
    )
    assert sorted_rows(concentration.volume_concentration(volumes_df)) == [
        (20, 32.0, 46.9, 46.9, 46.9)
    ]
    top_decile_df = value_distribution(volumes_df, "volume", descending=True).agg(
        concentration.top_decile_share()
    )
    assert sorted_rows(top_decile_df) == [(31.25,)]


@pytest.mark.parametrize(
    ("volumes", "expected"),
    [([7], (1, 0.07, *[100.0] * 3)), ([5, -5], (2, 0.0, *[None] * 3))],
)
def test_concentration_handles_single_customer_and_zero_volume(
    spark, volumes, expected
):
    assert sorted_rows(
        concentration.volume_concentration(
            create_local_dataframe(spark, zip(volumes), "volume bigint")
        )
    ) == [expected]


def test_seasonality_marts_label_weekday_and_round_half_away_from_zero(spark):
    rows = [
        make_transfer("1", "1", datetime(2011, 12, 4, 23, 59), amount)
        for amount in (-1.0, -1.01)
    ]
    daily_df = seasonality.daily_totals(
        stage(create_input_df(spark, "transfers", rows))
    )
    assert sorted_rows(seasonality.by_weekday(daily_df)) == [
        (7, "7-Sunday", True, 2, -2.01)
    ]
    assert sorted_rows(seasonality.by_day_of_month(daily_df)) == [(4, 2, -2.01, -1.01)]


def test_data_quality_checks_report_failure_counts(spark):
    df = create_local_dataframe(
        spark, zip([None, None, 0, 1, 1, 1, 5, 6, 6, 6]), "x int"
    )
    suite = [
        checks.NotNull("x"),
        checks.Unique("x"),
        checks.AcceptedRange("x", 1, 5),
        checks.AcceptedValues("x", [0, 1, 5]),
    ]
    report = checks.CheckReport.of(checks.run_checks({"t": df}, {"t": suite}))
    failures = {result.test: result.failures for result in report.results}
    assert failures == {
        "not_null": 2,
        "unique": 2,
        "accepted_range": 4,
        "accepted_values": 1,
    }
    assert not report.passed
    report.require("another table")
    with pytest.raises(checks.FailedTestsError, match="unique on t.x"):
        report.require("t")


@pytest.mark.parametrize("base", [[100], [10**17], [9 * 10**18] * 3])
@pytest.mark.parametrize(("gap", "passed"), [(1, True), (2, False)])
def test_reconciliation_tolerance_is_one_penny_at_any_magnitude(
    spark, base, gap, passed
):
    amounts = {"a": base, "b": [*base, gap]}
    layers = {
        name: create_local_dataframe(spark, zip(pennies), "x bigint")
        for name, pennies in amounts.items()
    }
    assert tuple(reconcile(layers).first()) == (
        sum(base) / 100,
        (sum(base) + gap) / 100,
        passed,
    )
