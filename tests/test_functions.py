from __future__ import annotations

import hashlib
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendworth.enrichment.tariffs import TARIFF_RANGES
from sendworth.functions import money, times
from sendworth.functions.draws import NUM_BUCKETS, draw
from sendworth.sources.tables import create_local_dataframe
from tests.odd_tables import DST_GAP_TIME


def evaluate_expression(spark, expression, schema: str, rows) -> list:
    return (
        create_local_dataframe(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_sum_pounds_is_exact_regardless_of_partitioning(spark, partitions):
    amounts_df = create_local_dataframe(
        spark, [(1e13,), *[(0.1,)] * 1000, (0.01,), (-1e13,)], "amount double"
    )
    assert (
        amounts_df.repartition(partitions).agg(money.sum_pounds("amount")).first()[0]
        == 100.01
    )


@pytest.mark.parametrize("decimals", [2, 6])
def test_round_scaled_matches_numpy_round(spark, decimals):
    values = np.arange(-20_000, 20_000) * 5 / 10 ** (decimals + 1)
    rounded = evaluate_expression(
        spark, money.round_scaled("x", decimals), "x double", zip(values)
    )
    assert rounded == values.round(decimals).tolist()


@pytest.mark.parametrize("tariff", TARIFF_RANGES)
def test_tariff_rounding_matches_python_round_for_every_bucket(spark, tariff):
    tariff_range = TARIFF_RANGES[tariff]
    expected = [
        round(
            tariff_range.low + n / NUM_BUCKETS * (tariff_range.high - tariff_range.low),
            tariff_range.decimals,
        )
        for n in range(NUM_BUCKETS)
    ]
    assert (
        evaluate_expression(
            spark, tariff_range.at(F.col("n")), "n bigint", zip(range(NUM_BUCKETS))
        )
        == expected
    )


def test_round_div_rounds_half_away_from_zero(spark):
    pairs = [
        (dividend, divisor)
        for dividend in (*range(-12, 13), 2**63 - 1)
        for divisor in (-4, -3, 2, 4, 7)
    ]
    expected = [
        int((Decimal(dividend) / divisor).quantize(1, ROUND_HALF_UP))
        for dividend, divisor in pairs
    ]
    quotients = evaluate_expression(
        spark, money.round_div("a", "b"), "a bigint, b bigint", [*pairs, (1, 0)]
    )
    assert quotients == [*expected, None]


def test_draw_equals_full_md5_digest_modulo_bucket_count(spark):
    keys = ["", "é 😀", *map(str, range(500))]
    expected = [
        int.from_bytes(hashlib.md5(f"42:dest:{key}".encode()).digest(), "big")
        % NUM_BUCKETS
        for key in keys
    ]
    assert (
        evaluate_expression(spark, draw("dest", "key"), "key string", zip(keys))
        == expected
    )


def test_parse_invoice_timestamp_accepts_only_valid_times_in_supported_formats(spark):
    valid_cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "1/2/2024 3:04": datetime(2024, 1, 2, 3, 4),
        "12/31/2023 00:00": datetime(2023, 12, 31),
        "3/10/2024 2:30": DST_GAP_TIME,
    }
    invalid_cases = [
        None,
        "",
        "2023-02-29 00:00:00",
        "13/1/2024 3:04",
        "1/2/2024 24:00",
        "1/2/2024 3:04:05",
        "2024-01-02",
        "2024-01-02 03:04:05 ",
        "2024-01-02 03:04:05.6",
        "2024-01-02 03:04:05Z",
        "٢٠٢٤-01-02 03:04:05",
    ]
    parsed = evaluate_expression(
        spark,
        times.parse_invoice_timestamp("text"),
        "text string",
        zip([*valid_cases, *invalid_cases]),
    )
    assert parsed == [*valid_cases.values(), *[None] * len(invalid_cases)]


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    expression = F.struct(
        times.truncate_to_hour("later").alias("hour"),
        times.seconds_between("earlier", "later").alias("seconds"),
        (times.minute_index("later") - times.minute_index("earlier")).alias("minutes"),
    )
    rows = [
        (datetime(2024, 3, 10), DST_GAP_TIME),
        (datetime(2024, 3, 10), datetime(2024, 3, 10, 4)),
    ]
    assert evaluate_expression(
        spark, expression, "earlier timestamp_ntz, later timestamp_ntz", rows
    ) == [
        {"hour": datetime(2024, 3, 10, 2), "seconds": 9_000, "minutes": 150},
        {"hour": datetime(2024, 3, 10, 4), "seconds": 14_400, "minutes": 240},
    ]
