"""Tests that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sendworth.analytics import queries
from sendworth.models.duckdb_sql import CUSTOMER_METRICS, MONTH
from tests.compare import assert_tables_equal, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_positive_volumes(data_dir: str) -> np.ndarray:
    volumes = run_sql(data_dir, CUSTOMER_METRICS)["monetary_gbp"].to_numpy()
    return np.sort(volumes[volumes > 0])[::-1]


def test_approx_rfm_scores_rank_error_is_within_one_percent(spark, data_dir):
    result = queries.approx_rfm_scores(spark, data_dir).toArrow()
    measures = {
        "r_score": "last_transfer_date",
        "f_score": "frequency",
        "m_score": "monetary_gbp",
    }
    columns = ["customer_id", *measures.values()]
    assert_tables_equal(
        result.select(columns), run_sql(data_dir, CUSTOMER_METRICS).select(columns)
    )
    customers_pdf = result.to_pandas(date_as_object=False)
    for score, measure in measures.items():
        lower_rank = (
            customers_pdf[measure].rank(method="min", na_option="top") - 1
        ) / len(customers_pdf)
        upper_rank = customers_pdf[measure].rank(method="max", na_option="top") / len(
            customers_pdf
        )
        assert (
            (lower_rank - 0.01 <= customers_pdf[score] / 5)
            & (upper_rank + 0.01 >= (customers_pdf[score] - 1) / 5)
        ).all()
        scores_by_rank = customers_pdf[score].groupby(lower_rank)
        assert (
            scores_by_rank.nunique().max() == 1
            and scores_by_rank.max().is_monotonic_increasing
        )


def test_approx_concentration_thresholds_are_within_rank_tolerance(spark, data_dir):
    volumes = read_positive_volumes(data_dir)
    groups = sorted(queries.approx_concentration(spark, data_dir).collect())
    assert [group[:2] for group in groups] == [
        (top_pct, len(volumes)) for top_pct in (1, 5, 10)
    ]
    for top_pct, n_senders, threshold, share in groups:
        min_rank = max(1, math.floor((top_pct / 100 - 0.001) * n_senders))
        max_rank = math.ceil((top_pct / 100 + 0.001) * n_senders) + 1
        assert volumes[max_rank - 1] <= threshold <= volumes[min_rank - 1]
        assert share == pytest.approx(
            100 * volumes[volumes >= threshold].sum() / volumes.sum()
        )


def test_approx_distinct_senders_is_within_five_percent_at_every_cube_level(
    spark, data_dir
):
    exact = run_sql(
        data_dir,
        f"""select corridor, {MONTH} as month_start, count(*) as n, count(distinct customer_id) as senders
        from transfers where transfer_ts is not null group by cube (corridor, month_start)""",
    )
    expected = {
        (row["corridor"], row["month_start"], row["n"]): row["senders"]
        for row in exact.to_pylist()
    }
    estimates = {
        row[:3]: row.approx_senders
        for row in queries.approx_distinct_senders(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_amount_quantiles_rank_error_is_within_half_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        "select corridor, list(send_amount_gbp) as amounts from transfers group by all",
    )
    amounts_by_corridor = {
        row["corridor"]: np.array(row["amounts"]) for row in exact.to_pylist()
    }
    for corridor, n_transfers, *estimates in queries.approx_amount_quantiles(
        spark, data_dir
    ).collect():
        amounts = amounts_by_corridor.pop(corridor)
        assert n_transfers == len(amounts) and estimates == sorted(estimates)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                (amounts < estimate).mean() - 0.005
                <= probability
                <= (amounts <= estimate).mean() + 0.005
            )
    assert not amounts_by_corridor


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_concentration_interval_matches_numpy_bootstrap_regardless_of_partitioning(
    request, spark, spark_at_scale, folder
):
    data_dir = request.getfixturevalue(folder)
    volumes = read_positive_volumes(data_dir)
    top_n = len(volumes) // 10
    resamples = np.sort(np.random.default_rng(0).choice(volumes, (4_000, len(volumes))))
    shares = 100 * resamples[:, -top_n:].sum(axis=1) / resamples.sum(axis=1)

    interval = queries.concentration_interval(spark, data_dir).first()
    assert interval[:2] == (
        len(volumes),
        pytest.approx(100 * volumes[:top_n].sum() / volumes.sum()),
    )
    assert 0.005 < (shares < interval.low_pct).mean() < 0.06
    assert 0.005 < (shares > interval.high_pct).mean() < 0.06
    assert queries.concentration_interval(spark_at_scale, data_dir).first() == interval
