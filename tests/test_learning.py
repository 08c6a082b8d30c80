"""Tests that ML models beat baselines on held-out data, are deterministic and use no post-cutoff data."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from sendworth.learning import lapse, outlook, queries, spend
from sendworth.learning.clusters import MEASURES, ClusterModel
from sendworth.models.staging import read_staged
from sendworth.sources.tables import table_path
from tests.compare import assert_tables_equal, run_sql
from tests.odd_tables import make_transfer, write_tables

CUTOFF_SPLIT_SQL = f"""
select customer_id, date '{queries.QUARTER_CUTOFF}' - max(if(is_past, transfer_ts, null))::date as silent,
    sum(if(is_past, amount, 0))::double as past, sum(if(is_past, 0, amount))::double as sent, min(is_past) as lapsed
from (
    select *, send_amount_gbp::decimal(38, 2) as amount, transfer_ts < '{queries.QUARTER_CUTOFF}' as is_past
    from transfers where year(transfer_ts) <= 2024)
group by customer_id having max(is_past)
"""


@pytest.fixture(params=["sample_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def with_outcomes(predictions_df, data_dir: str) -> pd.DataFrame:
    senders_pdf = predictions_df.toPandas().merge(
        run_sql(data_dir, CUTOFF_SPLIT_SQL).to_pandas(), how="outer"
    )
    assert senders_pdf.notna().all(axis=None)
    return senders_pdf


def roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positives = is_positive.sum()
    return (scores.rank()[is_positive].mean() - (n_positives + 1) / 2) / (
        len(scores) - n_positives
    )


def test_lapse_scores_beat_recency_and_constant_baselines(spark, warehouse, data_dir):
    senders_pdf = with_outcomes(
        queries.lapse_scores(spark, data_dir, warehouse.root), data_dir
    )
    assert (
        senders_pdf.days_silent == senders_pdf.silent
    ).all() and senders_pdf.lapse_probability.between(0, 1).all()
    metrics = {
        "model_auc": roc_auc(senders_pdf.lapse_probability, senders_pdf.lapsed),
        "silence_auc": roc_auc(senders_pdf.days_silent, senders_pdf.lapsed),
        "model_squared_error": (
            (senders_pdf.lapse_probability - senders_pdf.lapsed) ** 2
        ).mean(),
        "constant_squared_error": senders_pdf.lapsed.var(ddof=0),
    }
    assert metrics["model_auc"] > metrics["silence_auc"]
    assert metrics["model_squared_error"] < 0.8 * metrics["constant_squared_error"]
    assert warehouse.read("lapse_model_quality").first().asDict() == pytest.approx(
        metrics, abs=1e-5
    )


@pytest.mark.parametrize(
    ("job", "table", "kind", "predict"),
    [
        (queries.lapse_scores, "lapse_model", outlook.LinearModel, lapse.predict_lapse),
        (queries.future_value, "value_model", spend.ValueModel, spend.predict_value),
    ],
)
def test_saved_model_reproduces_predictions(
    spark, warehouse, odd_dir, job, table, kind, predict
):
    predictions_df = job(spark, odd_dir, warehouse.root)
    quarters = outlook.build_sender_quarters(
        read_staged(spark, odd_dir), queries.QUARTER_CUTOFF
    )
    assert_tables_equal(
        predict(quarters, kind.from_table(warehouse.read(table))).select(
            *predictions_df.columns
        ),
        predictions_df,
    )


def test_predicted_value_ranks_top_senders_better_than_past_volume(spark, data_dir):
    senders_pdf = with_outcomes(queries.future_value(spark, data_dir), data_dir)
    assert (senders_pdf.past_volume_gbp == senders_pdf.past).all() and (
        senders_pdf.predicted_volume_gbp >= 0
    ).all()
    model_top_volume, baseline_top_volume = (
        senders_pdf.nlargest(len(senders_pdf) // 10, column).sent.sum()
        for column in ("predicted_volume_gbp", "past")
    )
    assert model_top_volume > baseline_top_volume
    assert senders_pdf.predicted_volume_gbp.sum() == pytest.approx(
        senders_pdf.sent.sum(), rel=0.25
    )


@pytest.mark.parametrize(
    ("folder", "allowed_ratio"), [("sample_dir", 1.0), ("large_dir", 0.85)]
)
def test_forecast_beats_flat_baseline(request, spark, warehouse, folder, allowed_ratio):
    data_dir = request.getfixturevalue(folder)
    actuals_sql = "select dest_currency, transfer_ts::date as forecast_date, sum(send_amount_gbp) as sent from transfers"
    forecast_pdf = queries.currency_demand_forecast(
        spark, data_dir, warehouse.root
    ).toPandas()
    forecast_pdf = forecast_pdf.merge(
        run_sql(data_dir, f"{actuals_sql} group by all").to_pandas(), how="left"
    ).fillna({"sent": 0})
    assert (
        set(forecast_pdf.groupby("dest_currency").size()) == {28}
        and (forecast_pdf.forecast_gbp >= 0).all()
    )
    error_ratio = (forecast_pdf.forecast_gbp - forecast_pdf.sent).abs().sum() / (
        forecast_pdf.baseline_gbp - forecast_pdf.sent
    ).abs().sum()
    assert error_ratio < allowed_ratio
    assert warehouse.read(
        "currency_forecast_quality"
    ).first().error_ratio == pytest.approx(error_ratio)


@pytest.mark.parametrize(
    ("job", "cutoff"),
    [
        (queries.lapse_scores, queries.QUARTER_CUTOFF),
        (queries.future_value, queries.QUARTER_CUTOFF),
        (queries.currency_demand_forecast, queries.FORECAST_CUTOFF),
    ],
)
def test_predictions_are_independent_of_post_cutoff_rows_and_partitioning(
    spark, spark_at_scale, pool, sample_dir, tmp_path, job, cutoff
):
    pre_cutoff = run_sql(
        sample_dir,
        f"select * from transfers where transfer_ts < '{cutoff}' order by send_amount_gbp",
    )
    pq.write_table(pre_cutoff, table_path(str(tmp_path), "transfers"))
    assert_tables_equal(
        *pool.map(job, (spark, spark_at_scale), (sample_dir, str(tmp_path)))
    )


def test_clusters_are_compact_deterministic_and_ordered_by_monetary_value(
    spark, spark_at_scale, warehouse, data_dir
):
    result_df = queries.rfm_clusters(spark, data_dir, warehouse.root)
    customers_pdf = result_df.toPandas()
    features = np.log1p(customers_pdf[list(MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    sq_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(customers_pdf.cluster_id).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), customers_pdf.cluster_id - 1
    ]
    mean_monetary = customers_pdf.groupby("cluster_id").monetary_gbp.mean()
    assert (
        list(mean_monetary.index) == [1, 2, 3, 4, 5]
        and mean_monetary.is_monotonic_decreasing
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() > 0.99
    assert assigned_sq_distances.sum() < 0.3 * (features**2).to_numpy().sum()
    assert_tables_equal(queries.rfm_clusters(spark_at_scale, data_dir), result_df)
    saved_model = ClusterModel.from_table(warehouse.read("rfm_cluster_model"))
    assert_tables_equal(
        result_df.withColumn("cluster_id", saved_model.cluster_id()), result_df
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_seasonal_factors_reproduce_marginal_totals(request, spark, folder):
    factors_pdf = queries.seasonal_factors(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    effects = {
        effect: group.set_index("effect_level")
        for effect, group in factors_pdf.groupby("effect")
    }
    days = pd.date_range("2023-01-01", "2025-12-31")
    days = days[(days.year * 100 + days.month).isin(effects["month"].index)]
    levels = {
        "month": days.year * 100 + days.month,
        "weekday": days.weekday + 1,
        "day_of_month": days.day,
    }
    fitted = pd.Series(
        np.prod(
            [effects[effect].factor[level] for effect, level in levels.items()], axis=0
        )
    )
    for effect, level in levels.items():
        assert fitted.groupby(level).sum().to_dict() == pytest.approx(
            effects[effect].n_transfers.to_dict()
        )
    assert [
        effects[effect].factor.mean() for effect in ("weekday", "day_of_month")
    ] == pytest.approx([1, 1])


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    monday = datetime(2024, 1, 1, 10)
    normal_rows = [
        make_transfer(
            "usual",
            str(sender),
            monday + timedelta(weeks=week),
            20.0 * (sender + 1) + week,
        )
        for sender in range(10)
        for week in range(30)
    ]
    anomalous_rows = [
        make_transfer("amount", "1", monday, 50_000.0),
        make_transfer("timing", "2", monday + timedelta(days=5, hours=17), 75.0),
        make_transfer("route", "3", monday, 95.0, corridor="Brey -> Zed"),
    ]
    scores_pdf = queries.transfer_anomaly_scores(
        spark, write_tables(tmp_path, {"transfers": normal_rows + anomalous_rows})
    ).toPandas()
    top_scores_pdf = scores_pdf.nlargest(3, "anomaly_score")
    assert len(scores_pdf) == 303 and list(top_scores_pdf.main_reason) == list(
        top_scores_pdf.transfer_id
    )
