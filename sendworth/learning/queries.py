"""Jobs that train, save and apply models using the tables in a data directory."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendworth.learning import anomalies, forecast, lapse, outlook, seasons, spend
from sendworth.learning.clusters import MEASURES, ClusterModel
from sendworth.models.customers import materialize_rfm_measures, with_recency
from sendworth.models.staging import read_staged
from sendworth.sources.scratch import materialize, scratch_scope
from sendworth.sources.tables import read_table
from sendworth.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARTER_CUTOFF = date(2024, 10, 1)
FORECAST_CUTOFF = date(2024, 12, 4)


def seasonal_factors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit month, weekday and day-of-month factors to daily transfer counts and write them to `seasonal_factors`."""
    factors = seasons.fit_factors(
        seasons.zero_filled_daily_counts(read_staged(spark, data_dir))
    )
    return Warehouse(spark, warehouse_dir).replace("seasonal_factors", factors)


def rfm_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign customers to five k-means clusters and write the scaling and centroids to `rfm_cluster_model`."""
    dated_customers = materialize_rfm_measures(read_staged(spark, data_dir)).filter(
        F.col("last_transfer_date").isNotNull()
    )
    customers = with_recency(dated_customers).select("customer_id", *MEASURES)
    model = ClusterModel.fit(customers)
    Warehouse(spark, warehouse_dir).replace("rfm_cluster_model", model.as_table(spark))
    return customers.withColumn("cluster_id", model.cluster_id())


def lapse_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = QUARTER_CUTOFF,
) -> DataFrame:
    """Predict each sender's churn probability for the quarter from `cutoff`; write `lapse_model` and its metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    quarters = materialize(
        outlook.build_sender_quarters(read_staged(spark, data_dir), cutoff)
    )
    model = lapse.fit_churn_model(quarters)
    warehouse.replace("lapse_model", model.as_table(spark))
    predictions = lapse.predict_lapse(quarters, model)
    _write_metrics(
        warehouse, "lapse_model_quality", lapse.evaluate_churn_model(predictions)
    )
    return predictions.select("customer_id", "days_silent", "lapse_probability")


def future_value(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = QUARTER_CUTOFF,
) -> DataFrame:
    """Predict each sender's volume for the quarter from `cutoff`; write `value_model` and its metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    quarters = materialize(
        outlook.build_sender_quarters(read_staged(spark, data_dir), cutoff)
    )
    model = spend.ValueModel.fit(quarters)
    warehouse.replace("value_model", model.as_table(spark))
    output_cols = ["customer_id", "past_volume_gbp", "predicted_volume_gbp"]
    predictions = materialize(
        spend.predict_value(quarters, model).select(*output_cols, "next_volume")
    )
    _write_metrics(
        warehouse, "value_model_quality", spend.evaluate_value_model(predictions)
    )
    return predictions.select(*output_cols)


def currency_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast four weeks of daily volume per currency from `cutoff`; write `currency_forecast` and its metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    with scratch_scope(spark):
        daily = materialize(forecast.daily_demand(read_staged(spark, data_dir)))
        predictions = warehouse.replace(
            "currency_forecast", forecast.forecast_demand(daily, cutoff)
        )
        _write_metrics(
            warehouse,
            "currency_forecast_quality",
            forecast.forecast_errors(predictions, daily),
        )
    return predictions


def transfer_anomaly_scores(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score each transfer for amount, timing and route anomalies; write the sender profiles to `sender_habits`."""
    transfers = read_table(spark, data_dir, "transfers")
    profiles = Warehouse(spark, warehouse_dir).replace(
        "sender_habits", anomalies.build_sender_profiles(transfers)
    )
    return anomalies.score_transfers(transfers, profiles)


def _write_metrics(warehouse: Warehouse, table: str, metrics: DataFrame) -> None:
    log.info("%s: %s", table, warehouse.replace(table, metrics).first().asDict())
