"""Forecast daily volume per destination currency for liquidity planning."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, to_pounds
from sendworth.learning.seasons import fit_factors, with_seasonal_factor
from sendworth.operators.calendars import fill_missing_days
from sendworth.operators.joins import with_summary

HORIZON_DAYS = 28
RECENT_DAYS = 28
MIX_DAYS = 182
# Recent transfer count at which a currency's own level and its long-run share get equal weight.
CREDIBILITY_TRANSFERS = 1_000
# Days of history at which the seasonal factors get 50% weight.
CREDIBILITY_DAYS = 30


def daily_demand(staged: DataFrame) -> DataFrame:
    """Aggregate the transfer count `n` and `volume` in pennies per currency and `day`."""
    return (
        staged.dropna(subset=["transfer_date", "dest_currency"])
        .groupBy("dest_currency", F.col("transfer_date").alias("day"))
        .agg(
            F.count("*").alias("n"),
            F.sum(to_pennies("send_amount_gbp")).alias("volume"),
        )
    )


def forecast_demand(
    daily: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast from `cutoff` using earlier materialized `daily_demand`, alongside a flat four-week baseline.

    The forecast is a currency's recent level times weekday and day-of-month (payday) factors fitted across
    all currencies. A low-volume currency's level is shrunk toward its long-run share of total volume.
    """
    history = daily.filter(F.col("day") < cutoff)
    daily_counts = fill_missing_days(history.select("day", "n"), "day", ["n"])
    factors = fit_factors(daily_counts)
    credibility = F.count("*") / (F.count("*") + CREDIBILITY_DAYS)
    recent_factor = F.avg(
        F.when(_in_lookback_window(RECENT_DAYS, cutoff), F.col("shape"))
    )
    seasonal_stats = with_seasonal_factor(daily_counts, "day", factors).agg(
        credibility.alias("trust"),
        F.coalesce(recent_factor, F.lit(1.0)).alias("recent_shape"),
    )
    forecast_dates = F.sequence(
        F.lit(cutoff), F.lit(cutoff + timedelta(days=horizon - 1))
    )
    forecast_grid = with_summary(
        _estimate_levels(history, cutoff), seasonal_stats
    ).withColumn("forecast_date", F.explode(forecast_dates))
    seasonal_index = _shrink_toward_one("shape", "trust") / _shrink_toward_one(
        "recent_shape", "trust"
    )
    return with_seasonal_factor(forecast_grid, "forecast_date", factors).select(
        "dest_currency",
        "forecast_date",
        "baseline_gbp",
        F.round(F.greatest(F.col("level_gbp") * seasonal_index, F.lit(0.0)), 2).alias(
            "forecast_gbp"
        ),
    )


def forecast_errors(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and baseline against actuals, and their ratio."""
    actual = daily.select(
        "dest_currency",
        F.col("day").alias("forecast_date"),
        to_pounds("volume").alias("actual_gbp"),
    )
    forecast_error = F.sum(F.abs(F.col("forecast_gbp") - F.col("actual_gbp")))
    baseline_error = F.sum(F.abs(F.col("baseline_gbp") - F.col("actual_gbp")))
    return (
        forecast.join(actual, ["dest_currency", "forecast_date"], "left")
        .fillna({"actual_gbp": 0.0})
        .agg(
            forecast_error.alias("forecast_error_gbp"),
            baseline_error.alias("baseline_error_gbp"),
            F.try_divide(forecast_error, baseline_error).alias("error_ratio"),
        )
    )


def _estimate_levels(history: DataFrame, cutoff: date) -> DataFrame:
    def sum_over_lookback(col_name: str, days: int) -> Column:
        return F.sum(
            F.when(_in_lookback_window(days, cutoff), F.col(col_name)).otherwise(0)
        )

    currency_totals = history.groupBy("dest_currency").agg(
        sum_over_lookback("volume", RECENT_DAYS).alias("recent"),
        sum_over_lookback("n", RECENT_DAYS).alias("n_recent"),
        F.greatest(sum_over_lookback("volume", MIX_DAYS), F.lit(0)).alias("usual"),
    )
    global_window = Window.partitionBy()
    share = F.coalesce(
        F.try_divide("usual", F.sum("usual").over(global_window)), F.lit(0.0)
    )
    effective_count = F.greatest(
        "n_recent", share * F.sum("n_recent").over(global_window)
    )
    credibility = effective_count / (effective_count + CREDIBILITY_TRANSFERS)
    level = credibility * F.col("recent") + (1 - credibility) * share * F.sum(
        "recent"
    ).over(global_window)
    return currency_totals.select(
        "dest_currency",
        (to_pounds("recent") / RECENT_DAYS).alias("baseline_gbp"),
        (to_pounds(level) / RECENT_DAYS).alias("level_gbp"),
    )


def _in_lookback_window(days: int, cutoff: date) -> Column:
    return F.col("day") >= cutoff - timedelta(days=days)


def _shrink_toward_one(factor_col: str, weight_col: str) -> Column:
    return 1 + (F.col(factor_col) - 1) * F.col(weight_col)
