"""Transfer aggregates by day of month and by weekday. Transfers with a null date are grouped under a null key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies, to_pounds, round_div
from sendworth.functions.times import day_of_month, iso_weekday

SATURDAY = 6


def daily_totals(staged: DataFrame) -> DataFrame:
    """Aggregate transfer count `n` and `volume` in pennies per date, the only input the seasonality reports need."""
    return staged.groupBy("transfer_date").agg(
        F.count("*").alias("n"),
        F.count("send_amount_gbp").alias("n_amounts"),
        F.sum(to_pennies("send_amount_gbp")).alias("volume"),
    )


def by_day_of_month(daily: DataFrame) -> DataFrame:
    """Roll up `daily_totals` to transfer count, volume and mean amount per day of month, across all months."""
    return daily.groupBy(day_of_month("transfer_date").alias("day_of_month")).agg(
        F.sum("n").alias("n_transfers"),
        to_pounds(F.sum("volume")).alias("total_volume_gbp"),
        to_pounds(round_div(F.sum("volume"), F.sum("n_amounts"))).alias(
            "avg_transfer_gbp"
        ),
    )


def by_weekday(daily: DataFrame) -> DataFrame:
    """Roll up `daily_totals` by weekday. Day names are prefixed with their ISO number so that charts sort correctly."""
    iso_dow = F.col("iso_dow")
    return (
        daily.withColumn("iso_dow", iso_weekday("transfer_date"))
        .groupBy("iso_dow")
        .agg(
            F.concat(
                iso_dow.cast("string"), F.date_format(F.min("transfer_date"), "-EEEE")
            ).alias("day_name"),
            (iso_dow >= SATURDAY).alias("is_weekend"),
            F.sum("n").alias("n_transfers"),
            to_pounds(F.sum("volume")).alias("total_volume_gbp"),
        )
    )
