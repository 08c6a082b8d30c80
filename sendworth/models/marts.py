"""Definitions of the five marts: their transforms, volume columns and sort orders."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendworth.functions.money import to_pennies
from sendworth.models.concentration import volume_concentration
from sendworth.models.customers import MONETARY_PENNIES_COLUMN, customer_activity
from sendworth.models.demand import corridor_summary
from sendworth.models.rfm import customer_rfm
from sendworth.models.seasonality import by_day_of_month, by_weekday, daily_totals
from sendworth.session import run_concurrently
from sendworth.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A model stored as a table. `compute` takes the materialized `summary` if set, otherwise the staged transfers."""

    table: str
    summary: Transform | None
    compute: Transform
    shown_by: str
    falling: bool = False
    volume_column: str = "total_volume_gbp"

    def present(self, df: DataFrame) -> DataFrame:
        """Drop the internal pennies column and sort for display. Tables are unordered, so this is applied on read."""
        sort_order = (
            F.desc_nulls_last(self.shown_by)
            if self.falling
            else F.asc_nulls_last(self.shown_by)
        )
        return df.drop(MONETARY_PENNIES_COLUMN).orderBy(sort_order)


def _build_customer_mart(activity: DataFrame) -> DataFrame:
    return customer_rfm(activity, MONETARY_PENNIES_COLUMN)


def _build_concentration_mart(activity: DataFrame) -> DataFrame:
    return volume_concentration(activity, to_pennies("monetary_gbp"))


CUSTOMER_RFM = Mart(
    "dim_customer_rfm",
    customer_activity,
    _build_customer_mart,
    "customer_id",
    volume_column="monetary_gbp",
)
VOLUME_CONCENTRATION = Mart(
    "fct_volume_concentration",
    customer_activity,
    _build_concentration_mart,
    "n_customers",
)
CORRIDOR_SUMMARY = Mart(
    "fct_corridor_summary", None, corridor_summary, "total_volume_gbp", falling=True
)
DAY_OF_MONTH = Mart(
    "fct_seasonality_day_of_month", daily_totals, by_day_of_month, "day_of_month"
)
WEEKDAY = Mart("fct_seasonality_weekday", daily_totals, by_weekday, "iso_dow")

MARTS = {
    mart.table: mart
    for mart in (
        CUSTOMER_RFM,
        VOLUME_CONCENTRATION,
        CORRIDOR_SUMMARY,
        DAY_OF_MONTH,
        WEEKDAY,
    )
}


def compute_marts(
    staged: DataFrame,
    marts: Sequence[Mart],
    write_table: Callable[[str, DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Compute marts concurrently, pass each to `write_table`, and return its results keyed by table name.

    Each summary is computed once and shared between marts, so the five marts need three scans of the transfers.
    """
    spark = staged.sparkSession

    def build_mart(mart: Mart, source_df: DataFrame) -> tuple[str, DataFrame]:
        return mart.table, write_table(mart.table, mart.compute(source_df))

    def build_mart_group(summary: Transform | None) -> list[tuple[str, DataFrame]]:
        source_df = materialize(summary(staged)) if summary else staged
        return run_concurrently(
            spark,
            *(
                partial(build_mart, mart, source_df)
                for mart in marts
                if mart.summary is summary
            ),
        )

    summaries = dict.fromkeys(mart.summary for mart in marts)
    mart_groups = run_concurrently(
        spark, *(partial(build_mart_group, summary) for summary in summaries)
    )
    return dict(result for group in mart_groups for result in group)
